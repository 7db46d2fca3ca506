-- Error types (trimmed, lower-cased) counted over distinct rows, ranked by count.
WITH e AS (SELECT DISTINCT error_time, machine_id, error_id FROM error_log),
g AS (SELECT lower(trim(error_id)) AS error_id, count(*) AS count, count(DISTINCT machine_id) AS machines
      FROM e GROUP BY 1)
SELECT error_id, count, machines,
       CAST(row_number() OVER (ORDER BY count DESC, error_id ASC) AS INTEGER) AS rank
FROM g
