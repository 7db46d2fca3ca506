-- Share of each level (null included) of the categorical subscriber columns.
WITH l AS (
  SELECT 'state' AS col, CAST(state AS VARCHAR) AS level FROM subscribers
  UNION ALL SELECT 'area_code' AS col, CAST(area_code AS VARCHAR) AS level FROM subscribers
  UNION ALL SELECT 'intl_plan' AS col, CAST(intl_plan AS VARCHAR) AS level FROM subscribers
  UNION ALL SELECT 'vmail_plan' AS col, CAST(vmail_plan AS VARCHAR) AS level FROM subscribers
  UNION ALL SELECT 'churn' AS col, CAST(churn AS VARCHAR) AS level FROM subscribers
), c AS (SELECT col, level, count(*) AS count FROM l GROUP BY ALL)
SELECT col AS "column", level, count, count / sum(count) OVER (PARTITION BY col) AS share FROM c
