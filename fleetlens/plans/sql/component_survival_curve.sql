-- Kaplan-Meier survival by age in days.
WITH lives AS ({{component_lives}}
), a AS (
  SELECT component, age_days, count(*) FILTER (failed) AS failures,
    (SELECT count(*) FROM lives l WHERE l.component = o.component AND l.age_days >= o.age_days) AS at_risk
  FROM lives o GROUP BY component, age_days
)
SELECT component, age_days, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY component ORDER BY age_days) AS survival
FROM a WHERE failures > 0
