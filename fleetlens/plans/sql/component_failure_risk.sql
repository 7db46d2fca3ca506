-- Risk of the running components to fail within 30 days, from the survival curve at their age and 30 days later.
WITH lives AS ({{component_lives}}), curve AS ({{component_survival_curve}}),
s AS (
  SELECT *, coalesce((SELECT arg_max(survival, c.age_days) FROM curve c WHERE c.component = l.component AND c.age_days <= l.age_days), 1) AS s0,
    coalesce((SELECT arg_max(survival, c.age_days) FROM curve c WHERE c.component = l.component AND c.age_days <= l.age_days + 30), 1) AS s1
  FROM lives l WHERE running
)
SELECT machine_id, component, installed_at, age_days, CASE WHEN s0 = 0 THEN 0 ELSE 1 - s1 / s0 END AS risk_30d FROM s
