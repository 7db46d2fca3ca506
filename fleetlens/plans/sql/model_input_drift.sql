-- Population stability index of each feature and month against the training rows' tenths.
WITH f AS MATERIALIZED ({{failure_features}}),
w AS (
  SELECT machine_id, label_time, COLUMNS(* EXCLUDE (machine_id, label_time, failure, model))::DOUBLE,
         coalesce(model = 'model1', false)::INT::DOUBLE AS model_model1, coalesce(model = 'model2', false)::INT::DOUBLE AS model_model2,
         coalesce(model = 'model3', false)::INT::DOUBLE AS model_model3, coalesce(model = 'model4', false)::INT::DOUBLE AS model_model4
  FROM f
), l AS MATERIALIZED (
  SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (machine_id, label_time))))
), t AS (
  SELECT * FROM l WHERE label_time < TIMESTAMP '2022-09-01'
), ranked AS (
  SELECT feature, value, rank() OVER (PARTITION BY feature ORDER BY value) + count(*) OVER (PARTITION BY feature, value) - 1 AS upto,
         count(*) OVER (PARTITION BY feature) AS n
  FROM t WHERE value IS NOT NULL
), cuts AS (
  SELECT feature, list(DISTINCT cut) AS cuts FROM (
    SELECT feature, k, min(value) AS cut FROM ranked, range(1, 10) r(k) WHERE upto * 10 >= k * n GROUP BY feature, k) GROUP BY feature
), ranges AS (
  SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS rows, coalesce(any_value(cuts), []) AS cuts FROM t LEFT JOIN cuts USING (feature) GROUP BY feature
), g AS (
  SELECT feature, label_time, value, lo, hi, CASE WHEN value IS NULL THEN -1 ELSE len(list_filter(cuts, lambda c: c < value)) END AS grp
  FROM l JOIN ranges USING (feature)
), p AS (
  SELECT feature, grp, count(*) AS n FROM g WHERE label_time < TIMESTAMP '2022-09-01' GROUP BY ALL
), q AS (
  SELECT feature, date_trunc('month', label_time)::DATE AS month, grp, count(*) AS n FROM g WHERE label_time >= TIMESTAMP '2022-09-02' GROUP BY ALL
), months AS (
  SELECT feature, date_trunc('month', label_time)::DATE AS month, count(*) AS rows, count(value) AS known,
         count(*) FILTER (value < lo OR value > hi) AS beyond, any_value(lo) AS lo
  FROM g WHERE label_time >= TIMESTAMP '2022-09-02' GROUP BY ALL
), shares AS (
  SELECT m.feature, m.month, p.n AS pn, q.n AS qn, r.rows AS pr, m.rows AS qr
  FROM months m JOIN ranges r USING (feature) CROSS JOIN range(-1, 10) s(grp)
  LEFT JOIN p ON p.feature = m.feature AND p.grp = s.grp LEFT JOIN q ON q.feature = m.feature AND q.month = m.month AND q.grp = s.grp
), terms AS (
  SELECT feature, month, coalesce(pn / pr, 0.0001) AS p, coalesce(qn / qr, 0.0001) AS q FROM shares
), psi AS (
  SELECT feature, month, sum((q - p) * ln(q / p)) AS psi FROM terms GROUP BY ALL
)
SELECT feature, month, CASE WHEN known > 0 AND lo IS NOT NULL THEN beyond / known END AS outside, psi
FROM months JOIN psi USING (feature, month)
