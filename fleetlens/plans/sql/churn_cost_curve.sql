-- Cost at cutoffs i/100 of min-max scaled day minutes as a stand-in churn score.
WITH a AS (SELECT DISTINCT ON (account_id) * FROM subscribers),
s AS (SELECT min(day_mins) AS lo, max(day_mins) AS hi FROM a),
sc AS (SELECT CASE WHEN s.hi = s.lo THEN 0.0 ELSE (day_mins - s.lo) / (s.hi - s.lo) END AS score,
              CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS label FROM a, s),
c AS (SELECT i / 100.0 AS cutoff,
        count(*) FILTER (WHERE score > i / 100.0 AND label = 1) AS tp,
        count(*) FILTER (WHERE score > i / 100.0 AND label = 0) AS fp,
        count(*) FILTER (WHERE NOT (score > i / 100.0) AND label = 1) AS fn,
        count(*) FILTER (WHERE NOT (score > i / 100.0) AND label = 0) AS tn
      FROM range(1, 100) r(i), sc GROUP BY i)
SELECT cutoff, tp, fp, fn, tn, 100 * fp + 500 * fn + 100 * tp AS cost,
       row_number() OVER (ORDER BY 100 * fp + 500 * fn + 100 * tp, cutoff) = 1 AS cheapest
FROM c
