-- Class report of the stand-in prediction (compN for the smallest N with errorN_count > 0, else none).
WITH f AS ({{failure_features}}),
p AS (SELECT failure AS a,
        CASE WHEN error1_count > 0 THEN 'comp1' WHEN error2_count > 0 THEN 'comp2' WHEN error3_count > 0 THEN 'comp3'
             WHEN error4_count > 0 THEN 'comp4' ELSE 'none' END AS p FROM f),
cls AS (SELECT * FROM (VALUES (0, 'none'), (1, 'comp1'), (2, 'comp2'), (3, 'comp3'), (4, 'comp4')) v(i, c)),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE a = p) AS correct FROM p),
pc AS (SELECT cls.i, cls.c, count(*) FILTER (WHERE p.a = cls.c AND p.p = cls.c) AS tp,
              count(*) FILTER (WHERE p.p = cls.c) AS pn, count(*) FILTER (WHERE p.a = cls.c) AS an
       FROM cls, p GROUP BY cls.i, cls.c),
m AS (SELECT pc.*, CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS prec, CASE WHEN an > 0 THEN tp / an ELSE 0 END AS rec,
             an / tot.n AS r, pn / tot.n AS cs, tot.correct / tot.n AS acc FROM pc, tot),
m2 AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m),
agg AS (SELECT avg(prec) AS mp, avg(rec) AS mr, avg(f1) AS mf, sum(r * cs) AS e, max(acc) AS acc, sum(r * r) AS wacc FROM m2),
maj AS (SELECT c AS mc FROM m2 ORDER BY an DESC, i LIMIT 1)
SELECT 'precision' AS metric, c AS class, prec AS value FROM m2
UNION ALL SELECT 'recall', c, rec FROM m2
UNION ALL SELECT 'f1', c, f1 FROM m2
UNION ALL SELECT 'support', c, an FROM m2
UNION ALL SELECT 'accuracy', 'all', acc FROM agg
UNION ALL SELECT 'macro_precision', 'all', mp FROM agg
UNION ALL SELECT 'macro_recall', 'all', mr FROM agg
UNION ALL SELECT 'macro_f1', 'all', mf FROM agg
UNION ALL SELECT 'micro_precision', 'all', acc FROM agg
UNION ALL SELECT 'micro_recall', 'all', acc FROM agg
UNION ALL SELECT 'micro_f1', 'all', acc FROM agg
UNION ALL SELECT 'average_accuracy', 'all', 1 - 2 * (1 - acc) / 5 FROM agg
UNION ALL SELECT 'expected_accuracy', 'all', e FROM agg
UNION ALL SELECT 'kappa', 'all', CASE WHEN e <> 1 THEN (acc - e) / (1 - e) ELSE 0 END FROM agg
UNION ALL SELECT 'majority_accuracy', c, CASE WHEN c = mc THEN r ELSE 0 END FROM m2, maj
UNION ALL SELECT 'majority_precision', c, CASE WHEN c = mc THEN r ELSE 0 END FROM m2, maj
UNION ALL SELECT 'majority_recall', c, CASE WHEN c = mc THEN 1 ELSE 0 END FROM m2, maj
UNION ALL SELECT 'majority_f1', c, CASE WHEN c = mc THEN 2 * r / (r + 1) ELSE 0 END FROM m2, maj
UNION ALL SELECT 'uniform_accuracy', c, 1.0 / 5 FROM m2
UNION ALL SELECT 'uniform_recall', c, 1.0 / 5 FROM m2
UNION ALL SELECT 'uniform_precision', c, r FROM m2
UNION ALL SELECT 'uniform_f1', c, 2 * r / (5 * r + 1) FROM m2
UNION ALL SELECT 'weighted_accuracy', c, wacc FROM m2, agg
UNION ALL SELECT 'weighted_precision', c, r FROM m2
UNION ALL SELECT 'weighted_recall', c, r FROM m2
UNION ALL SELECT 'weighted_f1', c, r FROM m2
