-- Softmax of the first ten embedding values, top class, its probability and -log p(label).
WITH e AS (
  SELECT vec_id, label,
    CASE WHEN len(embedding) >= 10 AND list_count(list_slice(embedding, 1, 10)) = 10
         THEN list_transform(list_slice(embedding, 1, 10), lambda x: CAST(x AS DOUBLE)) END AS l
  FROM embeddings
), m AS (SELECT *, list_max(l) AS mx FROM e),
s AS (SELECT *, list_sum(list_transform(l, lambda x: exp(x - mx))) AS z FROM m)
SELECT vec_id, label, CAST(list_position(l, mx) - 1 AS INTEGER) AS top_class, 1.0 / z AS top_prob,
  CASE WHEN label BETWEEN 0 AND 9 THEN -((l[label + 1] - mx) - ln(z)) END AS nll
FROM s
