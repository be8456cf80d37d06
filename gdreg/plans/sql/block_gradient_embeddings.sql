-- Loss and gradient of the fixed 64-feature model (all weights 0.01) over valid embeddings.
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS x, label::DOUBLE AS y FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL
    AND list_bool_and(list_transform(embedding, lambda e: coalesce(isfinite(e), false)))
), r AS (
  SELECT vec_id, x, list_sum(list_transform(x, lambda e: e * 0.01)) - y AS r FROM v
), e AS (
  SELECT r, unnest(x) AS xj, generate_subscripts(x, 1) AS j FROM r
), tot AS (SELECT count(*) AS n, sum(r * r) / (2 * count(*)) AS loss, avg(r) AS gb FROM r)
SELECT 'w' || (j - 1) AS term, sum(r * xj) / (SELECT n FROM tot) AS gradient,
  (SELECT loss FROM tot) AS loss, (SELECT n FROM tot) AS n
FROM e GROUP BY j
UNION ALL
SELECT 'intercept', gb, loss, n FROM tot
