-- Loss and gradient of the serving model per mini-batch.
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
), m AS (
  SELECT * FROM models WHERE status = 'active' AND num_features = 3 ORDER BY model_id DESC LIMIT 1
), p AS (
  SELECT v.*, m.coefficients[1] * x0 + m.coefficients[2] * x1 + m.coefficients[3] * x2 + m.intercept AS prediction
  FROM v, m
), s AS (
  SELECT (('0x' || substr(md5('42:batch:' || obs_id), 1, 8))::BIGINT % 10)::INTEGER AS batch_id,
    count(*) AS n, sum((prediction - label) ^ 2) / (2 * count(*)) AS loss,
    avg((prediction - label) * x0) AS g0, avg((prediction - label) * x1) AS g1,
    avg((prediction - label) * x2) AS g2, avg(prediction - label) AS gb
  FROM p GROUP BY 1
)
SELECT batch_id, unnest(['w0', 'w1', 'w2', 'intercept']) AS term, unnest([g0, g1, g2, gb]) AS gradient, loss, n FROM s
