-- Loss and gradient of every stored three-feature model.
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
), p AS (
  SELECT m.model_id, x0, x1, x2,
    m.coefficients[1] * x0 + m.coefficients[2] * x1 + m.coefficients[3] * x2 + m.intercept - label AS r
  FROM v, models m WHERE m.num_features = 3
), s AS (
  SELECT model_id, count(*) AS n, sum(r * r) / (2 * count(*)) AS loss,
    avg(r * x0) AS g0, avg(r * x1) AS g1, avg(r * x2) AS g2, avg(r) AS gb
  FROM p GROUP BY model_id
)
SELECT model_id, unnest(['w0', 'w1', 'w2', 'intercept']) AS term, unnest([g0, g1, g2, gb]) AS gradient, loss, n FROM s
