-- Daily error measures of the serving model by UTC observation day.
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
)
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n,
  avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  avg(abs(prediction - label)) AS mae,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((prediction - label) ^ 2) / var_pop(label) END AS r2
FROM p WHERE observed_at IS NOT NULL GROUP BY 1
