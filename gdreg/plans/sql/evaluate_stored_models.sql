-- Error measures of every stored three-feature model.
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
), p AS (
  SELECT m.model_id, label,
    m.coefficients[1] * x0 + m.coefficients[2] * x1 + m.coefficients[3] * x2 + m.intercept AS prediction
  FROM v, models m WHERE m.num_features = 3
)
SELECT model_id, count(*) AS n, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  avg(abs(prediction - label)) AS mae, 1 - avg((prediction - label) ^ 2) / var_pop(label) AS r2
FROM p GROUP BY model_id
