-- The serving model's prediction for every current observation.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT * FROM models WHERE status = 'active' AND num_features = 3 ORDER BY model_id DESC LIMIT 1
)
SELECT obs_id,
  CASE WHEN features IS NOT NULL AND len(features) = 3 AND coalesce(isfinite(features[1]), false)
            AND coalesce(isfinite(features[2]), false) AND coalesce(isfinite(features[3]), false)
       THEN m.coefficients[1] * features[1] + m.coefficients[2] * features[2]
            + m.coefficients[3] * features[3] + m.intercept END AS prediction
FROM cur, m
