-- Rows, valid rows, observation span and share per unit.
WITH cur AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
)
SELECT unit_key, count(*) AS n_rows,
  count(*) FILTER (WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
                   AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)) AS n_valid,
  min(observed_at) AS first_observed, max(observed_at) AS last_observed,
  count(*)::DOUBLE / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY unit_key
