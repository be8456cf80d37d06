-- The latest copy of every observation, columns unchanged.
SELECT obs_id, unit_key, features, label, observed_at, loaded_at
FROM observations
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
