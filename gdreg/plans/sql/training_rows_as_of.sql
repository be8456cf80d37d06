-- The valid training set as loaded by 2026-04-01 00:00 UTC.
SELECT obs_id, features, label
FROM (
  SELECT * FROM observations
  WHERE loaded_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
WHERE features IS NOT NULL AND len(features) = 3
  AND isfinite(features[1]) AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
