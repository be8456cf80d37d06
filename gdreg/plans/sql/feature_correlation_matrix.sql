-- Pearson correlation of each pair of (x0, x1, x2, label).
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
)
SELECT 'x0' AS a, 'x1' AS b, corr(x0, x1) AS correlation FROM v
UNION ALL SELECT 'x0', 'x2', corr(x0, x2) FROM v
UNION ALL SELECT 'x0', 'label', corr(x0, label) FROM v
UNION ALL SELECT 'x1', 'x2', corr(x1, x2) FROM v
UNION ALL SELECT 'x1', 'label', corr(x1, label) FROM v
UNION ALL SELECT 'x2', 'label', corr(x2, label) FROM v
