-- Moments of each feature and the label over valid current rows.
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
)
SELECT 'x0' AS term, count(*) AS n, avg(x0) AS mean, stddev_samp(x0) AS stddev, min(x0) AS min, max(x0) AS max FROM v
UNION ALL SELECT 'x1', count(*), avg(x1), stddev_samp(x1), min(x1), max(x1) FROM v
UNION ALL SELECT 'x2', count(*), avg(x2), stddev_samp(x2), min(x2), max(x2) FROM v
UNION ALL SELECT 'label', count(*), avg(label), stddev_samp(label), min(label), max(label) FROM v
