-- Mean products of a = (x0, x1, x2, 1, label), i <= j.
WITH v AS (
  SELECT obs_id, unit_key, observed_at, features, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
  FROM (SELECT * FROM observations
        QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
  WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
), a AS (
  SELECT [x0, x1, x2, 1.0::DOUBLE, label] AS a FROM v
), pairs AS (
  SELECT i::INTEGER AS i, j::INTEGER AS j FROM range(5) r(i), range(5) s(j) WHERE i <= j
)
SELECT i, j, avg(a[i + 1] * a[j + 1]) AS mean_product, count(*) AS n
FROM pairs, a GROUP BY i, j
