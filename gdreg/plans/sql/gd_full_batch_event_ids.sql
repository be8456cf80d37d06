-- Five unscaled full-batch updates at step 0.5 on hashed event-id features.
WITH RECURSIVE x AS (
  SELECT id,
    ('0x' || substr(md5('42:x0:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x0,
    ('0x' || substr(md5('42:x1:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x1,
    ('0x' || substr(md5('42:x2:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x2
  FROM (SELECT DISTINCT event_id AS id FROM events)
), d AS (
  SELECT *, 1.5::DOUBLE * x0 + 0.3::DOUBLE * x1 - 0.7::DOUBLE * x2 AS y FROM x
), gd(i, w0, w1, w2, b) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT i + 1, w0 - 0.5 * avg(r * x0), w1 - 0.5 * avg(r * x1),
         w2 - 0.5 * avg(r * x2), b - 0.5 * avg(r)
  FROM (SELECT gd.*, x0, x1, x2, w0 * x0 + w1 * x1 + w2 * x2 + b - y AS r
        FROM gd, d WHERE i < 5)
  GROUP BY i, w0, w1, w2, b
)
SELECT unnest(['w0', 'w1', 'w2', 'intercept']) AS term, unnest([w0, w1, w2, b]) AS estimate
FROM gd WHERE i = 5
