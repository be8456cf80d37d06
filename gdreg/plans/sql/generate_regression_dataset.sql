-- The planted-model dataset keyed by observation id, with uniform noise of width 0.2.
WITH u AS (
  SELECT id,
    ('0x' || substr(md5('42:x0:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x0,
    ('0x' || substr(md5('42:x1:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x1,
    ('0x' || substr(md5('42:x2:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS x2,
    ('0x' || substr(md5('42:noise:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296 AS un
  FROM (SELECT DISTINCT obs_id AS id FROM observations)
)
SELECT id, [x0, x1, x2] AS features,
  1.5::DOUBLE * x0 + 0.3::DOUBLE * x1 + (-0.7)::DOUBLE * x2 + 0.0::DOUBLE + (un - 0.5) * 2 * 0.1::DOUBLE AS label
FROM u
