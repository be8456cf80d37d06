-- Valid rows per batch, batching by row id and by unit.
WITH v AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1
), ok AS (
  SELECT * FROM v WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1])
    AND isfinite(features[2]) AND isfinite(features[3]) AND isfinite(label)
), tagged AS (
  SELECT 'obs_id' AS key_kind, (('0x' || substr(md5('42:batch:' || obs_id), 1, 8))::BIGINT % 10)::INTEGER AS batch_id FROM ok
  UNION ALL
  SELECT 'unit_key', (('0x' || substr(md5('42:batch:' || unit_key), 1, 8))::BIGINT % 10)::INTEGER FROM ok
), grid AS (
  SELECT k AS key_kind, b::INTEGER AS batch_id FROM (VALUES ('obs_id'), ('unit_key')) t(k), range(10) r(b)
)
SELECT g.key_kind, g.batch_id, count(t.batch_id) AS n_rows
FROM grid g LEFT JOIN tagged t ON g.key_kind = t.key_kind AND g.batch_id = t.batch_id
GROUP BY g.key_kind, g.batch_id
