-- Ten mini-batches by hashed row id.
SELECT obs_id, (('0x' || substr(md5('42:batch:' || obs_id), 1, 8))::BIGINT % 10)::INTEGER AS batch_id
FROM (SELECT DISTINCT obs_id FROM observations)
