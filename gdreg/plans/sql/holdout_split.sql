-- Train/test split by hashed row id.
SELECT obs_id,
  CASE WHEN ('0x' || substr(md5('42:split:' || obs_id), 1, 8))::BIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT obs_id FROM observations)
