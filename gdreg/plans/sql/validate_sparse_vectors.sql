-- Status and number of stored entries of each distinct sparse row.
WITH s AS (SELECT DISTINCT ON (obs_id) obs_id, features, label FROM sparse_observations)
SELECT obs_id,
  CASE WHEN features IS NULL THEN 'null_vector'
       WHEN features.size IS NULL OR features.size <> 1000 THEN 'bad_size'
       WHEN features.indices IS NULL OR features."values" IS NULL THEN 'null_parts'
       WHEN len(features.indices) <> len(features."values") THEN 'length_mismatch'
       WHEN NOT coalesce(list_bool_and(list_transform(features.indices,
                 lambda i: coalesce(i >= 0 AND i < 1000, false))), true)
         OR NOT coalesce(list_bool_and(list_transform(range(1, len(features.indices)),
                 lambda k: features.indices[k + 1] > features.indices[k])), true) THEN 'bad_index'
       WHEN NOT coalesce(list_bool_and(list_transform(features."values",
                 lambda v: coalesce(isfinite(v), false))), true) THEN 'bad_value'
       WHEN NOT coalesce(isfinite(label), false) THEN 'bad_label'
       ELSE 'ok' END AS status,
  CASE WHEN features.indices IS NOT NULL THEN len(features.indices)::INTEGER END AS nnz
FROM s
