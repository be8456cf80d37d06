-- Rows and distinct ids per status over every delivered row.
SELECT status, count(*) AS n_rows, count(DISTINCT obs_id) AS n_ids
FROM (
  SELECT obs_id,
    CASE WHEN features IS NULL THEN 'null_features'
         WHEN len(features) <> 3 THEN 'wrong_length'
         WHEN NOT (coalesce(isfinite(features[1]), false) AND coalesce(isfinite(features[2]), false)
                   AND coalesce(isfinite(features[3]), false)) THEN 'bad_element'
         WHEN NOT coalesce(isfinite(label), false) THEN 'bad_label'
         ELSE 'ok' END AS status
  FROM observations)
GROUP BY status
