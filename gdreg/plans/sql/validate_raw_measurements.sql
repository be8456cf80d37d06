-- Which raw records can train a model.
SELECT rec_id,
  CASE WHEN NOT (coalesce(isfinite(amount), false) AND coalesce(isfinite(rate), false)
                 AND item_count IS NOT NULL AND coalesce(isfinite(duration_s), false)) THEN 'missing_input'
       WHEN NOT coalesce(isfinite(target), false) THEN 'missing_target'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (rec_id) * FROM raw_measurements)
