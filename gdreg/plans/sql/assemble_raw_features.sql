-- One assembled feature vector and label per record.
SELECT rec_id,
  CASE WHEN coalesce(isfinite(amount), false) AND coalesce(isfinite(rate), false)
            AND item_count IS NOT NULL AND coalesce(isfinite(duration_s), false)
       THEN [amount, rate, item_count::DOUBLE, duration_s] END AS features,
  target AS label
FROM (SELECT DISTINCT ON (rec_id) * FROM raw_measurements)
