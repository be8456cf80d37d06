-- Requests, scored requests and prediction range per requested model.
WITH r AS (
  SELECT * FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY received_at) = 1
), s AS (
  SELECT r.req_id, r.model_id,
    CASE WHEN m.model_id IS NULL THEN 'unknown_model'
         WHEN r.features IS NULL OR len(r.features) <> m.num_features
              OR NOT coalesce(list_bool_and(list_transform(r.features, lambda x: coalesce(isfinite(x), false))), true)
         THEN 'invalid_features'
         ELSE 'ok' END AS status,
    list_reduce(list_transform(list_zip(m.coefficients, r.features), lambda t: t[1] * t[2]), lambda a, b: a + b)
      + m.intercept AS dot
  FROM r LEFT JOIN models m ON r.model_id = m.model_id
)
SELECT model_id, count(*) AS n_requests, count(*) FILTER (WHERE status = 'ok') AS n_scored,
  avg(dot) FILTER (WHERE status = 'ok') AS mean_prediction,
  min(dot) FILTER (WHERE status = 'ok') AS min_prediction,
  max(dot) FILTER (WHERE status = 'ok') AS max_prediction
FROM s GROUP BY model_id
