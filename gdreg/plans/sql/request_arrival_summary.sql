-- Daily delivered rows, requests, late requests and longest delay.
WITH first AS (
  SELECT req_id, sent_at, received_at FROM score_requests
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY received_at) = 1
), rows AS (
  SELECT f.req_id, CAST(timezone('UTC', f.sent_at) AS DATE) AS day,
    (epoch_us(f.received_at) - epoch_us(f.sent_at)) / 1e6 AS first_delay,
    (epoch_us(q.received_at) - epoch_us(q.sent_at)) / 1e6 AS delay
  FROM score_requests q JOIN first f USING (req_id)
)
SELECT day, count(*) AS n_rows, count(DISTINCT req_id) AS n_requests,
  count(DISTINCT req_id) FILTER (WHERE first_delay > 600) AS n_late, max(delay) AS max_delay_s
FROM rows GROUP BY day
