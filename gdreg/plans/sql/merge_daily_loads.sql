-- What each UTC day's load adds to, corrects in or repeats of the observations before it.
WITH l AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM observations
), d AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY obs_id, load_day ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT obs_id, load_day, lag(load_day) OVER w IS NULL AS is_new,
    unit_key IS DISTINCT FROM lag(unit_key) OVER w OR features IS DISTINCT FROM lag(features) OVER w
      OR label IS DISTINCT FROM lag(label) OVER w OR observed_at IS DISTINCT FROM lag(observed_at) OVER w AS differs
  FROM d WINDOW w AS (PARTITION BY obs_id ORDER BY load_day)
), s AS (
  SELECT load_day, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new AND differs) AS n_corrected,
    count(*) FILTER (NOT is_new AND NOT differs) AS n_repeated
  FROM c GROUP BY load_day
)
SELECT load_day, n_new, n_corrected, n_repeated, CAST(sum(n_new) OVER (ORDER BY load_day) AS BIGINT) AS n_current FROM s
