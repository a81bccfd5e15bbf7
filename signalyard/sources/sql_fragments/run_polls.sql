-- Every polled run with its times.
SELECT *, {{millis: start_time | end_time}} AS duration_ms, start_time >= fetched_at - INTERVAL 24 HOUR AS is_recent
FROM (SELECT *, {{time: start_time_utc}} AS start_time, {{time: end_time_utc}} AS end_time FROM {{raw: job_runs}})
