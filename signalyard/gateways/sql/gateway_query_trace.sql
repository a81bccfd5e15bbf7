WITH starts AS (
    SELECT f[1] AS query_tracking_id, f[2] AS gateway_id, min({{time: f[6]}}) AS start_time
    FROM {{report: QueryStartReport}} GROUP BY ALL HAVING start_time IS NOT NULL
), ends AS (
    SELECT query_tracking_id, gateway_id, max(end_time) AS end_time
    FROM {{executions}} WHERE end_time IS NOT NULL GROUP BY ALL
)
SELECT query_tracking_id, gateway_id, start_time, end_time, {{millis: start_time | end_time}} AS elapsed_ms,
    CASE WHEN start_time IS NULL THEN 'no_start' WHEN end_time IS NULL THEN 'no_end' ELSE 'matched' END AS trace_state
FROM starts FULL JOIN ends USING (query_tracking_id, gateway_id) WHERE query_tracking_id <> ''
