-- Each execution once for each of the three 15-minute windows that hold it.
SELECT *, window_start + INTERVAL 15 MINUTE AS window_end
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, time_generated) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {{executions}}
)
