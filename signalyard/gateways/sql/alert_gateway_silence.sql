-- The gaps of over an hour between a machine's execution lines.
SELECT computer, last_seen, last_seen + INTERVAL 1 HOUR AS alert_at,
    lead(last_seen) OVER (PARTITION BY computer ORDER BY last_seen) AS resumed_at
FROM (SELECT DISTINCT computer, time_generated AS last_seen FROM {{report: QueryExecutionReport}})
QUALIFY coalesce(resumed_at, {{as_of}}) > alert_at
