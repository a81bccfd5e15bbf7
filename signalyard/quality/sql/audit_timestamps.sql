WITH texts AS (
    SELECT 'job_runs.start_time_utc' AS field_name, start_time_utc AS value, fetched_at FROM {{raw: job_runs}}
    UNION ALL SELECT 'job_runs.end_time_utc', end_time_utc, fetched_at FROM {{raw: job_runs}}
    UNION ALL SELECT 'audit_events.creation_time', creation_time, fetched_at FROM {{raw: audit_events}}
    UNION ALL SELECT 'livy_sessions.submission_time', submission_time, fetched_at FROM {{raw: livy_sessions}}
)
SELECT field_name, fetched_at::DATE AS fetch_date, count(*) AS total_values,
    count(*) FILTER (trim(coalesce(value, ''), ' ') = '') AS missing_values, count(instant) AS readable_values,
    total_values - missing_values - readable_values AS unreadable_values,
    min(instant) AS earliest, max(instant) AS latest
FROM (SELECT *, {{time: value}} AS instant FROM texts) GROUP BY 1, 2
