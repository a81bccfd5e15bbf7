SELECT store_name, fetched_at::DATE AS event_date, retention_days,
    count(*) FILTER (fetched_at >= {{as_of}} - to_days(retention_days)) AS rows_kept,
    count(*) FILTER (fetched_at < {{as_of}} - to_days(retention_days)) AS rows_removed
FROM (
    SELECT 'job_runs' AS store_name, 30 AS retention_days, fetched_at FROM {{raw: job_runs}}
    UNION ALL SELECT 'audit_events', 30, fetched_at FROM {{raw: audit_events}}
    UNION ALL SELECT 'role_assignments', 90, fetched_at FROM {{raw: role_assignments}}
    UNION ALL SELECT endpoint, if(endpoint = 'lineage', 90, 60), fetched_at FROM {{raw: detail_responses}}
    WHERE endpoint IN ('lineage', 'mirror_status')
) GROUP BY ALL
