SELECT field_name,
    CASE WHEN coalesce(id, '') = '' THEN 'missing'
        WHEN regexp_full_match(id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') THEN 'valid'
        ELSE 'invalid' END AS verdict,
    count(*) AS row_total, count(DISTINCT id) AS distinct_values
FROM audit_events UNPIVOT INCLUDE NULLS (
    id FOR field_name IN (event_id, workspace_id, caller_workspace_id, capacity_id, object_id, artifact_id)
) GROUP BY ALL
