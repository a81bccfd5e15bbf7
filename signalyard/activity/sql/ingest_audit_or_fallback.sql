WITH denied AS (
    SELECT workspace_id FROM workspace_snapshots WHERE endpoint = 'admin'
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC) = 1 AND http_status = 403
)
SELECT 'feed' AS origin, workspace_id, time_generated, activity_id, activity, operation_name, user_id
FROM {{ingest_audit_pages}} WHERE workspace_id NOT IN (FROM denied)
UNION ALL
SELECT 'fallback', workspace_id, time_generated, activity_id, activity, operation_name, user_id
FROM {{ingest_access_fallback}}
WHERE workspace_id IN (FROM denied) AND workspace_id IN (SELECT workspace_id FROM workspace_items)
