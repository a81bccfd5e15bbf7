SELECT 'refresh' AS record_kind, coalesce(end_time, start_time) AS time_generated, item_workspace_id AS workspace_id,
    item_id AS dataset_id, display_name AS dataset_name, run_id AS refresh_id, status, start_time, end_time,
    duration_ms, invoke_type, job_type, root_activity_id, failure_reason
FROM {{item_runs}} WHERE item_type = 'SemanticModel' AND is_refresh
UNION ALL BY NAME
SELECT 'metadata' AS record_kind, fetched_at AS time_generated, workspace_id, item_id AS dataset_id,
    display_name AS dataset_name, description, {{time: created_date}} AS created_date,
    {{time: modified_date}} AS modified_date, created_by, modified_by
FROM {{raw: workspace_items}} WHERE item_type = 'SemanticModel'
