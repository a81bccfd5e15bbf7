WITH models AS (
    SELECT *, item_id AS dataset_id, {{as_of}} AS time_generated, coalesce(display_name, '') AS dataset_name
    FROM workspace_items WHERE item_type = 'SemanticModel'
), refreshes AS (
    SELECT item_id, run_id, lower(status) AS outcome FROM {{runs}}
    WHERE coalesce(job_type = 'DefaultDatasetRefresh', true) AND start_time >= {{as_of}} - INTERVAL 24 HOUR
)
SELECT dataset_id, 'Metadata' AS record_type, time_generated, workspace_id, dataset_name, is_refreshable,
    coalesce(configured_by, '') AS configured_by, {{time: created_date}} AS created_date
FROM models
UNION ALL BY NAME
SELECT dataset_id, 'RefreshSummary' AS record_type, time_generated, workspace_id, dataset_name,
    count(run_id) AS total_refreshes, count(*) FILTER (outcome = 'completed') AS completed_refreshes,
    count(*) FILTER (outcome = 'failed') AS failed_refreshes
FROM models LEFT JOIN refreshes USING (item_id) GROUP BY ALL
