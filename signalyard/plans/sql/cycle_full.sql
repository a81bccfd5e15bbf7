SELECT source_name, scope_id, count(*) AS collected, count(*) AS ingested
FROM (
    SELECT 'flow_runs' AS source_name, item_workspace_id AS scope_id FROM {{item_runs}}
    WHERE item_type IN ('DataPipeline', 'Dataflow')
    UNION ALL
    SELECT 'dataset_refreshes', item_workspace_id FROM {{item_runs}} WHERE item_type = 'SemanticModel' AND is_refresh
    UNION ALL
    SELECT 'dataset_refreshes', workspace_id FROM workspace_items WHERE item_type = 'SemanticModel'
    UNION ALL
    SELECT 'user_activity', coalesce(nullif(workspace_id, ''), caller_workspace_id) FROM {{events}}
    WHERE is_recent IS NOT FALSE
    UNION ALL
    SELECT 'capacity_utilization', capacity_id FROM {{workloads}}
) GROUP BY ALL
