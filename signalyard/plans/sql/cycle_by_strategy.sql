WITH records AS (
    SELECT workspace_id, false AS is_covered FROM {{operational_records}}
    UNION ALL
    SELECT item_workspace_id, item_type = 'SemanticModel' FROM {{item_runs}}
    WHERE item_type IN ('DataPipeline', 'Dataflow') OR item_type = 'SemanticModel' AND is_refresh
    UNION ALL
    SELECT workspace_id, true FROM workspace_items WHERE item_type = 'SemanticModel'
    UNION ALL
    SELECT workspace_id, true FROM {{events}} WHERE is_recent IS NOT FALSE
), workspaces AS (
    SELECT workspace_id, monitoring_state = 'enabled' AS monitoring_enabled FROM {{monitoring}} WHERE item_count > 0
)
SELECT workspace_id, monitoring_enabled, if(monitoring_enabled, 6, 8) AS collected_sources,
    if(monitoring_enabled, 2, 0) AS skipped_sources,
    count(is_covered) FILTER (NOT (is_covered AND monitoring_enabled)) AS total_records
FROM workspaces LEFT JOIN records USING (workspace_id) GROUP BY ALL
