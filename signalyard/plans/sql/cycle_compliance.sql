SELECT source_name, coalesce(scope, '') AS scope_id, count(*) AS collected, count(*) AS ingested
FROM (
    SELECT lower(assignment_type) || '_permissions' AS source_name,
        if(assignment_type = 'Capacity', capacity_id, workspace_id) AS scope
    FROM role_assignments WHERE assignment_type IN ('Workspace', 'Item', 'Capacity')
    UNION ALL
    SELECT 'data_lineage', workspace_id FROM workspace_items
    UNION ALL
    SELECT 'semantic_models', unnest([workspace_id, workspace_id]) FROM workspace_items
    WHERE item_type = 'SemanticModel'
) GROUP BY 1, 2
