WITH operational AS (SELECT workspace_id, count(*) AS n FROM {{operational_records}} GROUP BY ALL),
grants AS (
    SELECT workspace_id, count(*) AS n FROM role_assignments WHERE assignment_type IN ('Workspace', 'Item') GROUP BY ALL
), items AS (
    SELECT workspace_id, count(*) + 2 * count(*) FILTER (item_type = 'SemanticModel') AS n,
        count(*) FILTER (item_type IN (
            'Eventhouse', 'KQLDatabase', 'Eventstream', 'MirroredDatabase', 'MLModel', 'MLExperiment'
        )) AS advanced_records
    FROM workspace_items GROUP BY ALL
)
SELECT workspace_id, coalesce(operational.n, 0) AS operational_records,
    coalesce(grants.n, 0) + items.n AS compliance_records, advanced_records,
    operational_records + compliance_records + advanced_records AS total_collected, total_collected AS total_ingested
FROM items LEFT JOIN operational USING (workspace_id) LEFT JOIN grants USING (workspace_id)
