-- One row per record of the operational cycle.
SELECT CASE item_type WHEN 'Lakehouse' THEN 'lake_storage' WHEN 'Notebook' THEN 'notebooks'
    ELSE 'spark_jobs' END AS source_name, workspace_id
FROM (
    SELECT item_type, workspace_id FROM workspace_items
    UNION ALL
    SELECT item_type, item_workspace_id FROM {{item_runs}} WHERE item_type <> 'Lakehouse'
) WHERE item_type IN ('Lakehouse', 'Notebook', 'SparkJobDefinition')
UNION ALL
SELECT 'git_integration', object_id FROM {{responses: git_status}} WHERE json_type(doc) = 'OBJECT'
