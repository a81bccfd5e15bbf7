WITH kinds (record_kind, further) AS (VALUES
    ('Notebook', 'WorkspaceId ExecutionCount LastRunTime Status'),
    ('SemanticModel', 'WorkspaceId RefreshCount LastRefreshTime Status'),
    ('User', 'WorkspaceId Role AssignmentTime'),
    ('Datamart', 'WorkspaceId TableCount RowCount LastRefreshTime'),
    ('Pipeline', 'OperationCount LastRunTime Status'),
    ('App', 'WorkspaceId UserCount LastAccessed'),
    ('Import', 'WorkspaceId RowCount Status LastImportTime'),
    ('Database', 'WorkspaceId TableCount DataSizeMB QueryCount IngestionStatus'),
    ('Lakehouse', 'WorkspaceId TableCount FilesCount StorageSizeGB LastRefreshTime'),
    ('Gateway', 'Status Version DataSourceCount LastHeartbeat LoadPercentage'),
    ('Report', 'WorkspaceId ViewCount UniqueUsers AvgLoadTimeMs LastAccessed')
), checked AS (
    SELECT page_id, element_number, record_kind, list_sort(list_filter(
        string_split(concat('TimeGenerated', ' ' || record_kind || 'Id ' || record_kind || 'Name ' || further), ' '),
        lambda wanted: NOT list_contains(json_keys(rec), wanted)
    )) AS missing_keys
    FROM {{records: {{distinct: landed_pages}} | custom}} LEFT JOIN kinds USING (record_kind)
)
SELECT page_id, element_number, record_kind, missing_keys = [] AS is_valid, missing_keys FROM checked
