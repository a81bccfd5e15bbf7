SELECT coalesce(created, fetched_at) AS time_generated, {{text: rec | Id}} AS activity_id,
    try_cast({{integer: rec | RecordType}} AS INT) AS record_type, created AS creation_time,
    {{text: rec | Operation}} AS operation_name, {{text: rec | OrganizationId}} AS organization_id,
    try_cast({{integer: rec | UserType}} AS INT) AS user_type, {{text: rec | UserKey}} AS user_key,
    {{text: rec | Workload}} AS workload, {{text: rec | UserId}} AS user_id, {{text: rec | ClientIP}} AS client_ip,
    {{text: rec | UserAgent}} AS user_agent, {{text: rec | Activity}} AS activity,
    {{text: rec | ActivityType}} AS activity_type, {{flag: rec | IsSuccess}} AS is_success,
    {{text: rec | RequestId}} AS request_id, {{text: rec | ArtifactId}} AS artifact_id,
    {{text: rec | ArtifactName}} AS artifact_name, {{text: rec | ItemName}} AS item_name,
    event_workspace AS workspace_id, {{text: rec | WorkspaceName}} AS workspace_name,
    {{text: rec | CapacityId}} AS capacity_id, {{text: rec | CapacityName}} AS capacity_name,
    {{text: rec | AppName}} AS app_name, {{text: rec | ObjectId}} AS object_id,
    {{text: rec | DatasetName}} AS dataset_name, {{text: rec | ReportName}} AS report_name,
    {{text: rec | ReportType}} AS report_type, {{text: rec | AppReportId}} AS app_report_id,
    {{text: rec | DistributionMethod}} AS distribution_method, {{text: rec | ConsumptionMethod}} AS consumption_method
FROM (
    SELECT *, {{time: {{text: rec | CreationTime}}}} AS created, {{text: rec | WorkspaceId}} AS event_workspace
    FROM {{records: {{raw: landed_pages}} | audit_feed}}
) WHERE event_workspace IN (SELECT workspace_id FROM workspace_items)
