WITH polls AS {{distinct: workspace_snapshots}}
SELECT workspace_id, fetched_at AS time_generated, coalesce(display_name, '') AS workspace_name,
    coalesce(workspace_type, '') AS workspace_type, coalesce(workspace_state, '') AS workspace_state,
    coalesce(capacity_id, '') AS capacity_id, lake_access_enabled IS TRUE AS lake_access_enabled,
    settings.access_point_enabled IS TRUE AS access_point_enabled,
    coalesce(settings.public_internet_access, '') AS public_internet_access,
    settings.read_only_state IS TRUE AS read_only_state,
    coalesce(settings.managed_virtual_network, '') AS managed_virtual_network,
    settings.git_enabled IS TRUE AS git_enabled, coalesce(git_connection.git_connection_id, '') AS git_connection_id,
    coalesce(git_connection.repository_url, '') AS git_repository_url,
    coalesce(data_classification, '') AS data_classification,
    coalesce(sensitivity_label.label_id, '') AS sensitivity_label,
    compliance_flags.is_compliant IS TRUE AS is_compliant,
    is_on_dedicated_capacity IS TRUE AS is_on_dedicated_capacity, {{time: created_date}} AS created_date,
    {{time: modified_date}} AS modified_date, coalesce(description, '') AS description,
    endpoint = 'limited' AS is_limited,
    CASE WHEN is_limited THEN 'Limited data - requires admin permissions for full workspace config' END AS note
FROM polls p
WHERE http_status = 200 AND (endpoint = 'admin' OR endpoint = 'limited' AND EXISTS (
    SELECT 1 FROM polls denied
    WHERE denied.workspace_id = p.workspace_id AND denied.fetched_at = p.fetched_at
        AND denied.endpoint = 'admin' AND denied.http_status = 403
))
