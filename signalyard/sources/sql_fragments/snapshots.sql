-- The successful configuration polls with the values that the reports use.
SELECT workspace_id, endpoint, capacity_id, fetched_at AS time_generated,
    coalesce(display_name, '') AS workspace_name,
    lake_access_enabled IS TRUE AS lake_access_enabled,
    settings.access_point_enabled IS TRUE AS access_point_enabled,
    settings.git_enabled IS TRUE AS git_enabled,
    is_on_dedicated_capacity IS TRUE AS is_on_dedicated_capacity,
    (lower(settings.public_internet_access) IN ('enabled', 'true')) IS TRUE AS public_access,
    coalesce(data_classification, '') AS data_classification,
    coalesce(sensitivity_label.label_id, '') AS sensitivity_label
FROM {{raw: workspace_snapshots}} WHERE http_status = 200
