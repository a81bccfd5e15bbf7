SELECT fetched_at AS time_generated, workspace_id, item_id AS job_definition_id,
    coalesce(display_name, '') AS job_definition_name, run_id, coalesce(status, '') AS status, start_time, end_time,
    duration_ms
FROM {{item_runs}} WHERE item_type = 'SparkJobDefinition'
