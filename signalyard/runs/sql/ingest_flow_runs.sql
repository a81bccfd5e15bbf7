SELECT coalesce(end_time, start_time) AS time_generated, workspace_id, item_type, item_id, display_name AS item_name,
    run_id, status, start_time, end_time, duration_ms, invoke_type, job_type, root_activity_id, failure_reason
FROM {{item_runs}} WHERE item_type IN ('DataPipeline', 'Dataflow')
