WITH sources AS (
    SELECT *, unnest([
        'pipeline_execution', 'dataflow_execution', 'capacity_utilization', 'user_activity', 'dataset_refresh',
        'lake_storage', 'spark_jobs', 'notebooks', 'git_integration'
    ]) AS source_name,
    unnest(['core', 'core', 'core', 'overlap', 'overlap', 'other', 'other', 'other', 'other']) AS kind
    FROM (SELECT *, unnest(['auto', 'full', 'complement', 'minimal']) AS strategy FROM {{monitoring}})
)
SELECT workspace_id, strategy, source_name, monitoring_state,
    CASE WHEN kind = 'core' OR kind = 'overlap' AND monitoring_state = 'disabled' THEN 'none'
        WHEN kind = 'overlap' AND monitoring_state = 'enabled' THEN 'high' ELSE 'unknown' END AS conflict_level,
    CASE strategy WHEN 'full' THEN true WHEN 'minimal' THEN kind = 'core' WHEN 'complement' THEN conflict_level = 'none'
        ELSE kind <> 'overlap' OR monitoring_state = 'disabled' END AS should_collect
FROM sources
