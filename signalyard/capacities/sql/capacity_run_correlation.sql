WITH hours AS (
    SELECT date_trunc('hour', coalesce(end_time, start_time)) AS hour_start, count(*) AS run_count
    FROM {{runs}} JOIN workspace_items USING (item_id)
    WHERE item_type = 'DataPipeline' AND coalesce(end_time, start_time) > {{as_of}} - INTERVAL 24 HOUR GROUP BY 1
)
SELECT fetched_at AS time_generated, hour_start, capacity_id, workload_name, max_memory_percentage, run_count
FROM {{workloads}} JOIN hours ON hour_start = date_trunc('hour', fetched_at)
WHERE workload_state = 'Enabled' AND fetched_at > {{as_of}} - INTERVAL 24 HOUR
