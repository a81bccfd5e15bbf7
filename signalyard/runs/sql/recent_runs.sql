SELECT item_type,
    row_number() OVER (PARTITION BY item_type ORDER BY coalesce(end_time, start_time) DESC, run_id)::INT
        AS recency_rank,
    coalesce(end_time, start_time) AS time_generated, run_id, item_id, status, root_activity_id, failure_reason
FROM {{runs}} JOIN workspace_items USING (item_id)
WHERE item_type IN ('DataPipeline', 'Dataflow') AND time_generated > {{as_of}} - INTERVAL 24 HOUR
QUALIFY recency_rank <= 20
