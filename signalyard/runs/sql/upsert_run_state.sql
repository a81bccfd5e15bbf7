SELECT run_id, workspace_id, item_id, status, start_time, end_time, duration_ms, failure_reason,
    min(fetched_at) OVER (PARTITION BY run_id) AS first_seen, fetched_at AS last_seen
FROM {{run_polls}} QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
