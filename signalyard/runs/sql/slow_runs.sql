SELECT run_id, item_id, duration_ms, count(*) OVER item AS item_runs,
    median(duration_ms::DOUBLE) OVER item AS median_ms, duration_ms / median_ms AS slowdown
FROM {{runs}} WHERE lower(status) = 'completed' AND end_time >= start_time
WINDOW item AS (PARTITION BY item_id)
QUALIFY item_runs >= 5 AND median_ms > 0 AND duration_ms > 3 * median_ms
