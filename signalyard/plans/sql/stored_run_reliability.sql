WITH finished AS (
    SELECT *, lower(status) = 'failed' AS did_fail FROM {{item_runs}}
    WHERE (item_type IN ('DataPipeline', 'Dataflow') OR item_type = 'SemanticModel' AND is_refresh)
        AND lower(status) IN ('completed', 'failed')
    QUALIFY row_number() OVER (
        PARTITION BY item_id, run_id ORDER BY start_time DESC, end_time DESC NULLS LAST, did_fail DESC
    ) = 1
)
SELECT item_id, item_type, coalesce(display_name, '') AS item_name, count(*) AS finished_runs,
    count(*) FILTER (did_fail) AS failed_runs, 100 * count(*) FILTER (NOT did_fail) / count(*) AS success_rate,
    avg(duration_ms) FILTER (NOT did_fail AND end_time >= start_time) AS avg_duration_ms, last_success,
    count(*) FILTER (did_fail AND (start_time <= last_success) IS NOT TRUE) AS failure_streak
FROM (SELECT *, max(start_time) FILTER (NOT did_fail) OVER (PARTITION BY item_id) AS last_success FROM finished)
GROUP BY ALL
