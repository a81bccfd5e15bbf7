WITH RECURSIVE links AS {{links}}, last_runs AS (
    SELECT item_id, lower(status) AS outcome FROM {{runs}}
    WHERE start_time IS NOT NULL AND outcome IN ('completed', 'failed')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY start_time DESC, run_id DESC) = 1
), exposed (item_id, failed_item_id, hops) USING KEY (item_id) AS (
    SELECT item_id, item_id, 0 FROM last_runs WHERE outcome = 'failed'
    UNION ALL
    SELECT l.target, min(e.failed_item_id), min(e.hops) + 1 FROM exposed e JOIN links l ON l.source = e.item_id
    ANTI JOIN recurring.exposed known ON known.item_id = l.target GROUP BY l.target
)
SELECT * FROM exposed
