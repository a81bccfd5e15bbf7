WITH last_pages AS (
    SELECT * FROM landed_pages WHERE feed = 'activity_runs' AND run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT coalesce(item_id, '') AS item_id,
    coalesce(nullif({{text: rec | activityType}}, ''), {{text: rec | ActivityType}}, '') AS activity_type,
    count(*) AS activities,
    count(*) FILTER (coalesce(nullif({{text: rec | status}}, ''), {{text: rec | Status}}) = 'Failed')
        AS failed_activities,
    sum(coalesce(nullif({{integer: rec | output.rowsRead}}, 0), nullif({{integer: rec | output.dataRead}}, 0),
        {{integer: rec | output.recordsRead}}, 0))::BIGINT AS rows_read,
    sum(coalesce(nullif({{integer: rec | output.rowsWritten}}, 0), nullif({{integer: rec | output.dataWritten}}, 0),
        {{integer: rec | output.recordsWritten}}, 0))::BIGINT AS rows_written
FROM {{records: last_pages | activity_runs}} GROUP BY 1, 2
