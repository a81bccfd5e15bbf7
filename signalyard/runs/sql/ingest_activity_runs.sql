WITH steps AS (
    SELECT *,
        {{time: coalesce(nullif({{text: rec | startTimeUtc}}, ''), nullif({{text: rec | activityRunStart}}, ''),
            {{text: rec | ActivityRunStart}})}} AS start_time,
        {{time: coalesce(nullif({{text: rec | endTimeUtc}}, ''), nullif({{text: rec | activityRunEnd}}, ''),
            {{text: rec | ActivityRunEnd}})}} AS end_time,
        coalesce(nullif({{integer: rec | durationInMs}}, 0), {{integer: rec | DurationInMs}}) AS stated_ms,
        CASE WHEN json_type(rec, '$.output') = 'OBJECT' THEN json_extract(rec, '$.output') END AS o
    FROM {{records: {{raw: landed_pages}} | activity_runs}}
    WHERE run_id IN (SELECT run_id FROM job_runs JOIN workspace_items USING (item_id) WHERE item_type = 'DataPipeline')
)
SELECT coalesce(end_time, start_time, fetched_at) AS time_generated, workspace_id, item_id, run_id,
    coalesce(nullif({{text: rec | activityName}}, ''), {{text: rec | ActivityName}}) AS activity_name,
    coalesce(nullif({{text: rec | activityType}}, ''), {{text: rec | ActivityType}}) AS activity_type,
    coalesce(nullif({{text: rec | status}}, ''), {{text: rec | Status}}) AS status,
    start_time, end_time,
    CASE WHEN coalesce(stated_ms, 0) = 0 AND start_time IS NOT NULL AND end_time IS NOT NULL
        THEN {{millis: start_time | end_time}} ELSE stated_ms END AS duration_ms,
    coalesce(nullif({{integer: o | dataRead}}, 0), nullif({{integer: o | rowsRead}}, 0),
        nullif({{integer: o | recordsRead}}, 0), {{integer: o | bytesRead}}) AS data_read,
    coalesce(nullif({{integer: o | dataWritten}}, 0), nullif({{integer: o | rowsWritten}}, 0),
        nullif({{integer: o | recordsWritten}}, 0), {{integer: o | bytesWritten}}) AS data_written,
    coalesce(nullif({{integer: o | recordsProcessed}}, 0), nullif({{integer: o | rowsProcessed}}, 0),
        {{integer: o | itemsProcessed}}) AS records_processed,
    CASE WHEN len(json_keys(o)) > 0 THEN o::VARCHAR END AS execution_statistics,
    {{text: rec | error.code}} AS error_code, {{text: rec | error.message}} AS error_message
FROM steps
