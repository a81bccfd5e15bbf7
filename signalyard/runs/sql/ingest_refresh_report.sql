WITH refreshes AS (
    SELECT p.*, coalesce(nullif(i.display_name, ''), i.model_name) AS dataset_name,
        {{time: coalesce(nullif({{text: rec | endTimeUtc}}, ''), {{text: rec | startTimeUtc}})}} AS time_generated,
        {{time: {{text: rec | startTimeUtc}}}} AS start_time, {{time: {{text: rec | endTimeUtc}}}} AS end_time
    FROM {{records: {{raw: landed_pages}} | job_instances}} p JOIN workspace_items i USING (item_id)
    WHERE i.item_type = 'SemanticModel'
        AND (NOT json_exists(rec, '$.jobType') OR {{text: rec | jobType}} = 'DefaultDatasetRefresh')
)
SELECT time_generated, workspace_id, item_id AS dataset_id, dataset_name, {{text: rec | id}} AS refresh_id,
    {{text: rec | invokeType}} AS refresh_type, {{text: rec | status}} AS status, start_time, end_time,
    {{millis: start_time | end_time}} AS duration_ms, {{text: rec | rootActivityId}} AS root_activity_id,
    {{text: rec | failureReason.errorCode}} AS error_code,
    coalesce({{text: rec | failureReason.message}}, nullif({{text: rec | failureReason}}, '')) AS error_message
FROM refreshes WHERE time_generated >= fetched_at - INTERVAL 168 HOUR
