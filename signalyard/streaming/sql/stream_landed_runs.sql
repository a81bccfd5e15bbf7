SELECT page_id, element_number, coalesce(end_time, start_time, p.fetched_at) AS time_generated, p.workspace_id,
    p.item_id, item_type, display_name AS item_name, {{text: rec | id}} AS run_id, {{text: rec | status}} AS status,
    start_time, end_time, {{millis: start_time | end_time}} AS duration_ms
FROM (
    SELECT *, {{time: {{text: rec | startTimeUtc}}}} AS start_time, {{time: {{text: rec | endTimeUtc}}}} AS end_time
    FROM {{records: {{distinct: landed_pages}} | job_instances}}
) p LEFT JOIN workspace_items USING (item_id)
