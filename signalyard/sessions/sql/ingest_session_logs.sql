SELECT fetched_at AS collected_at, log_id, workspace_id, session_id, log_type,
    (place - greatest(line_count - 1000, 0))::INT AS line_number, {{strip: line}} AS log_message
FROM {{log_lines: {{raw: session_logs}}}}
WHERE lower(log_type) IN ('driver', 'executor', 'livy') AND line_number > 0 AND log_message <> ''
