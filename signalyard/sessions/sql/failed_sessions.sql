SELECT session_id,
    coalesce({{time: last_updated_at}}, {{time: last_updated_time}}, {{time: created_at}}, {{time: created_time}},
        fetched_at) AS time_generated,
    workspace_id, session_name, session_state, coalesce(nullif(log_tail, []), nullif(logs, [])) AS log_lines
FROM {{sessions}} WHERE session_state IN ('error', 'dead', 'killed') AND time_generated > {{as_of}} - INTERVAL 24 HOUR
