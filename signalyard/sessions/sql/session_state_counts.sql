SELECT workspace_id, coalesce(session_state, 'unknown') AS session_state, count(*) AS sessions
FROM {{sessions}} GROUP BY 1, 2
