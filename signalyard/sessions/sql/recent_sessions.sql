SELECT session_id,
    coalesce({{time: last_updated_at}}, {{time: last_updated_time}}, {{time: created_at}}, {{time: created_time}},
        s.fetched_at) AS time_generated,
    s.workspace_id, session_name, session_state,
    try_cast({{integer: d.doc | numExecutors}} AS INT) AS executor_count,
    try_cast({{integer: d.doc | executorCores}} AS INT) AS executor_cores
FROM {{sessions}} s LEFT JOIN {{responses: session_detail}} d ON d.object_id = s.session_id
WHERE time_generated > {{as_of}} - INTERVAL 24 HOUR
