SELECT time_generated, s.workspace_id, s.session_id, r.application_id, session_state,
    r.* EXCLUDE (time_generated, workspace_id, session_id, application_id, item_id)
FROM {{sessions}} s JOIN {{readings}} r
    ON r.application_id = coalesce(nullif(app_id, ''), nullif(s.application_id, ''), nullif(spark_application_id, ''))
WHERE session_state IN ('idle', 'busy', 'starting') AND (submitted < {{as_of}} - INTERVAL 24 HOUR) IS NOT TRUE
