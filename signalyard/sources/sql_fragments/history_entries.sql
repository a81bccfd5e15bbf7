-- The objects (e) of each application's latest history responses.
SELECT * FROM (
    SELECT fetched_at, workspace_id, object_id, 'Application' AS category, doc AS e
    FROM {{responses: history_application}}
    UNION ALL
    SELECT fetched_at, workspace_id, object_id, 'Executor', unnest(json_extract(doc, '$[*]'))
    FROM {{responses: history_executors}}
    UNION ALL
    SELECT fetched_at, workspace_id, object_id, 'Job', unnest(json_extract(doc, '$[*]'))
    FROM {{responses: history_jobs}}
) WHERE json_type(e) = 'OBJECT'
