SELECT strategy, monitoring_state, workspaces,
    workspaces * CASE strategy WHEN 'full' THEN 9 WHEN 'minimal' THEN 3
        WHEN 'auto' THEN if(monitoring_state = 'disabled', 9, 7)
        ELSE if(monitoring_state = 'disabled', 5, 3) END AS collected_sources,
    workspaces * 9 AS total_sources
FROM (
    SELECT *, unnest(['auto', 'full', 'complement', 'minimal']) AS strategy
    FROM (SELECT monitoring_state, count(*) AS workspaces FROM {{monitoring}} GROUP BY ALL)
)
