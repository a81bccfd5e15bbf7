SELECT *, collected AS ingested FROM (
    SELECT unnest(['real_time_intelligence', 'mirroring', 'ml_ai']) AS source_name, workspace_id,
        unnest([real_time, mirrored, learning]) AS collected
    FROM (
        SELECT workspace_id, count(*) FILTER (item_type IN ('Eventhouse', 'KQLDatabase', 'Eventstream')) AS real_time,
            count(*) FILTER (item_type = 'MirroredDatabase') AS mirrored,
            count(*) FILTER (item_type IN ('MLModel', 'MLExperiment')) AS learning
        FROM workspace_items GROUP BY ALL
    )
)
