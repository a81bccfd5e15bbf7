WITH polls AS (
    SELECT DISTINCT workspace_id, time_generated,
        struct_pack(lake_access_enabled, git_enabled, public_access, data_classification, is_on_dedicated_capacity)
            AS tracked
    FROM {{snapshots}} WHERE endpoint = 'admin'
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY time_generated)
        - row_number() OVER (PARTITION BY workspace_id, tracked ORDER BY time_generated) AS island
    FROM polls
), versions AS (
    SELECT workspace_id, tracked, min(time_generated) AS valid_from, count(*) AS snapshots
    FROM islands GROUP BY workspace_id, tracked, island
)
SELECT workspace_id, row_number() OVER w::INT AS version_number, valid_from, lead(valid_from) OVER w AS valid_to,
    tracked.*, snapshots
FROM versions WINDOW w AS (PARTITION BY workspace_id ORDER BY valid_from)
