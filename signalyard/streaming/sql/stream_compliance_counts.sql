SELECT make_timestamp((epoch_us(time_generated) + 86399999999) // 86400000000 * 86400000000) AS check_time,
    workspace_name, public_access, count(*) AS snapshots
FROM {{snapshots}} WHERE public_access OR lake_access_enabled GROUP BY ALL
