SELECT workspace_name, public_access, count(*) AS snapshots
FROM {{snapshots}} WHERE (public_access OR lake_access_enabled) AND time_generated > {{as_of}} - INTERVAL 24 HOUR
GROUP BY ALL
