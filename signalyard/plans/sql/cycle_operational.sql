SELECT source_name, workspace_id, count(*) AS collected, count(*) AS ingested FROM {{operational_records}} GROUP BY ALL
