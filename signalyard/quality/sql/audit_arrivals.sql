SELECT * FROM {{arrivals: workspace_items}}
UNION ALL SELECT * FROM {{arrivals: job_runs}}
UNION ALL SELECT * FROM {{arrivals: audit_events}}
UNION ALL SELECT * FROM {{arrivals: role_assignments}}
UNION ALL SELECT * FROM {{arrivals: workspace_snapshots}}
UNION ALL SELECT * FROM {{arrivals: capacity_polls}}
UNION ALL SELECT * FROM {{arrivals: livy_sessions}}
UNION ALL SELECT * FROM {{arrivals: resource_samples}}
UNION ALL SELECT * FROM {{arrivals: session_logs}}
UNION ALL SELECT * FROM {{arrivals: diagnostic_logs}}
UNION ALL SELECT * FROM {{arrivals: gateway_lines}}
UNION ALL SELECT * FROM {{arrivals: landed_pages}}
UNION ALL SELECT * FROM {{arrivals: detail_responses}}
