"""Raw table schemas. Each ends with ``fetched_at``, the timestamp of the poll that fetched the row."""

from collections.abc import Iterable

# Measures recorded in each resource sample of a Spark driver, an executor or a whole application.
MEASURE_TYPES = {
    "cpu_usage_percent": "double",
    "memory_usage_percent": "double",
    "memory_used_mb": "bigint",
    "memory_total_mb": "bigint",
    "disk_used_mb": "bigint",
    "disk_total_mb": "bigint",
    "network_read_mb": "bigint",
    "network_write_mb": "bigint",
    "gc_time_ms": "bigint",
    "shuffle_read_mb": "bigint",
    "shuffle_write_mb": "bigint",
    "tasks_active": "int",
    "tasks_completed": "int",
    "tasks_failed": "int",
}


def build_measures_ddl(measures: Iterable[str] = MEASURE_TYPES) -> str:
    """Build the DDL field list for the given measures (all by default)."""
    return ", ".join(f"{name} {MEASURE_TYPES[name]}" for name in measures)


def build_samples_schema(measures: Iterable[str] = MEASURE_TYPES) -> str:
    """Build the resource samples schema with only the given measures in each nested struct."""
    measures_ddl = build_measures_ddl(measures)
    return f"""
        application_id string, session_id string, workspace_id string, item_id string, sample_time string,
        driver struct<{measures_ddl}>, executors array<struct<executor_id string, {measures_ddl}>>,
        aggregates struct<{measures_ddl}>, fetched_at timestamp"""


_LOG_DDL = "log_id bigint, session_id string, workspace_id string, log_type string, log_text string, fetched_at timestamp"

RAW_SCHEMAS = {
    "workspace_items": """
        item_id string, workspace_id string, item_type string, display_name string, model_name string,
        description string, created_date string, modified_date string, created_by string, modified_by string,
        configured_by string, is_refreshable boolean, fetched_at timestamp""",
    "job_runs": """
        run_id string, item_id string, workspace_id string, job_type string, invoke_type string, status string,
        start_time_utc string, end_time_utc string, root_activity_id string, failure_reason string,
        fetched_at timestamp""",
    "audit_events": """
        event_id string, creation_time string, user_id string, user_key string, activity string,
        operation_name string, is_success boolean, request_id string, workload string, client_ip string,
        organization_id string, workspace_id string, work_space_name string, workspace_name string,
        item_name string, item_type string, object_id string, artifact_id string, artifact_name string,
        capacity_id string, capacity_name string, caller_workspace_id string, fetched_at timestamp""",
    "role_assignments": """
        principal_id string, principal_type string, principal_display_name string, role_name string,
        access_right string, assignment_type string, workspace_id string, capacity_id string, item_id string,
        fetched_at timestamp""",
    "workspace_snapshots": """
        workspace_id string, endpoint string, http_status int, display_name string, workspace_type string,
        workspace_state string, capacity_id string, lake_access_enabled boolean,
        settings struct<access_point_enabled boolean, public_internet_access string, read_only_state boolean,
                        managed_virtual_network string, git_enabled boolean, data_access_roles array<string>>,
        git_connection struct<git_connection_id string, repository_url string>, data_classification string,
        sensitivity_label struct<label_id string>, compliance_flags struct<is_compliant boolean>,
        is_on_dedicated_capacity boolean, created_date string, modified_date string, description string,
        fetched_at timestamp""",
    "capacity_polls": """
        poll_id bigint, capacity_id string,
        workloads array<struct<name string, state string, max_memory_percentage int>>, fetched_at timestamp""",
    "livy_sessions": """
        session_id string, workspace_id string, item_id string, session_name string, kind string,
        session_state string, owner_id string, proxy_user string, submission_time string, spark_version string,
        driver_log_url string, tags string, app_id string, application_id string, spark_application_id string,
        created_at string, created_time string, last_updated_at string, last_updated_time string,
        spark_ui_url string, app_info struct<spark_ui_url string>, log_tail array<string>, logs array<string>,
        fetched_at timestamp""",
    "resource_samples": build_samples_schema(),
    "session_logs": _LOG_DDL,
    "diagnostic_logs": _LOG_DDL,
    "gateway_lines": """
        computer string, folder string, file_name string, channel string, provider string, event_level int,
        raw_data string, fetched_at timestamp""",
    "landed_pages": """
        page_id bigint, feed string, workspace_id string, item_id string, run_id string, record_kind string,
        body string, fetched_at timestamp""",
    "detail_responses": """
        response_id bigint, endpoint string, workspace_id string, object_id string, http_status int, body string,
        fetched_at timestamp""",
}
