"""Factories for synthetic raw-table rows that populate only the non-nullable columns by default."""

import json

from tests.support import iso_ago


def _json(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def item(item_id: str, item_type: str, **fields) -> dict:
    return {"item_id": item_id, "item_type": item_type, "workspace_id": "w", **fields}


def run(run_id: str, item_id: str = "flow", **fields) -> dict:
    defaults = {
        "workspace_id": "w",
        "status": "Completed",
        "start_time_utc": iso_ago(hours=1),
    }
    return {"run_id": run_id, "item_id": item_id, **defaults, **fields}


def make_event(event_id: str, **fields) -> dict:
    defaults = {
        "caller_workspace_id": "caller",
        "workspace_id": "w",
        "creation_time": iso_ago(hours=1),
    }
    return {"event_id": event_id, **defaults, **fields}


def make_grant(principal_id: str | None, **fields) -> dict:
    defaults = {
        "role_name": "Admin",
        "assignment_type": "Workspace",
        "workspace_id": "w",
    }
    return {"principal_id": principal_id, **defaults, **fields}


def make_snapshot(workspace_id: str, **fields) -> dict:
    return {
        "workspace_id": workspace_id,
        "endpoint": "admin",
        "http_status": 200,
        **fields,
    }


def session(session_id: str, **fields) -> dict:
    return {"session_id": session_id, "workspace_id": "w", **fields}


def sample(application_id: str, **fields) -> dict:
    return {
        "application_id": application_id,
        "session_id": "s",
        "workspace_id": "w",
        **fields,
    }


def log(log_id: int, text: str | None, **fields) -> dict:
    return {
        "log_id": log_id,
        "log_text": text,
        "session_id": "s",
        "workspace_id": "w",
        "log_type": "executor",
    } | fields


def make_page(page_id: int, feed: str, body, **fields) -> dict:
    return {
        "page_id": page_id,
        "feed": feed,
        "body": _json(body),
        "workspace_id": "w",
        **fields,
    }


def response(response_id: int, endpoint: str, object_id: str, body, **fields) -> dict:
    identifiers = {
        "response_id": response_id,
        "endpoint": endpoint,
        "object_id": object_id,
        "workspace_id": "w",
    }
    return {**identifiers, "http_status": 200, "body": _json(body), **fields}


def make_report_line(report: str, raw_data: str | None, **fields) -> dict:
    return {
        "computer": "pc",
        "file_name": f"{report}_1.csv",
        "raw_data": raw_data,
        **fields,
    }


def execution(success: str = "true", milliseconds: int | str = 5, **fields) -> dict:
    return make_report_line(
        "QueryExecutionReport",
        f"q,g,source,Import,{milliseconds},1,{success},,",
        **fields,
    )
