"""Settings for loads and cycles, validated before any data is read."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from signalyard.functions.text import GUID
from signalyard.operators.latest import MAX_PER_KEY

# Default reference time for jobs. It is fixed so that results never depend on the run date.
DEFAULT_AS_OF = datetime(2025, 6, 1, tzinfo=UTC)

MAX_LOOKBACK_HOURS = 720


class SettingsError(ValueError):
    """Raised when job settings are invalid. The message lists all validation errors."""


@dataclass(frozen=True)
class Settings:
    """Configuration for ingestion jobs.

    Attributes:
        as_of: Reference time for current-state loads.
        lookback_hours: Maximum time from the start of a run, session or event to its poll for it to be loaded.
        refresh_report_hours: Lookback window for the refresh report.
        workspace_ids: Load only these workspaces; empty means all.
        item_ids: Load only the runs of these items; empty means all.
        capacity_ids: Capacities to monitor. ``None`` means all polled capacities; empty means none is configured.
        monitored_workspaces_only: Keep only the audit page records of workspaces that are in the inventory.
        max_applications: Keep only the latest N applications per workspace or item; ``None`` keeps all.
        log_types: Session log types to load (case-insensitive).
        log_tail_lines: Number of lines to load from the end of each log.
        samples_from: Load only resource samples taken at or after this time.
        samples_until: Load only resource samples taken before this time.
        report_folders: Read gateway reports as text files from these folders instead of from the raw table.
        page_folder: Read landed pages as JSON files from this folder instead of from the raw table.
        parallel_writes: Number of tables a job writes concurrently.
    """

    as_of: datetime = DEFAULT_AS_OF
    lookback_hours: int = 24
    refresh_report_hours: int = 168
    workspace_ids: tuple[str, ...] = ()
    item_ids: tuple[str, ...] = ()
    capacity_ids: tuple[str, ...] | None = None
    monitored_workspaces_only: bool = True
    max_applications: int | None = None
    log_types: tuple[str, ...] = ("driver", "executor", "livy")
    log_tail_lines: int = 1000
    samples_from: datetime | None = None
    samples_until: datetime | None = None
    report_folders: tuple[str, ...] = ()
    page_folder: str | None = None
    parallel_writes: int = 4

    @property
    def has_capacity(self) -> bool:
        """Whether any capacity is to be monitored."""
        return self.capacity_ids is None or len(self.capacity_ids) > 0

    @property
    def filters(self) -> dict[str, str]:
        """The settings that determine which rows of a file are loaded, as strings."""
        excluded = ("as_of", "report_folders", "page_folder", "parallel_writes")
        return {
            name: str(value)
            for name, value in vars(self).items()
            if name not in excluded
        }

    def check(self) -> None:
        """Validate the settings, raising a ``SettingsError`` that lists every invalid one."""
        errors = [
            *self._number_problems(),
            *self._id_problems(),
            *self._time_problems(),
        ]
        if not self.log_types:
            errors.append("log_types must name at least one kind of log")
        if errors:
            raise SettingsError("; ".join(errors))

    def _number_problems(self) -> list[str]:
        errors = []
        for name in ("lookback_hours", "refresh_report_hours"):
            if not 1 <= getattr(self, name) <= MAX_LOOKBACK_HOURS:
                errors.append(f"{name} must lie between 1 and {MAX_LOOKBACK_HOURS}")
        for name in ("log_tail_lines", "parallel_writes"):
            if getattr(self, name) < 1:
                errors.append(f"{name} must be at least 1")
        if (
            self.max_applications is not None
            and not 1 <= self.max_applications <= MAX_PER_KEY
        ):
            errors.append(f"max_applications must lie between 1 and {MAX_PER_KEY}")
        return errors

    def _id_problems(self) -> list[str]:
        return [
            f"{name} holds {value!r}, which is not a GUID"
            for name in ("workspace_ids", "item_ids", "capacity_ids")
            for value in getattr(self, name) or ()
            if not re.fullmatch(GUID, value)
        ]

    def _time_problems(self) -> list[str]:
        timestamps = {
            name: getattr(self, name)
            for name in ("as_of", "samples_from", "samples_until")
        }
        errors = [
            f"{name} needs a time zone"
            for name, value in timestamps.items()
            if value and value.tzinfo is None
        ]
        if (
            not errors
            and self.samples_from
            and self.samples_until
            and self.samples_from >= self.samples_until
        ):
            errors.append("samples_from must be earlier than samples_until")
        return errors


DEFAULTS = Settings()
