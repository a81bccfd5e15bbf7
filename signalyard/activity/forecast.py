"""Forecast daily user activity per capacity.

Daily counts for a single capacity are too noisy to show seasonality, so the forecast is top-down: weekly seasonality
and trend are fitted to tenant-wide daily totals, then allocated to each capacity by its recent share of events.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import deduplicate_events
from signalyard.functions.text import is_non_empty
from signalyard.functions.times import WEEK
from signalyard.session import truncate_lineage
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import read_raw
from signalyard.storage.store import Store

log = logging.getLogger(__name__)

EVALUATIONS = "load_forecast_evaluations"
DAYS_PER_WEEK = 7
# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 28
# Ridge penalty that keeps the fitted growth near zero until there are enough events to distinguish it from noise.
GROWTH_PENALTY = 50.0


def forecast_daily_events(daily_totals: Mapping[int, int]) -> list[float]:
    """Forecast event counts for days 0 to 6 from earlier (negative) days, as a weekday level times a growth factor."""
    days = np.array(list(daily_totals), dtype=int)
    counts = np.array(list(daily_totals.values()), dtype=float)
    weekday_one_hot = np.eye(DAYS_PER_WEEK)[days % DAYS_PER_WEEK]
    # Weight by count because the variance of a log count is inversely proportional to the count.
    weights = np.sqrt(counts * 0.5 ** (-days / HALF_LIFE_DAYS))
    features = np.column_stack([weekday_one_hot, days]) * weights[:, None]
    penalty_row = [0] * DAYS_PER_WEEK + [GROWTH_PENALTY]
    *levels, growth = np.linalg.lstsq(
        np.vstack([features, penalty_row]), np.append(np.log(counts) * weights, 0)
    )[0]
    predictions = np.exp(levels + growth * np.arange(DAYS_PER_WEEK))
    return np.where(weekday_one_hot.any(axis=0), predictions, 0.0).tolist()


def forecast_week(events: DataFrame, start_date: date) -> DataFrame:
    """Return seven days of forecast, actual and prior-week counts per capacity with events before ``start_date``."""
    valid_events = deduplicate_events(events).where(
        is_non_empty("capacity_id") & F.isnotnull("created")
    )
    daily = truncate_lineage(
        valid_events.groupBy(
            "capacity_id", F.date_diff("created", F.lit(start_date)).alias("day")
        ).count()
    )
    is_training = F.col("day") < 0
    # Collects only one total per calendar day to the driver, regardless of the number of events and capacities.
    daily_totals = dict(
        sorted(daily.where(is_training).groupBy("day").sum("count").collect())
    )
    latest_day = max(daily_totals, default=0)
    tenant_weight = sum(
        count * 0.5 ** ((latest_day - day) / HALF_LIFE_DAYS)
        for day, count in daily_totals.items()
    )

    weight = F.when(
        is_training,
        F.col("count") * F.pow(0.5, (latest_day - F.col("day")) / HALF_LIFE_DAYS),
    )
    count_entry = F.when(
        F.col("day").between(-DAYS_PER_WEEK, DAYS_PER_WEEK - 1),
        F.struct("day", "count"),
    )
    capacities = daily.groupBy("capacity_id").agg(
        (F.sum(weight) / tenant_weight).alias("share"),
        F.map_from_entries(F.collect_list(count_entry)).alias("counts"),
    )
    forecast_days = capacities.where(F.isnotnull("share")).select(
        "*",
        F.posexplode(F.lit(forecast_daily_events(daily_totals))).alias(
            "day", "tenant_events"
        ),
    )
    return forecast_days.select(
        "capacity_id",
        F.date_add(F.lit(start_date), "day").alias("forecast_date"),
        F.expr("coalesce(counts[day], 0) AS actual_events"),
        F.expr(f"coalesce(counts[day - {DAYS_PER_WEEK}], 0) AS week_before_events"),
        F.expr("share * tenant_events AS forecast_events"),
    )


def capacity_load_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each capacity's daily events for the week before ``as_of``, training only on earlier data.

    The squared error is logged and saved alongside that of a seasonal naive baseline (repeating the previous week).
    To forecast ahead rather than backtest, set ``as_of`` to one week from today.
    """
    forecast = forecast_week(
        read_raw(spark, data_dir, "audit_events"), (as_of - WEEK).astimezone(UTC).date()
    )
    evaluation = forecast.selectExpr(
        "sum(pow(forecast_events - actual_events, 2)) AS forecast_error",
        "sum(pow(week_before_events - actual_events, 2)) AS week_before_error",
    ).first()
    log.info("capacity load forecast: %s", evaluation)
    Store(spark, store_dir).ledger.add_note(
        EVALUATIONS, "evaluation", evaluation.asDict()
    )
    return forecast
