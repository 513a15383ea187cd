"""Batch job that refreshes all dashboard panels."""

from __future__ import annotations

from concurrent.futures import Executor, Future, ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway import schemas
from gaitway.functions.times import end_of_day
from gaitway.operators import dashboard
from gaitway.operators.samples import deduplicate_windows
from gaitway.sources.files import require_disjoint_paths
from gaitway.sources.tables import cached, read_dates, read_table, replace_table


def refresh_panels(
    spark: SparkSession,
    source: str,
    target: str,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Rebuild the six panel tables under ``target`` from the activity table ``source`` and return per-device KPIs.

    If ``date_range`` is given, only windows within that inclusive range are read and shown.
    """
    require_disjoint_paths(spark, source, target)

    def write_panel(name: str, panel: DataFrame) -> DataFrame:
        return replace_table(panel, f"{target}/{name}")

    def write_panel_async(
        pool: Executor, name: str, panel: DataFrame
    ) -> Future[DataFrame]:
        return pool.submit(inheritable_thread_target(spark)(write_panel), name, panel)

    activities = read_table(spark, source, schemas.ACTIVITIES)
    if date_range is not None:
        window_end, (start_date, end_date) = F.col("event_timestamp"), date_range
        activities = read_dates(spark, source, schemas.ACTIVITIES, start_date, end_date)
        activities = activities.where(
            (window_end >= end_of_day(start_date - timedelta(1)))
            & (window_end < end_of_day(end_date))
        )
    # The panels are independent, so run their jobs concurrently to use otherwise idle cores.
    with cached(
        deduplicate_windows(activities).drop("confidence", "log_offset")
    ) as windows, ThreadPoolExecutor() as pool:
        trend = write_panel_async(
            pool, "magnitude_trend", dashboard.magnitude_trend(windows)
        )
        timeline = write_panel_async(
            pool, "activity_timeline", dashboard.activity_timeline(windows)
        )
        distribution = write_panel_async(
            pool, "activity_distribution", dashboard.activity_distribution(windows)
        )
        current = write_panel(
            "current_activity", dashboard.current_activity(activities)
        )
        write_panel("confidence_gauge", dashboard.confidence_gauge(current))
        write_panel("recent_activities", dashboard.recent_activities(activities))
        return dashboard.device_kpis(
            current, trend.result(), timeline.result(), distribution.result()
        )
