"""Streaming metrics for running experiments."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import get_enrolled_orders, get_participants
from ordermill.functions.columns import flag, all_not_null
from ordermill.functions.times import seconds_interval
from ordermill.metrics.sales import completed
from ordermill.operators.joins import union_by_name
from ordermill.plans.experiment_logs import (
    PARTICIPANT_KEYS,
    first_assignments,
    filter_experiment_records,
)
from ordermill.scratch import materialize_table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.live import LiveTable, revised, sum_by_key


class ExposureMonitor(LiveTable):
    """Counts of views, viewers and first-time viewers per experiment, variant and day.

    The same metrics are stored per user. Each batch recomputes them for its viewers and applies
    the difference to the aggregates, so a late view can backdate a user's first exposure.
    The assignments must not change between runs.
    """

    _VIEWER_DAY = [*PARTICIPANT_KEYS, "exposure_date"]
    _FIGURES = (
        "exposure_date date, view_count bigint, viewers bigint, new_viewers bigint"
    )

    def __init__(self, warehouse: Warehouse, assignments: DataFrame):
        super().__init__(warehouse, "exposure_monitor")
        self._variants = materialize_table(first_assignments(assignments))
        self._viewer_days = self.table(
            "viewer_days",
            f"experiment_name string, user_id bigint, {self._FIGURES}",
            self._VIEWER_DAY,
        )
        self._monitor = self.table(
            "monitor",
            f"experiment_name string, variant string, {self._FIGURES}",
            ["experiment_name", "variant", "exposure_date"],
        )

    def update(self, batch: DataFrame, version: int) -> None:
        views = _valid_exposures(batch).select(
            *PARTICIPANT_KEYS,
            F.to_date("exposed_at").alias("exposure_date"),
            F.lit(1).alias("view_count"),
        )
        existing_df = self._viewer_days.matching(_viewer_keys(views), before=version)
        # Each window partition has at most one row per calendar day.
        day_rank = F.row_number().over(
            Window.partitionBy(PARTICIPANT_KEYS).orderBy("exposure_date")
        )
        updated_df = sum_by_key(self._viewer_days, existing_df, views).withColumns(
            {"viewers": F.lit(1), "new_viewers": flag(day_rank == 1)}
        )
        new_df = self._viewer_days.upsert(
            updated_df.join(existing_df, existing_df.columns, "left_anti"), version
        )
        old_df = existing_df.join(new_df, self._VIEWER_DAY, "left_semi")
        old_df, new_df = (
            df.join(self._variants, PARTICIPANT_KEYS, "left") for df in (old_df, new_df)
        )
        self._monitor.replace(revised(self._monitor, version, old_df, new_df), version)

    def read(self) -> DataFrame:
        return self._monitor.read()


class TreatmentEffect(LiveTable):
    """Buyers, completed orders and spend per variant and exposure, from a stream of new orders.

    Uses the order-level basket size and total because line items have not arrived yet. Per-buyer
    totals are stored so that repeat buyers are counted only once. The assignments and exposures
    must not change between runs.
    """

    _CELL = ["exp_variant", "is_exp_exposed"]
    _FIGURES = (
        "exp_variant string, is_exp_exposed int, sample_size bigint, completed_orders bigint, "
        "multi_item_orders bigint, total_spend decimal(28,2)"
    )

    def __init__(
        self,
        warehouse: Warehouse,
        assignments: DataFrame,
        exposures: DataFrame,
        experiment: str,
    ):
        super().__init__(warehouse, f"treatment_effect/{quote(experiment, safe='')}")
        self._participants = materialize_table(
            get_participants(assignments, exposures, experiment)
        )
        self._buyers = self.table(
            "buyers", f"user_id bigint, {self._FIGURES}", ["user_id", *self._CELL]
        )
        self._readout = self.table("readout", self._FIGURES, self._CELL)

    def update(self, batch: DataFrame, version: int) -> None:
        orders = get_enrolled_orders(completed(batch), self._participants).select(
            *self._buyers.keys,
            F.lit(1).alias("completed_orders"),
            flag(F.col("basket_size") >= 2).alias("multi_item_orders"),
            F.col("total").alias("total_spend"),
        )
        old_df = self._buyers.matching(
            completed(batch).select("user_id"), before=version
        )
        buyer_totals = sum_by_key(self._buyers, old_df, orders).withColumn(
            "sample_size", F.lit(1)
        )
        new_df = self._buyers.upsert(buyer_totals, version)
        self._readout.replace(revised(self._readout, version, old_df, new_df), version)

    def read(self) -> DataFrame:
        return self._readout.read()


class ExposureVisits(LiveTable):
    """Sessionized views, where inactivity longer than `gap_minutes` starts a new session (visit).

    Each batch is merged with nearby stored sessions, so a late view can extend a session or merge
    two. Sessions merged into an earlier one are deleted.
    """

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse, "exposure_visits")
        self._gap_minutes = gap_minutes
        self._visits = self.table(
            "visits",
            "experiment_name string, user_id bigint, visit_start timestamp_ntz, "
            "visit_end timestamp_ntz, view_count bigint",
            [*PARTICIPANT_KEYS, "visit_start"],
        )

    def update(self, batch: DataFrame, version: int) -> None:
        views = _valid_exposures(batch)
        # Views in the same gap-length tumbling window always share a session. Pre-aggregating them
        # limits even the most active user to one row per window.
        windowed_views = views.groupBy(
            *PARTICIPANT_KEYS, F.window("exposed_at", f"{self._gap_minutes} minutes")
        )
        new_segments = windowed_views.agg(
            F.min("exposed_at").alias("visit_start"),
            F.max("exposed_at").alias("visit_end"),
            F.count("*").alias("view_count"),
            F.lit(True).alias("is_new"),
        )
        stored_sessions = self._near(
            self._visits.matching(_viewer_keys(views), before=version), new_segments
        )
        segments = self._merge(
            union_by_name(
                [new_segments, stored_sessions.withColumn("is_new", F.lit(False))]
            )
        )
        is_session_start = F.col("opens_visit")
        is_new = F.col("is_new")
        changes_df = segments.where(F.col("has_news") & (is_session_start | ~is_new))
        self._visits.upsert(changes_df, version, removed=~is_session_start)

    def read(self) -> DataFrame:
        return self._visits.read()

    def _near(self, sessions: DataFrame, new_segments: DataFrame) -> DataFrame:
        """Return sessions within the inactivity gap of a new segment for the same participant.

        No other session can be affected by the batch.
        """
        gap = seconds_interval(60 * self._gap_minutes)
        search_ranges = new_segments.select(
            *PARTICIPANT_KEYS,
            (F.col("visit_start") - gap).alias("since"),
            (F.col("visit_end") + gap).alias("until"),
        )
        # Push the batch's overall time range down to the scan; the join checks each segment's range.
        batch_bounds = search_ranges.selectExpr(
            "string(min(since))", "string(max(until))"
        ).first()
        lower_bound, upper_bound = (
            F.lit(bound).cast("timestamp_ntz") for bound in batch_bounds
        )
        start = F.col("visit_start")
        end = F.col("visit_end")
        key_conditions = [
            sessions[key] == search_ranges[key] for key in PARTICIPANT_KEYS
        ]
        overlap_conditions = [end >= F.col("since"), start <= F.col("until")]
        candidate_sessions = sessions.where(
            (end >= lower_bound) & (start <= upper_bound)
        )
        return candidate_sessions.join(
            search_ranges, key_conditions + overlap_conditions, "left_semi"
        )

    def _merge(self, segments: DataFrame) -> DataFrame:
        """Flag the first segment of each session and attach session aggregates to every segment."""
        # Stored segments sort first on ties, so a key is either updated or deleted, never both.
        ordered_window = Window.partitionBy(PARTICIPANT_KEYS).orderBy(
            "visit_start", "is_new"
        )
        previous_end = F.max("visit_end").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.col("visit_start") > previous_end + seconds_interval(
            60 * self._gap_minutes
        )
        sessionized_df = segments.withColumn(
            "opens_visit", F.coalesce(exceeds_gap, F.lit(True))
        ).withColumn("visit_no", F.count_if("opens_visit").over(ordered_window))
        session_window = Window.partitionBy(*PARTICIPANT_KEYS, "visit_no")
        return sessionized_df.withColumns(
            {
                "visit_end": F.max("visit_end").over(session_window),
                "view_count": F.sum("view_count").over(session_window),
                "has_news": F.max("is_new").over(session_window),
            }
        )


def _valid_exposures(exposures: DataFrame) -> DataFrame:
    return filter_experiment_records(exposures).where(all_not_null("exposed_at"))


def _viewer_keys(views: DataFrame) -> DataFrame:
    return views.select("user_id", "experiment_name")
