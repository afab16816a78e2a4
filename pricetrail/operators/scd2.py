"""SCD Type 2 history built from full snapshots by comparing tracked columns.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is null while the
version is open. Untracked columns keep the values they had when the version opened.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from pricetrail.functions.dates import day_start, utc_day
from pricetrail.operators.skew import HotKeys, detect_hot_keys
from pricetrail.operators.snapshots import with_adjacent_days
from pricetrail.operators.windows import apply_skew_aware_window, next_row, previous_row


@dataclass(frozen=True)
class RepairScope:
    """The days to reprocess when snapshots change in a history built from all loaded days.

    Whether a version starts or ends on a day depends on that day and the previous loaded day. So
    only boundaries on the `redrawn` days can change, and the `needed` days suffice to recompute them.
    """

    redrawn: frozenset[date]
    needed: frozenset[date]

    @classmethod
    def around(
        cls, changed_days: Collection[date], loaded_days: Collection[date]
    ) -> RepairScope:
        """Build the scope after `changed_days` were added, replaced or removed in `loaded_days`."""
        calendar = sorted(loaded_days)
        affected_days = set(changed_days)
        preceding_days = set()
        for day in changed_days:
            affected_days.update(calendar[bisect_right(calendar, day) :][:1])
            preceding_days.update(calendar[: bisect_left(calendar, day)][-1:])
        return cls(
            frozenset(affected_days),
            frozenset((affected_days | preceding_days).intersection(calendar)),
        )


@dataclass(frozen=True)
class Type2History:
    """SCD Type 2 operations for a given key, snapshot date column and set of tracked columns."""

    key: str
    day: str
    tracked: Sequence[str]

    def rebuild(self, snapshots_df: DataFrame) -> DataFrame:
        """Rebuild the full history from all loaded days in one shuffle."""
        adjacent_df = with_adjacent_days(snapshots_df, self.key, self.day, self.tracked)
        opens_version = ~col("before").eqNullSafe(struct(*self.tracked))
        boundaries_df = adjacent_df.withColumn("_opens", opens_version).where(
            "_opens OR removed_on IS NOT NULL"
        )

        # The key's next boundary is either the start of a new version or the last day of this one.
        boundary_date = when(col("_opens"), col(self.day)).otherwise(col("removed_on"))
        next_boundary = lead(boundary_date).over(
            Window.partitionBy(self.key).orderBy(self.day)
        )
        return (
            boundaries_df.withColumn(
                "valid_to", day_start(coalesce("removed_on", next_boundary))
            )
            .where("_opens")
            .select(
                *snapshots_df.columns,
                day_start(self.day).alias("valid_from"),
                "valid_to",
            )
        )

    def merge(
        self,
        history_df: DataFrame,
        snapshot_df: DataFrame,
        snapshot_ts: Column,
        close_removed: bool = True,
    ) -> DataFrame:
        """Merge one snapshot into the history. `snapshot_ts` must be after every `valid_from`.

        An empty snapshot would close every version, so callers must reject one. If `close_removed`
        is false, keys missing from the snapshot stay open. The snapshot is read twice.
        """
        versions_df = snapshot_df.withColumns(
            {"valid_from": snapshot_ts, "valid_to": lit(None).cast("timestamp")}
        )
        if close_removed:
            return self.splice(history_df, versions_df, snapshot_ts)
        unmatched_df = history_df.join(snapshot_df, self.key, "left_anti")
        matched_df = history_df.join(snapshot_df, self.key, "left_semi")
        return unmatched_df.unionByName(
            self.splice(matched_df, versions_df, snapshot_ts)
        ).select(history_df.columns)

    def splice(
        self, history_df: DataFrame, updates_df: DataFrame, cutoff_ts: Column
    ) -> DataFrame:
        """Extend a history with a later one, `updates_df`, that starts at `cutoff_ts`.

        An open version that matches its key's incoming version at the cutoff is kept in its place;
        all other open versions close at the cutoff. Closed versions are never shuffled. Spark can
        split both joins if open versions are skewed on a key, which it cannot do for a single full
        outer join. `updates_df` is read twice.
        """
        state = struct(self.key, *self.tracked)
        open_df = history_df.where("valid_to IS NULL").withColumn("_state", state)
        updates_df = updates_df.withColumn("_state", state).withColumn(
            "_is_first", col("valid_from") == cutoff_ts
        )

        end_times_df = updates_df.where("_is_first").selectExpr(
            "_state", "_is_first", "valid_to AS _end"
        )
        reconciled_df = open_df.join(end_times_df, "_state", "left").withColumn(
            "valid_to", when(col("_is_first"), col("_end")).otherwise(cutoff_ts)
        )
        open_states_df = open_df.selectExpr("_state", "true AS _is_first").distinct()
        inserts_df = updates_df.join(
            open_states_df, ["_state", "_is_first"], "left_anti"
        )
        return (
            history_df.where("valid_to IS NOT NULL")
            .union(reconciled_df.select(history_df.columns))
            .union(inserts_df.select(history_df.columns))
        )

    @staticmethod
    def rewind(history_df: DataFrame, cutoff_ts: Column) -> DataFrame:
        """Roll the history back to its state just before `cutoff_ts`."""
        valid_to = when(col("valid_to") < cutoff_ts, col("valid_to"))
        return history_df.where(col("valid_from") < cutoff_ts).withColumn(
            "valid_to", valid_to
        )

    def compact(self, history_df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Merge contiguous versions whose tracked columns are identical.

        Pass `hot=()` for a history with at most one version per key and day.
        """
        hot = detect_hot_keys(history_df, self.key) if hot is None else hot
        window_functions = {
            "_previous": previous_row("valid_to", *self.tracked),
            "_following": next_row("valid_from", *self.tracked),
        }
        mergeable_previous = struct(col("valid_from").alias("valid_to"), *self.tracked)
        mergeable_next = struct(col("valid_to").alias("valid_from"), *self.tracked)
        boundaries_df = (
            apply_skew_aware_window(
                history_df, self.key, ["valid_from"], window_functions, hot
            )
            .select(
                *history_df.columns,
                (~col("_previous").eqNullSafe(mergeable_previous)).alias("_is_first"),
                (~col("_following").eqNullSafe(mergeable_next)).alias("_is_last"),
            )
            .where("_is_first OR _is_last")
        )
        return (
            apply_skew_aware_window(
                boundaries_df,
                self.key,
                ["valid_from"],
                {"_next_edge": next_row("valid_to")},
                hot,
            )
            .withColumn("valid_to", expr("if(_is_last, valid_to, _next_edge.valid_to)"))
            .where("_is_first")
            .select(history_df.columns)
        )

    def repair(
        self, history_df: DataFrame, partial_history_df: DataFrame, scope: RepairScope
    ) -> DataFrame:
        """Incrementally repair the history so that it matches a full rebuild.

        `partial_history_df` is the history built from the `scope.needed` days.
        """
        is_unaffected = (utc_day("valid_to") < min(scope.redrawn)).eqNullSafe(True)
        is_in_scope = utc_day("valid_from").isin(sorted(scope.redrawn))
        retained_df = self._boundaries(history_df.where(~is_unaffected)).where(
            ~is_in_scope
        )
        boundaries_df = retained_df.unionByName(
            self._boundaries(partial_history_df).where(is_in_scope)
        )
        window = Window.partitionBy(self.key).orderBy("valid_from", "_opens")
        return (
            boundaries_df.withColumn("valid_to", lead("valid_from").over(window))
            .where("_opens")
            .select(history_df.columns)
            .unionByName(history_df.where(is_unaffected))
        )

    def change_feed(self, history_df: DataFrame) -> DataFrame:
        """Derive `added`, `changed` and `removed` events per key and day from a rebuilt history.

        `changed_fields` is a sorted, comma-separated list of the tracked columns that differ.
        """
        window = Window.partitionBy(self.key).orderBy("valid_from")
        versions_df = history_df.select(
            "*",
            lag(struct("valid_to", *self.tracked)).over(window).alias("previous"),
            lead("valid_from").over(window).alias("next_start"),
        )
        column_diffs_sql = ", ".join(
            f"if({name} <=> previous.{name}, NULL, '{name}')"
            for name in sorted(self.tracked)
        )
        changed_fields_sql = f"if(previous.valid_to = valid_from, concat_ws(',', {column_diffs_sql}), NULL)"
        start_event_sql = (
            "CASE WHEN fields IS NULL THEN 'added' WHEN fields != '' THEN 'changed' END"
        )
        end_event_sql = "if(valid_to <=> next_start, NULL, 'removed')"
        events_sql = f"stack(2, valid_from, {start_event_sql}, fields, valid_to, {end_event_sql}, NULL)"
        return (
            versions_df.withColumn("fields", expr(changed_fields_sql))
            .selectExpr(
                self.key, f"{events_sql} AS (instant, change_kind, changed_fields)"
            )
            .where("change_kind IS NOT NULL")
            .select(
                utc_day("instant").alias(self.day),
                self.key,
                "change_kind",
                "changed_fields",
            )
        )

    def differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the versions that differ, with an `action` and the `old` and `new` rows as structs."""
        join_keys = [self.key, "valid_from"]
        payload = struct(*[name for name in old_df.columns if name not in join_keys])
        joined_df = old_df.select(*join_keys, payload.alias("old")).join(
            new_df.select(*join_keys, payload.alias("new")), join_keys, "full"
        )
        action = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
        return joined_df.where("NOT old <=> new").withColumn(
            "action", action.otherwise("updated")
        )

    @staticmethod
    def _boundaries(history_df: DataFrame) -> DataFrame:
        """Unpivot each version into start and end rows, with the timestamp in `valid_from`."""
        unpivot_sql = (
            "stack(2, valid_from, true, valid_to, false) AS (valid_from, _opens)"
        )
        data_cols = [
            name
            for name in history_df.columns
            if name not in ("valid_from", "valid_to")
        ]
        return history_df.selectExpr(*data_cols, unpivot_sql).where(
            "valid_from IS NOT NULL"
        )
