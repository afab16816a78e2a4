"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count, including that document, divided by the source's target. Sorting
by that time interleaves the sources so that every prefix of the mix has the target proportions,
and the mix is truncated at the word budget. A document that is too long for its source's remaining
target is skipped in favor of later ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricetrail.llm.rows import lookup_documents
from pricetrail.llm.text import WORD_PATTERN
from pricetrail.operators.joins import broadcast_if_small, fits_broadcast
from pricetrail.operators.windows import (
    apply_range_sliced_window,
    sum_before,
    with_global_row_number,
)
from pricetrail.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Targets come from floating-point division and may fall this far below a whole word count.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    `targets` has each `source` with its `source_size` and `target` in words. `schedule` has one row
    for each time a document is sampled, with its `epoch`, `finish_time` and zero-based `position`.
    """

    corpus: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per input row."""
        sampled_words = self.schedule.groupBy("entry").agg(F.sum("size").alias("taken"))
        return _join_on_source(
            self.sizes.join(sampled_words, "entry", "left"), self.targets
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all input columns, in mix order and repeated as scheduled."""
        num_partitions = int(
            self.corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = expr(
            f"int(position div {self.schedule.count() // num_partitions + 1})"
        )
        scheduled_keys = self.schedule.select("key", "position")
        df = lookup_documents(self._heads_of_queues(), _document_key(), scheduled_keys)
        return (
            df.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("position")
            .select("row.*")
        )

    def _heads_of_queues(self) -> DataFrame:
        """Prune rows after each source's last sampled row, so that a small mix shuffles less text.

        Every sampled document appears in epoch 0, whose shuffle key can be computed from the row.
        """
        by_source = self.schedule.groupBy(col("source").alias("queue"))
        cutoffs = by_source.agg(
            F.max(_shuffle_key(self.seed, lit(0), col("key"))).alias("last_draw")
        )
        if not fits_broadcast(cutoffs):
            return self.corpus
        within_cutoff = (
            _shuffle_key(self.seed, lit(0), _document_key()) <= cutoffs["last_draw"]
        )
        same_source = col("source").eqNullSafe(cutoffs["queue"])
        return self.corpus.join(
            broadcast(cutoffs), same_source & within_cutoff, "left_semi"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    tolerance: float = 0.001,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words, defaulting to the total word count of `documents`.

    `documents` requires `doc_id`, `text` and `source`; other columns are passed through. `weights`
    maps sources to weights, and unlisted sources are excluded. A plain sequence is assigned
    round-robin to the sorted sources, nulls last. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed by weight. Each source ends within the relative
    `tolerance` of its target, or so close that none of its remaining documents fits the gap.

    A null source is treated as its own source. Null or blank texts have size 0 and are never
    sampled. Texts are never truncated. Every row counts as a document, including rows with a null
    ID and duplicate rows. Finish time ties are broken by the shuffle key, which depends only on
    `seed` and the row values. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    word_counts_df = documents.select(
        monotonically_increasing_id().alias("entry"),
        _document_key().alias("key"),
        "source",
        word_count.alias("size"),
    )
    sizes = materialize(word_counts_df, "sizes")
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, weights), "sources")
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = (total_words or 0) if budget is None else budget
    targets = _allocate_capped_targets(sources, total_weight or 0.0, budget, max_epochs)
    candidates = _expand_epochs(_join_on_source(sizes, targets), max_epochs, seed)
    schedule = _interleave_sources(
        _select_within_targets(candidates, tolerance), budget
    )
    return MixPlan(documents, sizes, targets, materialize(schedule, "schedule"), seed)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content"))


def _shuffle_key(seed: int, epoch: Column, key: Column) -> Column:
    return xxhash64(lit(seed), epoch, key)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = with_global_row_number(sources, [asc_nulls_last("source")])
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(w) for w in weights])[weight_idx]
    ).drop("position")


def _allocate_capped_targets(
    sources: DataFrame, total_weight: float, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget across sources by water-filling.

    Sources saturate in order of cap / weight. Capping a prefix of that order determines the words
    per unit of weight left for the other sources, and the correct prefix maximizes that level.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    prefix_sums = {"capped_words": sum_before(cap), "capped_weight": sum_before(weight)}
    prefixes = apply_range_sliced_window(
        sources.where(weight > 0), [], [cap / weight, "source"], prefix_sums
    )
    words_per_weight = try_divide(
        budget - col("capped_words"), total_weight - col("capped_weight")
    )
    level = prefixes.agg(F.max(words_per_weight)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least(cap, weight * level).alias("target")
    )


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(sources.withColumnRenamed("source", "queue"))
    return df.join(lookup_df, col("source").eqNullSafe(col("queue"))).drop("queue")


def _expand_epochs(documents: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Explode each non-empty document into one row per `epoch`, with its shuffle key as `draw`."""
    return (
        documents.where("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", _shuffle_key(seed, col("epoch"), col("key")))
    )


def _select_within_targets(candidates: DataFrame, tolerance: float) -> DataFrame:
    """Select rows to fill each source's target, with the inclusive running word count as `sent`.

    Each pass accepts a source's rows until one does not fit. One pass is enough when documents are
    short relative to the target. Other sources continue with rows that suit their remaining capacity.
    """
    size, target, words_used, words_before = map(
        col, ("size", "target", "sent", "ahead")
    )
    remaining = target - words_used + _ROUNDING_TOLERANCE
    reduces_gap = size < 2 * remaining
    order_by = [greatest(size - remaining, lit(0)), "epoch", "draw", "entry"]
    # A row that overshoots the target may still be dropped by the budget cutoff, so it must be
    # short or the source's best remaining option.
    may_overshoot = (size <= target * tolerance) | (words_before == 0)
    fits = words_before + when(may_overshoot, 1).otherwise(size) <= remaining
    running_total = words_used + words_before + size

    is_reserve = col("epoch") * col("source_size") >= target
    pending = candidates.withColumn("sent", lit(0)).where(~is_reserve & reduces_gap)
    reserve = candidates.where(is_reserve)
    selected_dfs = []
    while not selected_dfs or not pending.isEmpty():
        # Range-partition the running sum so that even a large source is spread across all tasks.
        windowed = apply_range_sliced_window(
            pending, ["source"], order_by, {"ahead": sum_before(size)}
        )
        evaluated = materialize(
            windowed.withColumns({"fits": fits, "sent": running_total}), "turns"
        )
        selected_dfs.append(evaluated.where("fits"))
        source_totals = (
            selected_dfs[-1]
            .groupBy("source", "target")
            .agg(F.max(words_used).alias("sent"))
        )
        below_target = source_totals.where(remaining > target * tolerance).drop(
            "target"
        )
        deferred = evaluated.where("NOT fits").select(candidates.columns).union(reserve)
        pending = _join_on_source(deferred, below_target).where(reduces_gap)
        reserve = reserve.limit(0)
    return reduce(DataFrame.union, selected_dfs)


def _interleave_sources(samples: DataFrame, budget: int) -> DataFrame:
    """Order the samples of all sources by virtual finish time and truncate at the word budget."""
    base_columns = ("entry", "key", "source", "size", "epoch")
    with_finish_time = samples.selectExpr(
        *base_columns, "draw", "sent / target AS finish_time"
    )
    prefix_sums = {"spent": sum_before(col("size")), "position": sum_before(lit(1))}
    merged = apply_range_sliced_window(
        with_finish_time, [], ["finish_time", "draw", "entry"], prefix_sums
    )
    within_budget = merged.where(col("spent") + col("size") <= budget)
    return within_budget.select(*base_columns, "finish_time", "position")
