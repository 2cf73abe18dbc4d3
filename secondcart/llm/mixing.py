"""Weighted source mixing using capped water-filling.

A word budget is allocated to the sources by weight. A source that would exceed the epoch limit is
capped, and its excess is redistributed to the others, until none is above its cap.

Each source is then repeated for as many full epochs as fit its target. For the remainder, its
documents are ordered by a seeded hash and sampled once more, up to the cutoff that comes closest
to the target. The cutoff is one number per source, so applying a plan is a lookup and does not
shuffle the texts as long as there are few sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.llm.corpus import unique_column_name
from secondcart.operators.joins import join_group_columns
from secondcart.operators.ranking import with_preceding_totals, with_row_number
from secondcart.operators.reshape import small_table
from secondcart.workspace import materialize, scratch_scope

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The top eight bits of a sampling hash determine its band.
_BITS_WITHIN_BAND = 56


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets the number of copies of each document.

    ``sources`` has a row for each ``source``: its ``source_size`` and ``target`` in words, its
    ``weight``, its number of full epochs (``whole``), and the inclusive sampling hash cutoff for
    one extra copy (``last_draw``).
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: int = 4,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate ``budget_share`` times the corpus word count across the values of ``source``.

        ``weights`` maps each source to its weight, defaulting to 0. A sequence is instead assigned
        round-robin to the sources in code point order, nulls last.

        No document is sampled more than ``max_epochs`` times, even if that leaves budget unused.
        A source misses its target by at most half a document. Null is treated as a regular source,
        and a null text has no words. Rows with the same id and text get the same number of copies,
        so they count as one long document. A source without words is excluded.
        """
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
        if not values or not all(
            0 <= value < math.inf for value in (*values, budget_share)
        ):
            raise ValueError(
                "weights and budget_share must be given, finite and at least 0"
            )
        if max_epochs < 1 or max_epochs % 1:
            raise ValueError(
                f"max_epochs must be a whole number from 1, not {max_epochs}"
            )

        word_count = F.coalesce(
            F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
        ).cast("long")
        doc_stats = docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
        sizes = materialize(doc_stats, "sizes")
        with scratch_scope(docs.sparkSession) as persist_result:
            totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            weighted = _with_weights(materialize(totals, "sources"), weights)
            targets = water_fill(
                materialize(weighted, "weights"), budget_share, max_epochs
            )
            return cls(
                persist_result(_with_repetitions(targets, sizes), "mix"), sizes, seed
            )

    def allocation(self) -> DataFrame:
        """Return each row's ``size``, source statistics, ``copies`` and sampled words (``taken``)."""
        joined = join_group_columns(self.sizes, self.sources, ["source"])
        copies = _copy_count(F.struct("whole", "last_draw"), F.col("draw"))
        return joined.select(
            *("doc_id", "source", "size", "source_size", "weight", "target"),
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row, preserving all columns."""
        plan_col = unique_column_name(docs, "plan")
        plan = self.sources.select(
            F.struct("source", "whole", "last_draw").alias(plan_col)
        )
        joined = docs.join(plan, F.col("source").eqNullSafe(F.col(plan_col)["source"]))
        copies = _copy_count(F.col(plan_col), _sampling_hash(self.seed)).cast("int")
        return joined.withColumn(
            plan_col, F.explode(F.array_repeat(F.lit(True), copies))
        ).drop(plan_col)


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` to a materialized table with ``source_size`` and ``weight``."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = level * weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(level * weight, cap))
        level = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _copy_count(plan: Column, sampling_hash: Column) -> Column:
    return plan["whole"] + F.when(sampling_hash <= plan["last_draw"], 1).otherwise(0)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = small_table(
            sources.sparkSession, rows, "source string, weight double"
        )
        return join_group_columns(sources, source_weights, ["source"]).fillna(
            0.0, "weight"
        )
    ranked = with_row_number(sources, [], [F.col("source").isNull(), "source"], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    ).drop("rank")


def _with_repetitions(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    remainders = targets.select("source", remainder.alias("left_over")).filter(
        "left_over > 0"
    )
    cutoffs = _find_sampling_cutoffs(sizes, remainders)
    return join_group_columns(
        targets.withColumn("whole", full_epochs), cutoffs, ["source"]
    )


def _find_sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's hash cutoff, where the cumulative word count is closest to ``left_over``.

    Totals per hash band locate the band containing the cutoff, so only that band's rows are sorted.
    """
    size = F.col("size")
    remainder = F.col("left_over")
    banded = sizes.withColumn("band", F.shiftright("draw", _BITS_WITHIN_BAND))
    band_totals = banded.groupBy("source", "band").agg(F.sum(size).alias("size"))
    preceding_total = (
        F.sum(size).over(Window.partitionBy("source").orderBy("band")) - size
    )
    cutoff_bands = (
        join_group_columns(band_totals, remainders, ["source"], "inner")
        .withColumn("left_over", remainder - preceding_total)
        .filter(remainder >= 0)
        .groupBy("source")
        .agg(F.max("band").alias("band"), F.min(remainder).alias("left_over"))
    )
    hash_totals = (
        join_group_columns(
            banded, materialize(cutoff_bands, "bands"), ["source", "band"], "inner"
        )
        .groupBy("source", "draw", remainder)
        .agg(F.sum(size).alias("size"))
    )
    running_totals = with_preceding_totals(
        materialize(hash_totals, "draws"), ["source"], ["draw"], {"sum": size}
    )
    cutoff = F.max(F.when(F.col("sum") + size / 2 <= remainder, F.col("draw")))
    fallback_cutoff = F.try_subtract(F.min("draw"), F.lit(1))
    return running_totals.groupBy("source").agg(
        F.coalesce(cutoff, fallback_cutoff).alias("last_draw")
    )
