"""Detect benchmark contamination with greedy string tiling, which also matches reordered text.

A *seed* is an n-gram of ``min_match`` words. Every tile consists of seeds that occur in both the
benchmark item and the document.

1. A Bloom filter of the benchmark's seeds reduces each document to an excerpt of the words that
   could be part of a tile. The corpus is scanned once, and only excerpts are shuffled.
2. Excerpts are joined to items on seed. A pair is a candidate if its shared seeds could reach the
   required coverage.
3. Each candidate is tiled, and matches if the tiles cover at least ``threshold`` of the item's words.

The first two steps only prune data that cannot reach the threshold, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.limits import get_shuffle_partitions
from secondcart.llm.batches import to_list_array, iter_text_batches
from secondcart.llm.corpus import row_key, unique_column_name
from secondcart.llm.tiling import find_greedy_tiles
from secondcart.llm.words import KarpRabin, WordBatch, coverage_mask, folded
from secondcart.operators.joins import look_up
from secondcart.workspace import materialize

# Cap the Bloom filter at 32 MiB. A larger benchmark only sends more false positives to the join.
_MAX_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

_ITEMS_PER_ROW = 64
_ROUNDING_TOLERANCE = 1e-9

_TILE_TYPE = pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int32()))
_TILES_SCHEMA = "row long, item long, tiles array<struct<item_start: int, doc_start: int, length: int>>"
_EXCERPTS_SCHEMA = (
    "doc_id long, key struct<owner: long, version: long>,"
    " words array<long>, positions array<int>, seeds array<long>"
)


@dataclass(frozen=True)
class Benchmark:
    """A reusable index of benchmark items for checking corpora for contamination.

    Words are case-insensitive runs of letters and digits. A null text has no words. Items shorter
    than ``min_match`` words never match, and items with identical words are deduplicated, keeping
    the smallest id. Each document row is evaluated independently, including duplicates.
    """

    items: DataFrame
    seed_filter: Broadcast
    min_match: int

    @classmethod
    def index(
        cls, items: DataFrame, min_match: int = 4, threshold: float = 0.5
    ) -> Benchmark:
        """Build the index from a DataFrame with ``item_id`` and ``text`` columns."""
        if min_match < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "min_match must be at least 1, and threshold above 0 and at most 1"
            )
        tokenized = items.select(F.col("item_id").cast("long"), "text").mapInArrow(
            lambda batches: _tokenize_items(batches, min_match),
            "item_id long, item_words array<long>, seeds array<long>",
        )
        required_words = F.ceil(
            threshold * F.size("item_words") - _ROUNDING_TOLERANCE
        ).cast("int")
        deduplicated = (
            tokenized.filter("size(seeds) > 0")
            .groupBy("item_words", "seeds")
            .agg(F.min("item_id").alias("item_id"))
            .withColumns(
                {"item": F.monotonically_increasing_id(), "needed": required_words}
            )
        )
        materialized = materialize(deduplicated, "items")
        seed_filter = _build_bloom_filter(
            materialized.select(F.explode("seeds").alias("seed"))
        )
        indexed = materialize(
            _drop_frequent_seeds(materialized, min_match), "indexed-items"
        )
        return cls(
            indexed, items.sparkSession.sparkContext.broadcast(seed_filter), min_match
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return each match's ``doc_id``, ``item_id``, ``coverage`` and word-level ``tiles``."""
        excerpts = self._excerpts(docs)
        matched = self._leaks(excerpts).join(excerpts.select("row", "doc_id"), "row")
        return matched.select("doc_id", "item_id", "coverage", "tiles")

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``contaminated`` flag, ``n_items`` matched and highest-coverage item.

        Ties go to the smallest ``item_id``. Clean rows have a null item and 0 for all metrics.
        """
        excerpts = self._excerpts(docs)
        sort_key = F.struct(
            -F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n_tiles")
        )
        summary = self._leaks(excerpts).groupBy("row")
        summary = summary.agg(
            F.count("*").alias("n_items"), F.min(sort_key).alias("best")
        )
        return (
            excerpts.join(summary, "row", "left")
            .select(
                "doc_id",
                F.col("n_items").isNotNull().alias("contaminated"),
                *("n_items", "best.item_id", "best.coverage", "best.n_tiles"),
            )
            .fillna(0, ["n_items", "coverage", "n_tiles"])
        )

    def decontaminate(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all input columns."""
        excerpts = self._excerpts(docs)
        key_col = unique_column_name(docs, "key")
        contaminated = excerpts.filter("size(seeds) > 0").join(
            self._leaks(excerpts), "row", "left_semi"
        )
        keys = materialize(
            contaminated.select(F.col("key").alias(key_col)), "contaminated"
        )
        return (
            docs.withColumn(key_col, row_key())
            .join(keys, key_col, "left_anti")
            .drop(key_col)
        )

    def _excerpts(self, docs: DataFrame) -> DataFrame:
        seed_filter = self.seed_filter
        min_match = self.min_match
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), row_key().alias("key"), "text"
        )
        excerpts = keyed_docs.mapInArrow(
            lambda batches: _extract_excerpts(batches, seed_filter.value, min_match),
            _EXCERPTS_SCHEMA,
        )
        return materialize(
            excerpts.withColumn("row", F.monotonically_increasing_id()), "excerpts"
        )

    def _leaks(self, excerpts: DataFrame) -> DataFrame:
        min_match = self.min_match
        excerpts = excerpts.filter("size(seeds) > 0")
        doc_seeds = excerpts.select(
            "row", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        item_seeds = self.items.select(
            "item", "shortfall", F.explode("rare_seeds").alias("seed")
        )
        candidates = (
            doc_seeds.join(item_seeds, "seed")
            .groupBy("row", "item", "shortfall")
            .count()
            .filter(F.col("count") * min_match >= F.col("shortfall"))
            .join(self.items.select("item", "item_words"), "item")
        )
        # Batch the candidates so that a document quoting a whole benchmark is spread across
        # partitions without being replicated once per item.
        item_rank = F.row_number().over(Window.partitionBy("row").orderBy("item"))
        candidate_batches = (
            candidates.withColumn("lot", F.floor(item_rank / _ITEMS_PER_ROW))
            .groupBy("row", "lot")
            .agg(F.collect_list(F.struct("item", "item_words")).alias("items"))
            .join(excerpts.select("row", "words", "positions"), "row")
            .repartition(get_shuffle_partitions(excerpts.sparkSession), "row", "lot")
        )
        tiled = candidate_batches.mapInArrow(
            lambda batches: _match_tiles(batches, min_match), _TILES_SCHEMA
        )
        covered_words = F.aggregate(
            "tiles.length", F.lit(0), lambda total, length: total + length
        )
        item_sizes = self.items.select(
            "item", "item_id", "needed", F.size("item_words").alias("size")
        )
        return (
            tiled.join(item_sizes, "item")
            .filter(covered_words >= F.col("needed"))
            .select(
                "row",
                "item_id",
                (covered_words / F.col("size")).alias("coverage"),
                "tiles",
            )
        )


def _drop_frequent_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Prune each item's most frequent seeds, provided they cannot reach the threshold alone.

    This stops text shared by many items, such as an instruction, from fanning out the join. The
    remaining ``rare_seeds`` must cover at least ``shortfall`` words for a pair to match.
    """
    item_seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    seed_counts = item_seeds.groupBy("seed").agg(
        F.count_distinct("item").alias("holders")
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("place", "holders")))[
        "holders"
    ]
    counts_by_item = (
        look_up(item_seeds, seed_counts, "seed")
        .groupBy("item")
        .agg(ordered_counts.alias("holders"))
    )

    def max_seed_frequency(_: Column, pos: Column) -> Column:
        start = F.greatest(pos - min_match + 1, F.lit(0))
        return F.array_max(F.slice("holders", start + 1, pos - start + 1))

    cutoff = F.col("cutoff")
    rare_seeds = F.filter("seeds", lambda _, pos: F.get("holders", pos) <= cutoff)
    covered_by_frequent = F.size(
        F.filter("per_word", lambda frequency: frequency > cutoff)
    )
    return (
        items.join(counts_by_item, "item")
        .withColumn(
            "per_word",
            F.sort_array(F.transform("item_words", max_seed_frequency), asc=False),
        )
        .withColumn("cutoff", F.element_at("per_word", F.col("needed")))
        .select(
            *("item", "item_id", "item_words", "needed"),
            rare_seeds.alias("rare_seeds"),
            (F.col("needed") - covered_by_frequent).alias("shortfall"),
        )
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that stores all of a seed's bits in one 64-bit word."""
    size = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks = seeds.groupBy(F.col("seed").bitwiseAND(size - 1)).agg(
        F.bit_or(F.expr(mask_expr))
    )
    indices, values = (column.to_numpy() for column in word_masks.toArrow().columns)
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[indices] = values
    return bloom_filter


def _may_contain(seed_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << ((seeds >> shift) & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    return seed_filter[seeds & (len(seed_filter) - 1)] & masks == masks


def _compute_seeds(words: WordBatch, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    starts = words.run_starts(min_match)
    return starts, KarpRabin(words.hashes).of(starts, starts + min_match)


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        words = WordBatch.of(texts, folded)
        starts, seeds = _compute_seeds(words, min_match)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "item_words": to_list_array(words.hashes, words.rows, len(texts)),
                "seeds": to_list_array(seeds, words.rows[starts], len(texts)),
            }
        )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: np.ndarray, min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        words = WordBatch.of(texts, folded)
        starts, seeds = _compute_seeds(words, min_match)
        hits = _may_contain(seed_filter, seeds)
        covered = np.flatnonzero(
            coverage_mask(len(words.hashes), starts[hits], starts[hits] + min_match)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "words": to_list_array(
                    words.hashes[covered], words.rows[covered], len(texts)
                ),
                "positions": to_list_array(
                    words.positions(covered), words.rows[covered], len(texts)
                ),
                "seeds": to_list_array(
                    seeds[hits], words.rows[starts[hits]], len(texts)
                ),
            }
        )


def _match_tiles(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"row": pa.int64(), "item": pa.int64(), "tiles": pa.list_(_TILE_TYPE)}
    )
    for batch in batches:
        records = []
        columns = batch.select(["row", "items", "words", "positions"]).columns
        for row_id, items, *excerpt in zip(*columns):
            words, positions = (field.values.to_numpy() for field in excerpt)
            # Insert a sentinel that occurs in no item, so tiles cannot span gaps in the excerpt.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            words, positions = (
                np.insert(words, gaps, 0),
                np.insert(positions, gaps, 0).tolist(),
            )
            for item in items.values:
                tiles = find_greedy_tiles(
                    item["item_words"].values.to_numpy(), words, min_match
                )
                doc_tiles = [
                    (item_pos, positions[excerpt_pos], length)
                    for item_pos, excerpt_pos, length in tiles
                ]
                records.append(
                    {
                        "row": row_id.as_py(),
                        "item": item["item"].as_py(),
                        "tiles": doc_tiles,
                    }
                )
        yield pa.RecordBatch.from_pylist(records, schema)
