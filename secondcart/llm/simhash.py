"""Near-duplicate detection using SimHash (Charikar, 2002), with exact comparison in tiles.

A tile is a bounded array of distinct fingerprints with the same popcount. The Hamming distance of
two fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are
within the radius are paired. Each pair of tiles is compared exhaustively using XOR and bit counts.

Pairing tiles across the whole corpus would still be quadratic. Tiles are therefore built within
shards, and each fingerprint is replicated to a few shards so that every close pair shares one.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.limits import get_shuffle_partitions
from secondcart.llm.batches import iter_text_chunks
from secondcart.llm.components import connected_components
from secondcart.llm.corpus import row_key, unique_column_name
from secondcart.operators.joins import join_group_columns, look_up
from secondcart.workspace import materialize, scratch_scope

FINGERPRINT_BITS = 64

_MAX_SHARDS_PER_FINGERPRINT = 64


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matching within Hamming distance ``radius``.

    ``shard_size`` and ``tile_size`` count fingerprints. They affect partitioning, not the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    shard_size: int = 16_384
    tile_size: int = 1_024

    def __post_init__(self):
        if min(self.shingle_words, self.shard_size, self.tile_size) < 1:
            raise ValueError(
                "shingle_words, shard_size and tile_size must be at least 1"
            )
        if not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(
                f"radius must be from 0 to {FINGERPRINT_BITS - 1}, not {self.radius}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

        Words are split on ASCII whitespace, and A-Z is lower-cased. A text with too few words is
        treated as one shingle. Null texts and texts without words return 0.
        """
        shingle_words = self.shingle_words
        seed = self.seed

        @F.arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            values = [
                _compute_fingerprint(text.as_py() or "", shingle_words, seed)
                for text in texts
            ]
            return pa.array(values, pa.int64())

        return compute_fingerprints(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

        The component id is the smallest id in the connected component, and is null only if all its
        ids are null. Duplicate rows count as separate members, and texts without words all share
        one component.
        """
        columns = ("doc_id", "fingerprint", "component_id", "component_size")
        return self._members(docs).select(*columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per component, with the smallest id, preserving all columns."""
        key_col = unique_column_name(docs, "key")
        canonical_keys = (
            self._members(docs)
            .filter("key = first_key")
            .select(F.col("key").alias(key_col))
        )
        keyed_docs = docs.withColumn(key_col, row_key())
        return (
            keyed_docs.join(canonical_keys, key_col, "left_semi")
            .dropDuplicates([key_col])
            .drop(key_col)
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges that give the same connected components as all pairs within the radius.

        ``fingerprints`` must be a materialized table of distinct values. Two tiles produce fewer
        edges than they have members, however many of those match.
        """
        pairs = self.tile_pairs(materialize(self.tiles(fingerprints), "tiles"))
        # Repartition explicitly: cost depends on the comparison count, which row size understates.
        num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
        repartitioned = pairs.repartition(
            num_partitions, F.col("left")[0], F.col("right")[0]
        )
        compare = functools.partial(_compare_tiles, radius=self.radius)
        return repartitioned.mapInArrow(compare, "one long, other long")

    def tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Group fingerprints into sorted ``members`` by ``shard``, popcount ``ones`` and ``part``."""
        total = fingerprints.count()
        masks = _build_shard_masks(self.radius, total / self.shard_size)
        num_shards = math.ceil(total / self.shard_size) or 1
        fingerprint = F.col("fingerprint")
        shard_ids = [
            F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(num_shards))
            + i * num_shards
            for i, mask in enumerate(masks)
        ]
        sharded = fingerprints.select(
            fingerprint,
            F.bit_count(fingerprint).alias("ones"),
            F.explode(F.array(*shard_ids)).alias("shard"),
        )
        tile_counts = sharded.groupBy("shard", "ones").agg(
            F.ceil(F.count("*") / self.tile_size).alias("parts")
        )
        return (
            join_group_columns(sharded, tile_counts, ["shard", "ones"], "inner")
            .groupBy(
                "shard", "ones", F.pmod(F.hash(fingerprint), "parts").alias("part")
            )
            .agg(F.sort_array(F.collect_list(fingerprint)).alias("members"))
        )

    def tile_pairs(self, tiles: DataFrame) -> DataFrame:
        """Return each shard's unique ``left``/``right`` tile pairs with popcounts within the radius."""
        candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + self.radius))
        left = tiles.select(
            "shard",
            F.struct("ones", "part").alias("left_tile"),
            F.col("members").alias("left"),
            candidate_popcount.alias("ones"),
        )
        return (
            left.join(tiles, ["shard", "ones"])
            .filter(F.col("left_tile") <= F.struct("ones", "part"))
            .select("left", F.col("members").alias("right"))
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        with scratch_scope(docs.sparkSession) as persist_result:
            fingerprint = self.fingerprint("text").alias("fingerprint")
            keyed_docs = docs.select("doc_id", row_key().alias("key"), fingerprint)
            doc_fingerprints = materialize(keyed_docs, "simhash")
            distinct_fingerprints = materialize(
                doc_fingerprints.select("fingerprint").distinct(), "fingerprints"
            )
            roots = connected_components(self.links(distinct_fingerprints)).toDF(
                "fingerprint", "root"
            )
            docs_with_roots = look_up(
                doc_fingerprints, roots, "fingerprint"
            ).withColumn("root", F.coalesce("root", "fingerprint"))
            components = docs_with_roots.groupBy("root").agg(
                F.min("doc_id").alias("component_id"),
                F.count("*").alias("component_size"),
                F.min("key").alias("first_key"),
            )
            return persist_result(
                look_up(docs_with_roots, components, "root"), "components"
            )


def _compute_fingerprint(text: str, shingle_words: int, seed: int) -> int:
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for _, chunk in iter_text_chunks(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), seed), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _build_shard_masks(radius: int, num_shards: float) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    Bits are assigned to blocks round-robin, and ``radius`` differing bits affect at most that many
    blocks. More blocks give more masks but wider ones, which can distinguish more shards.
    """
    blocks_per_mask = 1
    while (
        2 ** (FINGERPRINT_BITS * blocks_per_mask // (radius + blocks_per_mask))
        < num_shards
        and math.comb(radius + blocks_per_mask + 1, radius)
        <= _MAX_SHARDS_PER_FINGERPRINT
    ):
        blocks_per_mask += 1
    bit_to_block = np.arange(FINGERPRINT_BITS) % (radius + blocks_per_mask)
    return [
        int.from_bytes(
            np.packbits(np.isin(bit_to_block, blocks)).tobytes(), signed=True
        )
        for blocks in itertools.combinations(
            range(radius + blocks_per_mask), blocks_per_mask
        )
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            src, dst = _reduce_to_spanning_edges(left[rows], right[columns])
            if len(src):
                yield pa.record_batch({"one": src, "other": dst})


def _reduce_to_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst])[:, src != dst], return_inverse=True)
    root = np.arange(len(nodes))
    while (is_unmerged := root[edges[0]] != root[edges[1]]).any():
        edges = root[edges[:, is_unmerged]]
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]
