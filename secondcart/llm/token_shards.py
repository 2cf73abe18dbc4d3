"""Write a corpus as binary token shards and read it back.

Each task encodes a range of document ids and packs it in the format described in
:mod:`secondcart.llm.direct_codes`. Each shard is one file, written as a single raw record by
Spark's built-in writer, so any file system Spark supports works and a failed task leaves no partial
output. A manifest records each file's offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.filesystem import join_path
from secondcart.llm.batches import to_binary_array, slices_by_size
from secondcart.llm.direct_codes import (
    HEADER_BYTES,
    ShardHeader,
    TokenShard,
    pack_shard,
)
from secondcart.llm.tokenizer import BATCH_BYTES, SharedEncoder
from secondcart.operators.ranking import with_preceding_totals
from secondcart.sources.versions import VersionedFolder
from secondcart.workspace import materialize, scratch_scope

MAX_SHARD_TOKENS = 1 << 28

_SHARDS_FOLDER = "shards"
_MANIFEST_FOLDER = "manifest"
_TOKENS_PER_READ = 1 << 20

# A manifest row is about a hundred bytes, so this many are safe to broadcast.
_MAX_BROADCAST_SHARDS = 1 << 20


@dataclass(frozen=True)
class TokenShards:
    """A complete set of shard files and its manifest."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        eos_token_id: int,
        shard_tokens: int = 1 << 23,
    ) -> TokenShards:
        """Tokenize each row's full text, append ``eos_token_id`` and write the ids to ``folder``.

        Rows are sorted by ascending ``doc_id`` with nulls last. Rows with duplicate ids are all
        written, ordered by text hash. Null text is treated as empty, and an empty table produces
        no shards. A shard is closed after the document that brings its size to ``shard_tokens``.
        """
        if not 1 <= shard_tokens <= MAX_SHARD_TOKENS or eos_token_id < 0:
            raise ValueError(
                f"shard_tokens must be 1 to {MAX_SHARD_TOKENS}, and end_id at least 0"
            )
        spark = docs.sparkSession
        encoder = SharedEncoder(spark, tokenizer_file)
        sort_keys = F.asc_nulls_last("doc_id"), "tie"
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
        )
        shards = keyed_docs.orderBy(*sort_keys).mapInArrow(
            lambda batches: _pack_shards(
                _encode_documents(batches, encoder, eos_token_id), shard_tokens
            ),
            "content binary",
        )

        def write_version(path: str) -> None:
            # Casting to string does not validate UTF-8, so every byte is preserved.
            writer = shards.select(F.col("content").cast("string")).write
            writer.option("maxRecordsPerFile", 1).text(
                join_path(path, _SHARDS_FOLDER), compression="none"
            )
            cls(spark, path)._write_manifest()

        return cls(spark, VersionedFolder(spark, folder).publish(write_version).path)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open the latest version of the shards that :meth:`write` saved in ``folder``."""
        return cls(spark, VersionedFolder(spark, folder).latest().path)

    def manifest(self) -> DataFrame:
        """Return ``sequence``, ``documents``, ``tokens`` and ``first_token`` for each ``file``."""
        return self.spark.read.parquet(join_path(self.path, _MANIFEST_FOLDER))

    def file_path(self, file_name: str) -> str:
        """Return the full path of a file listed in the manifest."""
        return join_path(self.path, _SHARDS_FOLDER, file_name)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the shards.

        ``start`` is the document's offset in the global token stream. ``ids`` is a binary column
        of little-endian unsigned 32-bit integers.
        """
        offsets = self.manifest().select("file", "first_token")
        if offsets.count() <= _MAX_BROADCAST_SHARDS:
            offsets = F.broadcast(offsets)
        files = self._files().join(offsets, "file").select("first_token", "content")
        return files.mapInArrow(
            _unpack_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _files(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(
            join_path(self.path, _SHARDS_FOLDER)
        )
        file_name = F.substring_index("path", "/", -1)
        return files.filter("length > 0").select(file_name.alias("file"), "content")

    def _write_manifest(self) -> None:
        raw_headers = self._files().withColumn(
            "content", F.substring("content", 1, HEADER_BYTES)
        )
        schema = ", ".join(
            ["file string", *(f"{field} long" for field in ShardHeader._fields)]
        )
        with scratch_scope(self.spark):
            headers = materialize(
                raw_headers.mapInArrow(_read_headers, schema), "shard-headers"
            )
            manifest = with_preceding_totals(
                headers, [], ["sequence"], {"first_token": F.col("tokens")}
            )
            manifest.write.parquet(join_path(self.path, _MANIFEST_FOLDER))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: SharedEncoder, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows in slices_by_size(batch["text"], BATCH_BYTES):
            ids, lengths = encoder.get().encode(batch["text"][rows])
            ids = np.insert(ids, np.cumsum(lengths), eos_token_id)
            ids_per_doc = np.split(
                ids.astype(np.min_scalar_type(ids.max())), np.cumsum(lengths + 1)
            )
            yield from zip(batch["doc_id"][rows].to_pylist(), ids_per_doc)


def _pack_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 32
    while True:
        shard, n_tokens = [], 0
        while n_tokens < shard_tokens and (document := next(documents, None)):
            shard.append(document)
            n_tokens += len(document[1])
        if not shard:
            return
        yield pa.record_batch({"content": [pack_shard(sequence, shard)]})
        sequence += 1


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            ShardHeader.of(content)._asdict()
            for content in batch["content"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(headers).add_column(0, "file", batch["file"])


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_token, content in zip(
            batch["first_token"].to_pylist(), batch["content"]
        ):
            shard = TokenShard(memoryview(content.as_buffer()))
            batch_starts = np.flatnonzero(
                np.diff(shard.bounds[:-1] // _TOKENS_PER_READ, prepend=-1)
            )
            for start, stop in zip(
                batch_starts, [*batch_starts[1:], shard.header.documents]
            ):
                bounds = shard.bounds[start : stop + 1]
                ids = shard.tokens(bounds[0], bounds[-1])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard.doc_ids[start:stop]),
                        "start": bounds[:-1] + first_token,
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds - bounds[0]),
                    }
                )
