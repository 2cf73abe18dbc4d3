"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A tokenizer first splits a text into words in a stateless left-to-right scan, and no token spans two
words. So if one chunk is aligned with the tokenization of the full text, and the next chunk shares
a word boundary with it in their overlap, the next chunk is aligned from that boundary on. Counts
are spliced at these boundaries, across consecutive aligned chunks from the start of the document.

If an overlap has no common boundary, the rest of the document is re-chunked from the last verified
boundary, with a wider overlap.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondcart.limits import get_shuffle_partitions
from secondcart.llm.batches import slices_by_size
from secondcart.llm.tokenizer import BATCH_BYTES, SharedEncoder
from secondcart.operators.joins import union_all
from secondcart.workspace import materialize, scratch_scope

_OVERLAP_GROWTH_FACTOR = 4
_CHUNKS_PER_BATCH = 64

_CHUNKS_SCHEMA = "row long, begin long, is_last boolean, text string"
_ENCODED_CHUNKS_SCHEMA = "row long, begin long, is_last boolean, tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and the ``n_chunks`` spliced for each row.

    Regardless of chunk size, the count matches the ``tokenizers`` library's for the full text
    without added special tokens. Null text is treated as empty, and duplicate rows are each
    counted. Texts are not chunked unless the tokenizer is known to split words locally.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be at least 1")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)
    text = F.coalesce("text", F.lit(""))
    needs_chunking = F.lit(encoder.splits_locally) & (
        F.length(text) > chunk_chars + overlap_chars
    )
    first_pass = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        _count_tokens_unchunked(F.when(~needs_chunking, text), encoder).alias(
            "n_tokens"
        ),
        F.lit(1).cast("long").alias("n_chunks"),
        F.when(needs_chunking, text).alias("text"),
    )
    with scratch_scope(docs.sparkSession) as materialize_result:
        initial_counts = materialize(first_pass, "first-counts")
        large_docs = initial_counts.filter("text IS NOT NULL")
        chunked_counts = _count_tokens_chunked(
            large_docs.select("row", "text"), encoder, chunk_chars, overlap_chars
        )
        large_doc_counts = large_docs.select("row", "doc_id", "n_bytes").join(
            chunked_counts, "row"
        )
        counts = union_all([initial_counts.filter("text IS NULL"), large_doc_counts])
        return materialize_result(counts.drop("row", "text"), "token-counts")


def _count_tokens_unchunked(text: Column, encoder: SharedEncoder) -> Column:
    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        slices = slices_by_size(texts, BATCH_BYTES)
        return pa.array(
            np.concatenate([encoder.get().encode(texts[rows])[1] for rows in slices])
        )

    return count_tokens_udf(text)


def _count_tokens_chunked(
    texts: DataFrame, encoder: SharedEncoder, chunk_chars: int, overlap: int
) -> DataFrame:
    pending = texts.withColumn("begin", F.lit(0))
    verified = []
    while True:
        encoded = _encode_chunks(pending, encoder, max(chunk_chars, overlap), overlap)
        aligned = materialize(_splice_chunks(encoded), "chunks")
        verified.append(aligned.filter("tokens IS NOT NULL"))
        retry_offsets = aligned.filter("tokens IS NULL").select(
            "row", F.col("entry").alias("begin")
        )
        if retry_offsets.isEmpty():
            totals = F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_chunks")
            return union_all(verified).groupBy("row").agg(*totals)
        pending = texts.join(retry_offsets, "row")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, encoder: SharedEncoder, stride: int, overlap: int
) -> DataFrame:
    """Split each text into chunks from its ``begin`` offset and encode them across the cluster.

    ``head`` and ``tail`` map each word boundary in a chunk's leading and trailing overlap to the
    number of tokens before it in the chunk.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(batch["row"], batch["begin"], batch["text"]):
                row, offset, text = (value.as_py() for value in values)
                chunk_starts = range(
                    offset, max(len(text) - overlap, offset + 1), stride
                )
                for i in range(0, len(chunk_starts), _CHUNKS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "row": row,
                                "begin": start,
                                "is_last": start == chunk_starts[-1],
                                "text": text[start : start + stride + overlap],
                            }
                            for start in chunk_starts[i : i + _CHUNKS_PER_BATCH]
                        ]
                    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            token_counts, heads, tails = [], [], []
            for start, text in zip(batch["begin"].to_pylist(), batch["text"]):
                n_tokens, offsets, tokens_before = encoder.get().boundaries(
                    text.as_py()
                )
                token_counts.append(n_tokens)
                for side, in_overlap in (
                    (heads, offsets < overlap),
                    (tails, offsets >= stride),
                ):
                    side.append(
                        list(
                            zip(offsets[in_overlap] + start, tokens_before[in_overlap])
                        )
                    )
            yield (
                batch.drop_columns("text")
                .append_column("tokens", pa.array(token_counts, pa.int64()))
                .append_column("head", pa.array(heads, boundary_map_type))
                .append_column("tail", pa.array(tails, boundary_map_type))
            )

    n_partitions = get_shuffle_partitions(texts.sparkSession)
    chunks = texts.mapInArrow(split_into_chunks, _CHUNKS_SCHEMA).repartition(
        n_partitions, "row", "begin"
    )
    return chunks.mapInArrow(encode, _ENCODED_CHUNKS_SCHEMA)


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks verified as aligned, each with the ``entry`` offset where alignment starts.

    ``tokens`` counts from that offset to the next chunk's entry, and is null if the two chunks
    have no common boundary.
    """
    doc_window = Window.partitionBy("row").orderBy("begin")
    is_first = F.lag("begin").over(doc_window).isNull()
    common_boundaries = F.array_intersect(
        F.map_keys("head"), F.map_keys(F.lag("tail").over(doc_window))
    )
    entry = F.when(is_first, F.col("begin")).otherwise(F.array_min(common_boundaries))
    tokens_before_entry = F.when(is_first, 0).otherwise(
        F.try_element_at("head", "entry")
    )
    tokens_before_exit = F.when(F.col("is_last"), F.col("tokens")).otherwise(
        F.try_element_at("tail", F.lead("entry").over(doc_window))
    )
    return (
        chunks.withColumn("entry", entry)
        .select(
            "row",
            "entry",
            (tokens_before_exit - tokens_before_entry).alias("tokens"),
            F.every(F.col("entry").isNotNull()).over(doc_window).alias("in_step"),
        )
        .filter("in_step")
        .drop("in_step")
    )
