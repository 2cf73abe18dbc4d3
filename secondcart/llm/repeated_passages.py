"""Cross-document passage deduplication using a sparse suffix array.

A *window* is a run of ``min_words`` words. Of the suffixes that start early enough in a window to
have ``prefix_words`` words inside it, the one whose prefix has the smallest hash is its minimiser
(Roberts et al., 2004). Identical windows have the same minimiser, so only minimisers are kept,
which by default is about one suffix in thirteen.

1. Suffixes whose prefix occurs only once are dropped.
2. The rest are sorted. Each is compared with its neighbours, and a match is extended left and right
   to find the windows it covers. Those windows are marked as duplicates in the later document.
3. A suffix can sort between two others that match further to the left, or land in another task.
   Unresolved windows are therefore compared with each other by hash. They always include the
   window's occurrence in the earliest document, so no duplicate is missed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.llm.corpus import row_key
from secondcart.llm.suffixes import SparseSuffixes, cut_spans
from secondcart.session import with_defaults
from secondcart.workspace import materialize, scratch_scope

# Every step materializes its output, so its shuffle files can be deleted once it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_KEY_FIELD = "key struct<owner: long, version: long>"
_SUFFIXES_SCHEMA = f"{_KEY_FIELD}, prefix long, occurrences long, position int, before binary, after binary"
_RANGES_SCHEMA = f"{_KEY_FIELD}, start int, stop int, is_copy boolean, is_shared boolean, window long"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long,"
    " removed_spans array<struct<start: int, stop: int>>, text string"
)


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds passages of at least ``min_words`` words that occur under two or more document ids.

    Words are split on whitespace and compared verbatim; each kana or ideograph is one word. The
    document with the smallest id keeps a passage, and null ids sort last. Rows that share an id
    are treated as one document, so repeats between them or within a single text are ignored.

    ``prefix_words`` sets how sparse the array is, and ``task_suffixes`` how many suffixes with one
    prefix are sorted together. Neither changes the result.
    """

    min_words: int = 50
    prefix_words: int = 25
    task_suffixes: int = 256

    def __post_init__(self):
        if not 1 <= self.prefix_words < self.min_words or self.task_suffixes < 1:
            raise ValueError(
                "prefix_words must be 1 to min_words - 1, and task_suffixes positive"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, word counts, ``removed_spans`` and deduplicated ``text``.

        ``repeated_words`` counts words in shared passages, and ``removed_words`` those in passages
        found in an earlier document. Spans are code point offsets into the original text, and
        include trailing whitespace. A null text stays null.
        """
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), "text", row_key().alias("key")
        )
        docs_with_spans = keyed_docs.join(self.spans(docs), "key", "left").drop("key")
        return docs_with_spans.mapInArrow(cut_spans, _CLEANED_SCHEMA)

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the shared word ranges, flagged with ``is_copy``, for each affected row ``key``."""
        spark = docs.sparkSession
        texts = docs.select(row_key().alias("key"), "text")
        sparse_suffixes = SparseSuffixes(self.min_words, self.prefix_words)
        with with_defaults(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(
            spark
        ) as persist_result:
            candidates = texts.join(
                _find_repeated_prefixes(texts, sparse_suffixes), "key"
            )
            num_salt_buckets = F.ceil(F.col("occurrences") / self.task_suffixes)
            suffix_array = (
                candidates.mapInArrow(sparse_suffixes.with_context, _SUFFIXES_SCHEMA)
                .repartition(
                    "prefix", F.pmod(F.hash("key", "position"), num_salt_buckets)
                )
                .sortWithinPartitions("prefix", "after", "before", "key")
            )
            ranges = suffix_array.mapInArrow(
                sparse_suffixes.compare_neighbours, _RANGES_SCHEMA
            )
            ranges_by_key = _resolve_shared_ranges(
                materialize(ranges, "matched-ranges")
            ).groupBy("key")
            spans_agg = F.collect_set(F.struct("start", "stop", "is_copy")).alias(
                "spans"
            )
            return persist_result(ranges_by_key.agg(spans_agg), "shared-spans")


def _find_repeated_prefixes(
    texts: DataFrame, sparse_suffixes: SparseSuffixes
) -> DataFrame:
    """Collect the non-unique prefixes and their counts into ``wanted`` for each ``key``."""
    with scratch_scope(texts.sparkSession) as persist_result:
        sampled = texts.mapInArrow(
            sparse_suffixes.prefixes, f"{_KEY_FIELD}, prefixes array<long>"
        )
        minimisers = materialize(sampled, "minimisers")
        prefixes = minimisers.select("key", F.explode("prefixes").alias("prefix"))
        counts = prefixes.groupBy("prefix").agg(F.count("*").alias("occurrences"))
        repeated = materialize(counts.filter("occurrences > 1"), "repeated-prefixes")
        prefixes_agg = F.collect_set(F.struct("prefix", "occurrences")).alias("wanted")
        return persist_result(
            prefixes.join(repeated, "prefix").groupBy("key").agg(prefixes_agg),
            "wanted-suffixes",
        )


def _resolve_shared_ranges(ranges: DataFrame) -> DataFrame:
    """Return the shared ranges, resolving remaining windows by their min and max document ids."""
    unresolved = ranges.filter("window IS NOT NULL")
    doc_id = F.col("key.owner")
    window_stats = unresolved.groupBy("window").agg(
        F.min(doc_id).alias("first_owner"),
        (F.max("is_shared") | (F.min(doc_id) < F.max(doc_id))).alias("is_repeated"),
    )
    repeated = materialize(window_stats.filter("is_repeated"), "repeated-windows")
    resolved = unresolved.join(repeated, "window").withColumn(
        "is_copy", doc_id > F.col("first_owner")
    )
    columns = ("key", "start", "stop", "is_copy")
    return (
        ranges.filter("window IS NULL")
        .select(*columns)
        .union(resolved.select(*columns))
    )
