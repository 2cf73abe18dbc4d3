"""Predefined ``(spark, folder)`` queries that run each operator with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.llm.corpus import read_documents, read_table
from secondcart.llm.decontamination import Benchmark
from secondcart.llm.language import LanguageModel
from secondcart.llm.licenses import scan_licenses
from secondcart.llm.mixing import MixPlan
from secondcart.llm.repeated_passages import RepeatedPassageDetector
from secondcart.llm.simhash import SimHash
from secondcart.llm.token_counts import count_tokens
from secondcart.llm.token_shards import TokenShards
from secondcart.llm.tokenizer import tokenizer_path
from secondcart.workspace import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def plan_mix(docs: DataFrame) -> MixPlan:
    """Plan the training mix: round-robin weights 5, 2 and 1, 1.5x the corpus, up to two epochs."""
    return MixPlan.plan(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def write_training_shards(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards, and read back each document's offset, length and token id checksum.

    Without ``output_dir``, the files are temporary and last only as long as the application.
    """
    folder = output_dir or scratch_path(docs.sparkSession, "token-shards")
    shards = TokenShards.write(
        docs, folder, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = RepeatedPassageDetector().remove(read_documents(spark, folder))
    spans = F.transform(
        "removed_spans", lambda span: F.concat_ws("-", span["start"], span["stop"])
    )
    return cleaned.select(
        "doc_id",
        (F.col("repeated_words") > 0).alias("has_repeat"),
        *("repeated_words", "removed_words", "n_words"),
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token shards, and read back each document's location."""
    return write_training_shards(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = SimHash().groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    matches = scan_licenses(read_documents(spark, folder))
    return matches.withColumn("licenses", F.array_join("licenses", ","))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    allocation = plan_mix(read_documents(spark, folder)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted without the ``held_out`` quarter."""
    docs = read_documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    benchmark = Benchmark.index(read_table(spark, folder, "benchmark"))
    return benchmark.scan(read_documents(spark, folder))
