"""Convert raw documents into binary token shards for training.

    python corpus_pipeline.py --tables corpus/ --output shards/

Each stage takes a session, the previous stage's output and the input table directory. Its
result is materialized to shared storage before the next stage starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.llm.corpus import read_documents, read_table
from secondcart.llm.decontamination import Benchmark
from secondcart.llm.language import LanguageModel
from secondcart.llm.queries import plan_mix, write_training_shards
from secondcart.llm.simhash import SimHash
from secondcart.session import start_session
from secondcart.workspace import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Null text and text without letters are dropped too, as is everything if no ``lang`` is set.
    """
    return LanguageModel.fit(docs).keep_recognised(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per SimHash cluster."""
    return SimHash().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return Benchmark.index(read_table(spark, sf_dir, "benchmark")).decontaminate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep the original id."""
    return plan_mix(docs).apply(docs)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards and return an index of each document's position in them."""
    return write_training_shards(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the final stage's result.

    Shards are written to ``output`` if given, and otherwise last only until the application exits.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, write) = STAGES
    for name, stage in filter_stages:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
    return write(spark, docs, sf_dir, output) if output else write(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for the token shards")
    args = parser.parse_args()
    with start_session("corpus-pipeline") as spark:
        shard_index = run(spark, args.tables, args.output)
        shard_index.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
