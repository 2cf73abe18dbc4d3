"""License detection using the Dice coefficient between passage and template word bigrams.

A license may be a one-line notice, a header of a few paragraphs or a whole file. The candidate
passages of a document are therefore its lines, its runs of consecutive paragraphs and its full
text, all normalised in the same way as the templates.

Two sets can reach a coefficient of ``t`` only if neither is more than ``(2 - t) / t`` times the
size of the other. This size filter prunes most passages before the bigram join, and limits the
rest to templates of a similar size. Matching uses only built-in Spark functions.
"""

from __future__ import annotations

import itertools
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secondcart.operators.joins import join_group_columns
from secondcart.operators.reshape import small_table

MAX_TEMPLATE_CHARACTERS = 1 << 22

_ROUNDING_TOLERANCE = 1e-9

# Applied in order to lower-cased text: drop copyright statements, standardise version numbers,
# replace punctuation with a space, and drop or unify words that vary between equivalent notices.
# The possessive quantifier prevents a stack overflow on a long run of such words.
_NORMALISATIONS = (
    (
        r"(?:copyright (?:\(c\) ?|© ?)?|\(c\) ?|© ?)\d{4}(?:(?!all rights)[^.\n]){0,100}",
        " ",
    ),
    (r"(?:v\.? ?|version )(?=\d)|\.0(?!\d)(?<=\d\.0)", " "),
    (r"[^\p{L}\p{N}\n]+", " "),
    (
        r" (?:(?:the|an?|terms of|international|unported|generic) )++"
        r"|(?<![^ \n])(this )(?:article|code|content|file|library|program|project|software|work)\b",
        " $1",
    ),
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. A higher ``severity`` marks a more restrictive ``category``."""

    license: str
    category: str
    severity: int
    text: str


def load_templates(path: str | Path | None = None) -> list[LicenseTemplate]:
    """Load templates from the bundled ``licenses.toml``, or from a file in the same format."""
    source = Path(path) if path else resources.files(__package__) / "licenses.toml"
    config = tomllib.loads(source.read_text(encoding="utf-8"))
    templates = []
    for entry in config["license"]:
        severity = config["categories"].index(entry["category"])
        notice_name_pairs = itertools.product(config["notices"], entry.get("names", ()))
        notices = [notice.replace("{name}", name) for notice, name in notice_name_pairs]
        if notices:
            notices.append(f"SPDX-License-Identifier: {entry['id']}")
        for version in entry.get("versions", [""]):
            name, *texts = (
                text.replace("{version}", version)
                for text in (entry["id"], *notices, *entry.get("texts", ()))
            )
            templates += [
                LicenseTemplate(name, entry["category"], severity, text)
                for text in texts
            ]
    return templates


def normalise(text: Column | str) -> Column:
    """Lower-case text and strip punctuation and insignificant wording, preserving line breaks."""
    text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    for pattern, replacement in _NORMALISATIONS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``category``, ``severity`` and the highest ``dice`` per ``doc_id`` and ``license``.

    Each passage matches its most similar template, if the score reaches ``threshold``. Ties go to
    the more restrictive license, and then to the last by name. Rows that share an id, including
    null, are treated as one document. A null or empty text has no passages.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    templates = load_templates() if templates is None else templates
    index = _build_template_index(docs.sparkSession, templates, threshold)
    valid_sizes = index.select(
        F.explode(F.sequence("least", "most")).alias("size")
    ).distinct()
    postings = index.select("*", F.explode("bigrams").alias("bigram")).drop("bigrams")

    max_paragraphs = max(
        (t.text.strip().count("\n\n") + 1 for t in templates), default=1
    )
    passages = _with_bigrams(_extract_passages(docs, max_paragraphs))
    candidates = passages.join(F.broadcast(valid_sizes), "size", "left_semi")
    overlap_counts = (
        candidates.select(
            "doc_id", "passage", "size", F.explode("bigrams").alias("bigram")
        )
        .join(F.broadcast(postings), "bigram")
        .filter(F.col("size").between(F.col("least"), F.col("most")))
        .groupBy("doc_id", "passage", "size", "template", "template_size")
        .agg(F.size(F.collect_set("bigram")).alias("shared"))
    )
    dice = 2 * F.col("shared") / (F.col("size") + F.col("template_size"))
    metadata_rows = [
        (i, t.severity, t.license, t.category) for i, t in enumerate(templates)
    ]
    template_metadata = small_table(
        docs.sparkSession,
        metadata_rows,
        "template int, severity int, license string, category string",
    )
    best_matches = (
        overlap_counts.withColumn("dice", dice)
        .filter(F.col("dice") >= threshold - _ROUNDING_TOLERANCE)
        .join(F.broadcast(template_metadata), "template")
        .groupBy("doc_id", "passage")
        .agg(F.max(F.struct("dice", "severity", "license", "category")).alias("best"))
        .select("doc_id", "best.*")
    )
    return best_matches.groupBy("doc_id", "license", "category", "severity").agg(
        F.max("dice").alias("dice")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each row's best ``license`` and its ``dice``, all ``licenses``, and a ``category``.

    The category is the most restrictive one found by :func:`find_licenses`. If nothing matches,
    license and category are null, the list is empty and the coefficient is 0.
    """
    summary = (
        find_licenses(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(
            F.max_by("license", F.struct("dice", "severity", "license")).alias(
                "license"
            ),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by("category", F.struct("severity", "category")).alias("category"),
        )
    )
    result = join_group_columns(docs.select("doc_id"), summary, ["doc_id"]).fillna(
        0.0, "dice"
    )
    return result.withColumn("licenses", F.coalesce("licenses", F.array()))


def _extract_passages(docs: DataFrame, max_paragraphs: int) -> DataFrame:
    """Extract distinct passages: lines, runs of up to ``max_paragraphs`` paragraphs and full texts."""
    paragraphs = F.col("blocks")

    def build_paragraph_runs(_: Column, start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.size(paragraphs) - start, F.lit(max_paragraphs))
        )
        return F.transform(
            lengths, lambda n: F.array_join(F.slice(paragraphs, start + 1, n), "\n")
        )

    full_text = F.array(F.array_join(paragraphs, "\n"))
    passages = F.concat(
        F.split("text", "\n"),
        F.flatten(F.transform(paragraphs, build_paragraph_runs)),
        full_text,
    )
    return (
        docs.select("doc_id", F.explode(F.array(normalise("text"))).alias("text"))
        .select("*", F.explode(F.array(F.split("text", r"\n[ \n]*\n"))).alias("blocks"))
        .select("doc_id", F.explode(F.array_distinct(passages)).alias("text"))
        .withColumn("passage", F.xxhash64("text"))
    )


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Replace a normalised ``text`` with its distinct hashed ``bigrams`` and their count, ``size``.

    Each step is wrapped in ``explode`` so that Spark does not re-evaluate it in downstream filters.
    """
    words = F.col("words")
    split_words = F.array_remove(
        F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " "), ""
    )
    hashes = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.xxhash64(F.get(words, i), word),
    )
    return (
        texts.select("*", F.explode(F.array(split_words)).alias("words"))
        .select("*", F.explode(F.array(F.array_distinct(hashes))).alias("bigrams"))
        .drop("text", "words")
        .withColumn("size", F.size("bigrams"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return each template's bigrams and the size bounds (``least``, ``most``) for a match."""
    if sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates are broadcast, up to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    template_texts = small_table(
        spark, enumerate(t.text for t in templates), "template int, text string"
    )
    max_ratio = (2 - threshold) / threshold
    return (
        _with_bigrams(template_texts.withColumn("text", normalise("text")))
        .filter("size > 0")
        .select(
            "template",
            "bigrams",
            F.col("size").alias("template_size"),
            F.ceil(F.col("size") / max_ratio - _ROUNDING_TOLERANCE)
            .cast("int")
            .alias("least"),
            F.floor(F.col("size") * max_ratio + _ROUNDING_TOLERANCE)
            .cast("int")
            .alias("most"),
        )
    )
