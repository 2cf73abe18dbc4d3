"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to three cells, which store a count, the XOR of their digests and
the XOR of the digests' checksums. Subtracting two versions' tables cancels their common digests.
Decoding peels the result: it recovers the digest of each pure cell (one with a single digest) and
removes it from its other cells. If peeling stalls, the versions are sketched in a larger table.

A paragraph is a trimmed, non-blank line; order and duplicates are ignored. A null text has no
paragraphs. Everything here is a column expression, so it runs in the JVM without a shuffle.
Tables are sparse: they store only their non-empty cells, in order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.llm.corpus import unique_column_name

DEFAULT_CELLS = 48

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_PEELING_ROUNDS = 24
_MAX_CELLS = 1 << 30


def fingerprint(text: Column | str, num_cells: int = DEFAULT_CELLS) -> Column:
    """Return a text's sketch of ``num_cells`` cells, serialized as a deterministic string."""
    return _serialize_sketch(
        _table(paragraph_digests(text), F.lit(_cells_per_hash(num_cells))), num_cells
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct XXH64 hashes (seed 42) of a text's paragraphs."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r\v\f")))
    return F.array_distinct(
        F.transform(F.array_remove(trimmed, ""), lambda line: F.xxhash64(line))
    )


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Decode the difference from two stored fingerprints alone; see :func:`compare_versions`.

    The result is null if either is null, their sizes differ, or too many paragraphs differ to
    decode. Decoding starts to fail at about half as many differences as there are cells.
    """
    sizes = [F.substring_index(sketch, " ", 1).cast("long") for sketch in (old, new)]
    width = (sizes[0] / _NUM_HASHES).cast("long")
    return F.when(
        sizes[0] == sizes[1],
        _decode_difference(_deserialize_sketch(old), _deserialize_sketch(new), width),
    )


def compare_versions(
    df: DataFrame,
    original_col: str,
    version_cols: Sequence[str],
    num_cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Add ``<name>_fingerprint`` for each text column, and ``<name>_difference`` for each version.

    A difference is a struct of the digests ``removed`` from the original and ``added`` to it, the
    Jaccard similarity of the two paragraph sets (``likeness``), and the number of ``cells`` used
    for decoding. Two texts without paragraphs have similarity 1. Existing columns with these names
    are overwritten.
    """
    width = F.lit(_cells_per_hash(num_cells)).cast("long")
    sketch_cols = {
        text_col: unique_column_name(df, f"sketch{n}")
        for n, text_col in enumerate([original_col, *version_cols])
    }

    def build_sketch(digests: Column) -> Column:
        return F.struct(digests.alias("digests"), _table(digests, width).alias("table"))

    def decode_with_retries(old: Column, new: Column) -> Column:
        def retry(decoded: Column, factor: Column) -> Column:
            tables = (
                _table(sketch["digests"], width * factor) for sketch in (old, new)
            )
            return F.coalesce(decoded, _decode_difference(*tables, width * factor))

        factors = F.lit(
            [_GROWTH_FACTOR**attempt for attempt in range(1, _MAX_ATTEMPTS)]
        )
        return F.aggregate(
            factors, _decode_difference(old["table"], new["table"], width), retry
        )

    output_cols = {
        f"{text_col}_fingerprint": _serialize_sketch(
            F.col(sketch_col)["table"], num_cells
        )
        for text_col, sketch_col in sketch_cols.items()
    }
    for text_col in version_cols:
        output_cols[f"{text_col}_difference"] = decode_with_retries(
            F.col(sketch_cols[original_col]), F.col(sketch_cols[text_col])
        )
    sketches = {
        sketch_col: _let(paragraph_digests(text_col), build_sketch)
        for text_col, sketch_col in sketch_cols.items()
    }
    return df.withColumns(sketches).withColumns(output_cols).drop(*sketch_cols.values())


def _cells_per_hash(num_cells: int) -> int:
    if not _NUM_HASHES <= num_cells <= _MAX_CELLS or num_cells % _NUM_HASHES:
        raise ValueError(
            f"cells must be a multiple of {_NUM_HASHES} up to {_MAX_CELLS}, not {num_cells}"
        )
    return num_cells // _NUM_HASHES


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _make_cell(
    index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        index.alias("number"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _build_cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Build the updates that add or subtract each digest in one cell per hash function."""

    def build_digest_updates(digest: Column) -> Column:
        cell_indices = (
            i * width + F.pmod(F.xxhash64(digest, F.lit(i)), width)
            for i in range(_NUM_HASHES)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(sign), digest, _checksum(digest))
                for index in cell_indices
            )
        )

    return F.flatten(F.transform(digests, build_digest_updates))


def _merge_cell_updates(updates: Column) -> Column:
    """Aggregate updates by cell, and drop the cells whose updates cancel out."""

    def merge(acc: Column, update: Column) -> Column:
        xor_sums = (
            acc[field].bitwiseXOR(update[field]) for field in ("digests", "checksums")
        )
        return _make_cell(update["number"], acc["count"] + update["count"], *xor_sums)

    def aggregate_by_cell(sorted_updates: Column) -> Column:
        def mark_group_end(update: Column, i: Column) -> Column:
            return F.when(
                ~F.get(sorted_updates, i + 1)["number"].eqNullSafe(update["number"]),
                i + 1,
            )

        def reduce_groups(group_ends: Column) -> Column:
            def reduce_group(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(group_ends, i - 1), F.lit(0))
                rest = F.slice(sorted_updates, start + 2, end - start - 1)
                return F.aggregate(rest, F.get(sorted_updates, start), merge)

            return F.transform(group_ends, reduce_group)

        return _let(
            F.array_compact(F.transform(sorted_updates, mark_group_end)), reduce_groups
        )

    return F.filter(
        _let(F.sort_array(updates), aggregate_by_cell),
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checksums"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _merge_cell_updates(_build_cell_updates(digests, 1, width))


def _decode_difference(old: Column, new: Column, width: Column) -> Column:
    """Subtract two tables and decode the result by peeling; return null if any cells remain."""

    def make_state(
        table: Column, removed: Column, added: Column, is_stalled: Column
    ) -> Column:
        fields = {
            "table": table,
            "removed": removed,
            "added": added,
            "is_stalled": is_stalled,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(table: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                cell["checksums"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(table, is_pure)["digests"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            updates = F.concat(
                state["table"],
                _build_cell_updates(removed, -1, width),
                _build_cell_updates(added, 1, width),
            )
            return F.when(
                F.size(removed) + F.size(added) > 0,
                make_state(
                    _merge_cell_updates(updates),
                    F.concat(state["removed"], removed),
                    F.concat(state["added"], added),
                    F.lit(False),
                ),
            ).otherwise(
                make_state(
                    state["table"], state["removed"], state["added"], F.lit(True)
                )
            )

        pure_digests = F.array(
            find_pure_digests(state["table"], 1), find_pure_digests(state["table"], -1)
        )
        return F.when(state["is_stalled"], state).otherwise(
            _let(pure_digests, remove_digests)
        )

    def decode(old_table: Column) -> Column:
        def build_result(final_state: Column) -> Column:
            old_size = (
                F.aggregate(old_table["count"], F.lit(0), lambda acc, x: acc + x)
                / _NUM_HASHES
            )
            similarity = F.try_divide(
                old_size - F.size(final_state["removed"]),
                old_size + F.size(final_state["added"]),
            )
            result = F.struct(
                F.sort_array(final_state["removed"]).alias("removed"),
                F.sort_array(final_state["added"]).alias("added"),
                F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
                (width * _NUM_HASHES).alias("cells"),
            )
            return F.when(F.size(final_state["table"]) == 0, result)

        negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
        empty = F.array().cast("array<long>")
        initial_state = make_state(
            _merge_cell_updates(F.concat(old_table, negated)),
            empty,
            empty,
            F.lit(False),
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), _PEELING_ROUNDS), initial_state, peel, build_result
        )

    return _let(old, decode)


def _serialize_sketch(table: Column, num_cells: int) -> Column:
    """Serialize a table as its size, then the four fields of each non-empty cell in hexadecimal."""
    fields = ("number", "count", "digests", "checksums")
    encoded_cells = F.transform(
        table, lambda cell: F.concat_ws(":", *(F.hex(cell[f]) for f in fields))
    )
    return F.lower(F.concat_ws(" ", F.lit(str(num_cells)), encoded_cells))


def _deserialize_sketch(serialized: Column | str) -> Column:
    def parse_cell(encoded_cell: Column) -> Column:
        index, count, digests, checksums = (
            F.conv(F.split_part(encoded_cell, F.lit(":"), F.lit(part)), 16, -10).cast(
                "long"
            )
            for part in range(1, 5)
        )
        return _make_cell(index, count.cast("int"), digests, checksums)

    return F.transform(
        F.filter(F.split(serialized, " "), lambda _, i: i > 0), parse_cell
    )
