"""K-nearest-neighbour join between two tables of vectors.

The vector space is recursively partitioned into cells around sampled pivots until each holds a few
thousand points. Every point belongs to one cell. A query is routed only to the cells that overlap
its search radius, and the top matches from each cell are merged into a global top k.

Approximate search probes the nearest few cells in one pass, using a search radius (``reach``)
calibrated on a sample for recall well above 90%. This gives an upper bound on the distance to the
true neighbours, and exact search then probes every other cell within that bound. Inside a cell,
blocks of points are pruned if their bounding box is out of range. Neither search limits the number
of cells or candidates.

For very large query sets, approximate search also uses two passes: the query's own cell provides a
radius, so the other probed cells return only matches that could still enter the top k.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from secondcart.functions.draws import uniform_draw
from secondcart.limits import CELL_FANOUT, CELL_POINTS, TILE_ROWS
from secondcart.ml.kernels.neighbours import (
    choose_pivots,
    closest,
    place,
    route,
    route_in_runs,
)
from secondcart.operators.ranking import top_per_group
from secondcart.workspace import materialize

NORMS = {"euclidean": 2, "manhattan": 1}

_SAMPLES_PER_PIVOT = 128
_MIN_CELLS = 4

_SUBCELLS_TYPE = ArrayType(StructType().add("cell", "long").add("bound", "double"))

_Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    *,
    metric: str = "euclidean",
    exact: bool = True,
    skip_self: bool = False,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest points (all, if fewer), breaking ties by smaller id.

    Both inputs are materialized tables with an ``id`` and a ``vector`` of finite doubles, and
    points also have a ``label``. Query ids must be unique. ``skip_self`` excludes the point with
    the same id as the query. The result has ``id``, ``neighbour_id``, ``neighbour_label``,
    ``distance`` and ``neighbour_rank``. ``sizes`` gives the query and point counts, if known.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if metric not in NORMS:
        raise ValueError(f"metric must be one of {', '.join(NORMS)}, not {metric!r}")
    norm = NORMS[metric]
    query_count, point_count = sizes or (queries.count(), points.count())
    index = _CellIndex.around(points, query_count, point_count, k, norm)
    knn_kernel = functools.partial(closest, k=k, norm=norm, skip_self=skip_self)

    def route_queries(
        rows: DataFrame, radius: Column, reach: Column, within: str, *extra_cols: str
    ) -> DataFrame:
        limits = {"radius": radius, "reach": reach, "bound": F.lit(0.0)}
        root_queries = _assign_root_cell(rows.withColumns(limits), *limits, *extra_cols)
        return index.descend(root_queries, norm, within)

    def select_top_k(matches: DataFrame) -> DataFrame:
        order_by = ["distance", "neighbour_id"]
        return top_per_group(
            matches.drop("cell"), ["id"], order_by, k, "neighbour_rank"
        )

    # A second pass reshuffles the points, which is worthwhile once matches outnumber points.
    own_cell_first = not exact and index.may_overflow and query_count * k > point_count
    reach = F.lit(0.0 if own_cell_first else math.inf)
    candidates = index.compare(
        route_queries(queries, F.lit(math.inf), reach, "reach"), knn_kernel
    )
    if not ((exact or own_cell_first) and index.levels):
        return select_top_k(candidates)

    candidates = materialize(candidates, "nearby-matches")
    kth_distance = F.get(F.sort_array(F.collect_list("distance")), k - 1).alias(
        "farthest"
    )
    search_state = candidates.groupBy("id").agg(
        kth_distance, F.collect_set("cell").alias("visited")
    )
    radius = F.coalesce("farthest", F.lit(math.inf))
    within = "radius" if exact else "reach"
    probes = route_queries(
        queries.join(search_state, "id", "left"), radius, radius, within, "visited"
    )
    unvisited = probes.filter("array_contains(visited, cell) IS NOT TRUE").drop(
        "visited"
    )
    return select_top_k(candidates.unionByName(index.compare(unvisited, knn_kernel)))


def _assign_root_cell(rows: DataFrame, *extra_cols: str) -> DataFrame:
    # Re-alias columns to avoid self-join ambiguity when queries and points come from one table.
    aliased_cols = [f"{name} AS {name}" for name in ("id", "vector", *extra_cols)]
    return rows.selectExpr("0L AS cell", *aliased_cols)


@dataclass
class _CellIndex:
    """Index of points partitioned into nested cells. ``levels`` holds each level's pivots."""

    points: DataFrame
    levels: list[pa.Table | DataFrame]
    # Whether there are enough points or queries for one cell to exceed the per-task row limit.
    may_overflow: bool

    @classmethod
    def around(
        cls, points: DataFrame, query_count: int, count: int, k: int, norm: int
    ) -> _CellIndex:
        spark = points.sparkSession
        fanout = max(2, CELL_FANOUT.of(spark))
        leaf_size = max(min(CELL_POINTS.of(spark), count // _MIN_CELLS), 4 * (k + 1))
        samples_per_pivot = min(max(_SAMPLES_PER_PIVOT, 4 * (k + 1)), leaf_size)
        num_leaves = count / leaf_size
        depth = math.ceil(math.log(num_leaves, fanout)) if num_leaves >= 2 else 0
        may_overflow = max(count, query_count) > TILE_ROWS.of(spark)

        index = cls(_assign_root_cell(points, "label"), [], may_overflow)
        for level in range(1, depth + 1):
            sample_fraction = num_leaves ** (level / depth) * samples_per_pivot / count
            index._divide(samples_per_pivot, fanout, k, sample_fraction, norm)
        if count > TILE_ROWS.of(spark):
            index._drop_surplus_copies(k + 1)
        return index

    def _divide(
        self,
        samples_per_pivot: int,
        fanout: int,
        k: int,
        sample_fraction: float,
        norm: int,
    ) -> None:
        """Add a level by partitioning each cell around pivots fitted to a sample of its points."""
        # All levels use the same random draw, so each cell retains the sample used for its pivot.
        with_draw = self.points.withColumn("draw", uniform_draw(0, "pivot", "id"))
        sample = with_draw.filter(F.col("draw") < sample_fraction)
        sample = top_per_group(
            sample, ["cell"], ["draw", "id"], fanout * samples_per_pivot, "place"
        )

        def fit_pivots(cell_sample: pa.Table) -> pa.Table:
            return choose_pivots(
                cell_sample, samples_per_pivot, fanout, k, sample_fraction, norm
            )

        pivots = sample.groupBy("cell").applyInArrow(
            fit_pivots, "cell long, id long, vector array<double>, reach_share double"
        )
        # The top level has at most `fanout` pivots, few enough to ship in the task closure.
        level = materialize(pivots, "pivots") if self.levels else pivots.toArrow()
        if self.levels or len(level):
            self.levels.append(level)
            self.points = self._step(level, self.points, place, self.points.schema)

    def _drop_surplus_copies(self, needed: int) -> None:
        """Drop excess duplicate vectors from skewed cells, since no pivot can separate them.

        Ties are broken by smaller id, so duplicates beyond the first ``needed`` are never returned.
        """
        if (skewed_cells := _find_skewed_cells(self.points)) is None:
            return
        skewed_points = self.points.join(skewed_cells, "cell", "semi")
        pruned = top_per_group(
            skewed_points, ["cell", "vector"], ["id"], needed, "copy"
        ).drop("copy")
        self.points = self.points.join(skewed_cells, "cell", "anti").unionByName(
            materialize(pruned, "thinned-points")
        )

    def descend(self, rows: DataFrame, norm: int, within: str) -> DataFrame:
        """Route rows from the root to leaf cells by exploding the ``parts`` from :func:`route`.

        Spark streams the exploded rows, so no task buffers or materializes them.
        """
        kernel = functools.partial(route, norm=norm, within=within)
        batched_kernel = functools.partial(route_in_runs, norm=norm, within=within)
        for level in self.levels:
            schema = StructType([*rows.schema]).add("parts", _SUBCELLS_TYPE)
            routed = self._step(level, rows, kernel, schema, batched_kernel).drop(
                "cell", "bound"
            )
            rows = routed.select("*", F.inline("parts")).select(rows.columns)
        return rows

    def _step(
        self,
        pivots: pa.Table | DataFrame,
        rows: DataFrame,
        kernel: _Kernel,
        schema: StructType,
        batched_kernel: (
            Callable[[pa.Table, pa.Table], Iterable[pa.Table]] | None
        ) = None,
    ) -> DataFrame:
        """Apply ``kernel`` at one level, or ``batched_kernel`` where output can be streamed."""

        def apply_top_level(batches):
            for batch in batches:
                table = pa.Table.from_batches([batch])
                for output in (
                    batched_kernel(pivots, table)
                    if batched_kernel
                    else [kernel(pivots, table)]
                ):
                    yield from output.to_batches()

        schema = schema.toNullable()
        if isinstance(pivots, pa.Table):
            result = rows.mapInArrow(apply_top_level, schema)
        else:
            result = self._by_tile(pivots, rows, kernel, schema, share_residents=False)
        return materialize(result, "cells") if self.may_overflow else result

    def compare(self, queries: DataFrame, kernel: _Kernel) -> DataFrame:
        """Use ``kernel`` to match each cell's points against the queries routed to that cell."""
        schema = (
            StructType()
            .add("id", queries.schema["id"].dataType)
            .add("neighbour_id", self.points.schema["id"].dataType)
            .add("neighbour_label", self.points.schema["label"].dataType)
            .add("distance", "double")
            .add("cell", "long")
        )
        return self._by_tile(self.points, queries, kernel, schema, share_residents=True)

    def _by_tile(
        self,
        index_rows: DataFrame,
        probe_rows: DataFrame,
        kernel: _Kernel,
        schema: StructType,
        share_residents: bool,
    ) -> DataFrame:
        """Cogroup by cell and apply ``kernel``, salting skewed cells into tiles of bounded size."""
        salt_cols = []
        if self.may_overflow:
            probe_skew = _find_skewed_cells(probe_rows)
            index_skew = _find_skewed_cells(index_rows) if share_residents else None
            if probe_skew is not None:
                probe_rows, index_rows = _salt_skewed_cells(
                    probe_rows, index_rows, probe_skew, "lane"
                )
                salt_cols.append("lane")
            if index_skew is not None:
                index_rows, probe_rows = _salt_skewed_cells(
                    index_rows, probe_rows, index_skew, "shard"
                )
                salt_cols.append("shard")

        def process_tile(index_tile: pa.Table, probe_tile: pa.Table) -> pa.Table:
            return kernel(index_tile, probe_tile.drop_columns(salt_cols))

        tiles = index_rows.groupBy("cell", *salt_cols).cogroup(
            probe_rows.groupBy("cell", *salt_cols)
        )
        return tiles.applyInArrow(process_tile, schema)


def _find_skewed_cells(rows: DataFrame) -> DataFrame | None:
    """Return the cells too large for one task with their salt bucket counts, or ``None``."""
    num_buckets = F.ceil(F.count("*") / TILE_ROWS.of(rows.sparkSession)).alias("pieces")
    skewed_cells = rows.groupBy("cell").agg(num_buckets).filter(F.col("pieces") > 1)
    return (
        None if skewed_cells.isEmpty() else materialize(skewed_cells, "crowded-cells")
    )


def _salt_skewed_cells(
    salted_side: DataFrame,
    replicated_side: DataFrame,
    skewed_cells: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt one side of each skewed cell, and replicate the other side for every salt value."""
    num_buckets = F.coalesce("pieces", F.lit(1))
    row_salt = F.pmod(F.xxhash64("id", "vector"), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return tuple(
        side.join(skewed_cells, "cell", "left")
        .withColumn(salt_col, salt)
        .drop("pieces")
        for side, salt in ((salted_side, row_salt), (replicated_side, all_salts))
    )
