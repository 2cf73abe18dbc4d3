"""K-nearest neighbours (k-NN) classification."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondcart.ml.classifiers.common import (
    probability_vector,
    validate_positive_ints,
    validate_choice,
)
from secondcart.ml.neighbours import NORMS, nearest_neighbours
from secondcart.ml.stages import TableStage, declare_param
from secondcart.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class NeighbourVote:
    """Scores a row as the positive rate among its nearest ``neighbours``.

    With ``weights="distance"``, votes are weighted by inverse distance. If any neighbours are at
    distance 0, only those are used.
    """

    neighbours: int = 15
    weights: str = "uniform"
    metric: str = "euclidean"
    exact: bool = False

    def __post_init__(self):
        validate_positive_ints(self, "neighbours")
        validate_choice(self, "weights", ("uniform", "distance"))
        validate_choice(self, "metric", NORMS)

    def fit(self, dataset: DataFrame) -> Model:
        examples = dataset.select("label", vector_to_array("features").alias("vector"))
        return NeighbourVoteModel(
            materialize(
                examples.withColumn("id", F.xxhash64("vector", "label")), "voters"
            ),
            neighbours=self.neighbours,
            weights=self.weights,
            metric=self.metric,
            exact=self.exact,
        )


class NeighbourVoteModel(Model, TableStage):
    """Model fitted by :class:`NeighbourVote`. Stores the training examples as a table."""

    neighbours = declare_param("neighbours", "how many nearest voters decide")
    weights = declare_param("weights", "uniform, or by inverse distance")
    metric = declare_param("metric", "euclidean or manhattan")
    exact = declare_param("exact", "whether the neighbour search is exact")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        with scratch_scope(dataset.sparkSession) as persist_result:
            return persist_result(self._with_votes(dataset), "votes")

    def _with_votes(self, dataset: DataFrame) -> DataFrame:
        # Materialize so that the row IDs stay stable until the predictions are joined back.
        queries = materialize(
            dataset.withColumn("_row", F.monotonically_increasing_id()), "asked"
        )
        neighbours = nearest_neighbours(
            queries.select(
                F.col("_row").alias("id"), vector_to_array("features").alias("vector")
            ),
            self.table,
            self.getOrDefault(self.neighbours),
            metric=self.getOrDefault(self.metric),
            exact=self.getOrDefault(self.exact),
        )

        label = F.col("neighbour_label")
        distance = F.col("distance")
        positive_prob = F.avg(label)
        if self.getOrDefault(self.weights) == "distance":
            weight = F.try_divide(F.lit(1.0), distance)
            exact_match_prob = F.avg(F.when(distance == 0, label))
            positive_prob = F.coalesce(
                exact_match_prob, F.try_divide(F.sum(weight * label), F.sum(weight))
            )
        by_query = neighbours.groupBy(F.col("id").alias("_row"))
        predictions = by_query.agg(
            probability_vector(positive_prob).alias("probability")
        )
        return queries.join(predictions, "_row").drop("_row")
