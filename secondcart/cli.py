"""Repeat-purchase analytics for marketplace data, on Spark."""

import argparse
import dataclasses
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from secondcart.config import read_settings
from secondcart.features.snapshot import FeatureSnapshot
from secondcart.features.table import (
    FeatureSettings,
    FeatureSources,
    feature_table,
    recent_buyer_features,
)
from secondcart.filesystem import join_path
from secondcart.jobs import (
    comparison,
    exploration,
    ingestion,
    preparation,
    retraining,
    scoring,
)
from secondcart.ml.preparation import get_classifier
from secondcart.ml.presets import CLASSIFIERS
from secondcart.ml.store import load_model
from secondcart.modelling.explanation import score_explanations
from secondcart.operators.changes import CHANGE
from secondcart.operators.profile import table_summary
from secondcart.plans.catalog import QUERIES
from secondcart.session import start_session
from secondcart.sources.marketplace import Marketplace
from secondcart.sources.outputs import save_table
from secondcart.sources.schemas import RAW_EXPORT_SCHEMA, SOURCE_SCHEMAS
from secondcart.sources.versions import VersionedFolder
from secondcart.streaming import buyers, orders
from secondcart.streaming.live_table import read_parquet_stream
from secondcart.streaming.scoring import track_scores
from secondcart.workspace import materialize, scratch_path

_MAX_DISPLAY_ROWS = 60
_STREAMS = (
    "order_exports",
    "payments",
    "order_reviews",
    "customer_history",
    "cohorts",
    "scores",
)


@dataclasses.dataclass(frozen=True)
class _Run:
    """A session and the parsed arguments. Each public method is a command."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def _settings(self) -> comparison.ComparisonSettings:
        settings = read_settings(self.args.settings)
        if self.args.horizon_days is None:
            return settings
        features = dataclasses.replace(
            settings.features, horizon_days=self.args.horizon_days
        )
        return dataclasses.replace(settings, features=features)

    @property
    def _features(self) -> FeatureSettings:
        return self._settings.features

    @property
    def _table_folder(self) -> str:
        """The newest load in ``--tables``, or that folder itself if it holds the tables."""
        loads = VersionedFolder(self.spark, self.args.tables).newest_first()
        return next((load.path for load in loads), self.args.tables)

    @property
    def _tables(self) -> Marketplace:
        return Marketplace.from_parquet(self.spark, self._table_folder)

    @property
    def _feature_table(self) -> DataFrame:
        if self.args.features:
            return FeatureSnapshot.load(self.spark, self.args.features).features
        return materialize(feature_table(self._tables, self._features), "features")

    @property
    def _recent_buyers(self) -> DataFrame:
        if self.args.features:
            return FeatureSnapshot.load(self.spark, self.args.features).recent
        return recent_buyer_features(self._tables, self._features)

    def _raw_records(self, path: str) -> DataFrame:
        return self.spark.read.schema(RAW_EXPORT_SCHEMA).parquet(path)

    @property
    def _csv_paths(self) -> dict[str, str]:
        folder = self.args.csv_folder
        by_name = (
            {name: join_path(folder, f"{name}.csv") for name in SOURCE_SCHEMAS}
            if folder
            else {}
        )
        return by_name | dict(self.args.source)

    def load(self) -> DataFrame:
        """Check the nine CSV sources, and store them as typed tables."""
        args, paths = self.args, self._csv_paths
        tables = preparation.load_sources(
            self.spark, paths, args.output, args.single_line
        )
        return preparation.profile_sources(tables)

    def prepare(self) -> DataFrame:
        """Build the feature table from the nine CSV sources, and save it as CSV."""
        args = self.args
        return preparation.prepare_features(
            self.spark,
            self._csv_paths,
            args.output,
            self._features,
            args.save,
            args.single_line,
        ).summary

    def features(self) -> DataFrame:
        """Build the features from typed tables, and save them for the other commands."""
        snapshot = FeatureSnapshot.build(self._tables, self.args.output, self._features)
        return table_summary(snapshot.features)

    def explore(self) -> DataFrame:
        """Write all reports and the feature importances, and show the headline figures."""
        if self.args.features:
            snapshot = FeatureSnapshot.load(self.spark, self.args.features)
        else:
            latitudes = (
                self._features.latitudes or exploration.EXPLORATION_SETTINGS.latitudes
            )
            settings = dataclasses.replace(self._features, latitudes=latitudes)
            built = scratch_path(self.spark, "snapshot")
            snapshot = FeatureSnapshot.build(
                self._tables, built, settings, with_recent=False
            )
        exploration.generate_findings(snapshot, self.args.output)
        return exploration.load_report(self.spark, self.args.output, "headline")

    def leaderboard(self) -> DataFrame:
        """Rank the families of classifiers, untuned, by cross-validation."""
        settings = self._settings
        classifiers = {
            name: CLASSIFIERS[name] for name in self.args.model or CLASSIFIERS
        }
        split = settings.split(self._feature_table)
        return comparison.leaderboard(split, self.args.output, settings, classifiers)

    def compare(self) -> DataFrame | None:
        """Tune, cross-validate, test, rank and save the classifiers."""
        args, settings = self.args, self._settings
        trained = loaded = None
        if args.run:
            features = self._feature_table
            trained = comparison.compare_models(
                features, args.output, settings, args.save
            )
        if args.load:
            loaded = comparison.evaluate_saved_models(
                self.spark, args.output, settings, refit=args.refit
            )
        return loaded if trained is None else trained

    def retrain(self) -> DataFrame:
        """Fit a model that 'compare' saved on newer features, and keep the better of the two."""
        args = self.args
        rows = retraining.retrain(
            self._feature_table, args.output, args.model, self._settings
        )
        return rows.groupBy("promoted", CHANGE, "subset").count()

    def train(self) -> None:
        """Fit a saved model's settings on every labelled order, and save that for scoring."""
        args, stages = self.args, self._settings.stages
        classifier = get_classifier(load_model(self.spark, args.models, args.model))
        scoring.train_final_model(
            self._feature_table, args.output, args.model, classifier, stages
        )

    def score(self) -> DataFrame:
        """Rank recent first-time buyers with a saved model."""
        model = load_model(self.spark, self.args.models, self.args.model)
        ranked = scoring.rank_buyers(model, self._recent_buyers, self.args.output)
        return ranked.orderBy("score_rank")

    def explain(self) -> DataFrame:
        """Break recent buyers' logistic scores down by feature, and count the leading features."""
        model = load_model(self.spark, self.args.models, self.args.model)
        explained = save_table(
            score_explanations(model, self._recent_buyers), self.args.output
        )
        return explained.groupBy("top_feature").count()

    def rescore(self) -> DataFrame:
        """Take in raw order and review exports, and update the recent buyers' stored scores."""
        args = self.args
        tables = self._tables.replacing(
            order_csv=self._raw_records(args.order_exports),
            review_csv=self._raw_records(args.review_exports),
        )
        model = load_model(self.spark, args.models, args.model)
        return (
            scoring.rescore(tables, model, args.output, self._features)
            .groupBy(CHANGE)
            .count()
        )

    def refresh(self) -> DataFrame:
        """Merge raw order exports into the stored orders, and update the stored feature table."""
        tables, folder = self._tables, self.args.output
        raw = self._raw_records(self.args.exports)
        merged = ingestion.merge_order_exports(tables["shop_orders"], raw, folder)
        current = feature_table(tables.replacing(shop_orders=merged), self._features)
        changes = ingestion.refresh_features(current, join_path(folder, "features"))
        return changes.groupBy(CHANGE).count()

    def stream(self) -> DataFrame:
        """Keep a table current while Parquet files arrive in a folder per source table."""
        args = self.args

        def arriving(table: str) -> DataFrame:
            folder = join_path(args.arrivals, table)
            return read_parquet_stream(self.spark, folder, table, args.files_per_batch)

        sink = args.output, args.every
        if args.kind == "order_exports":
            return orders.track_order_exports(arriving("order_csv"), *sink).wait()
        if args.kind == "payments":
            return orders.track_payments(arriving("order_payments"), *sink).wait()
        placed = arriving("shop_orders")
        if args.kind == "order_reviews":
            return orders.track_order_reviews(
                placed, arriving("order_reviews"), *sink
            ).wait()
        if args.kind == "scores":
            model = load_model(self.spark, args.models, args.model)
            sources = FeatureSources.of(self._tables, self._features)
            return track_scores(placed, sources, model, *sink).wait()
        track = buyers.track_customer_history
        if args.kind == "cohorts":
            track = buyers.track_monthly_cohorts
        customers = self._tables["shop_customers"]
        return track(placed, customers, *sink, self._features.horizon_days).wait()

    def query(self) -> DataFrame:
        """Run one of the ready-made queries."""
        result = QUERIES[self.args.name](self.spark, self._table_folder)
        return save_table(result, self.args.output) if self.args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="secondcart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    switch = {"action": argparse.BooleanOptionalAction, "default": True}
    tables_help = "folder of <table>.parquet, or the output of 'load'"

    def command(method: Callable, tables: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(command=method)
        if tables:
            sub.add_argument("--tables", required=True, help=tables_help)
        sub.add_argument(
            "--output", required=method is not _Run.query, help="folder for results"
        )
        if method not in (_Run.load, _Run.query):
            sub.add_argument("--settings", type=Path, help="TOML file of settings")
            sub.add_argument(
                "--horizon-days", type=int, help="days within which a buyer repeats"
            )
        return sub

    def with_csv_sources(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--csv-folder", help="folder of <table>.csv")
        repeatable = {"action": "append", "default": []}
        sub.add_argument("--source", nargs=2, metavar=("TABLE", "PATH"), **repeatable)
        hint = "a source known to have no line breaks in its fields, which saves a scan"
        sub.add_argument("--single-line", metavar="TABLE", help=hint, **repeatable)
        return sub

    def with_model(
        sub: argparse.ArgumentParser, required: bool = True
    ) -> argparse.ArgumentParser:
        sub.add_argument("--models", required=required, help="folder of saved models")
        sub.add_argument(
            "--model", default=scoring.DEFAULT_MODEL, help="which of them to use"
        )
        return sub

    def from_features(
        method: Callable, required: bool = True
    ) -> argparse.ArgumentParser:
        sub = command(method, tables=False)
        origin = sub.add_mutually_exclusive_group(required=required)
        origin.add_argument("--features", help="the output of 'features'")
        origin.add_argument(
            "--tables", help=f"to build the features anew: {tables_help}"
        )
        return sub

    with_csv_sources(command(_Run.load, tables=False))
    with_csv_sources(command(_Run.prepare, tables=False)).add_argument(
        "--save", **switch
    )
    command(_Run.features)
    from_features(_Run.explore)
    families = {
        "action": "append",
        "choices": CLASSIFIERS,
        "help": "by default, all of them",
    }
    from_features(_Run.leaderboard).add_argument("--model", **families)

    compare = from_features(_Run.compare, required=False)
    compare.add_argument("--run", help="tune and test the models", **switch)
    compare.add_argument("--save", help="save the models that were trained", **switch)
    compare.add_argument("--load", help="test the saved models", **switch)
    compare.add_argument(
        "--refit", action="store_true", help="train loaded models again"
    )

    from_features(_Run.retrain).add_argument("--model", default=scoring.DEFAULT_MODEL)
    for method in (_Run.train, _Run.score, _Run.explain):
        with_model(from_features(method))
    rescore = with_model(command(_Run.rescore))
    for kind in ("order", "review"):
        rescore.add_argument(
            f"--{kind}-exports", required=True, help="raw records, as Parquet"
        )
    command(_Run.refresh).add_argument(
        "--exports", required=True, help="raw records, as Parquet"
    )

    stream = with_model(command(_Run.stream, tables=False), required=False)
    stream.add_argument("kind", choices=_STREAMS)
    stream.add_argument("--tables", help=tables_help)
    stream.add_argument(
        "--arrivals", required=True, help="folder with one folder per table"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    command(_Run.query).add_argument(
        "name", choices=QUERIES, metavar="name", help="%(choices)s"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """The checked arguments of a command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _Run.compare and args.run and not (args.features or args.tables):
        parser.error("compare needs --features or --tables, unless --no-run is given")
    if args.command is _Run.stream:
        if args.kind in ("customer_history", "cohorts", "scores") and not args.tables:
            parser.error(f"the {args.kind} stream needs --tables")
        if args.kind == "scores" and not args.models:
            parser.error("the scores stream needs --models")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a command, and print the start of its result."""
    if (result := args.command(_Run(spark, args))) is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` in a session of its own."""
    args = parse_arguments(argv)
    with start_session(f"secondcart {args.command.__name__}") as spark:
        run(spark, args)
