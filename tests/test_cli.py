"""Tests for the CLI and its settings file."""

from pathlib import Path

import pandas as pd
import pytest

from secondcart import cli
from secondcart.config import read_settings
from secondcart.features.table import FeatureSettings
from secondcart.jobs.exploration import load_report
from secondcart.ml.oversampling import Smote

QUICK_SETTINGS = """
[features]
horizon_days = 200

[stages]
numeric_imputer = { name = "median" }
encoder = { name = "frequency" }
sampler = { name = "none" }

[models.logistic]
max_iterations = [5]

[models.naive_bayes]

[search]
candidates = 2

[comparison]
test_share = 0.4
search_folds = 2
cv_folds = 2
metrics = ["f1", "roc_auc"]
"""


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))
        return capsys.readouterr().out

    return run_command


def test_example_settings_match_defaults():
    example = read_settings(Path(__file__).parents[1] / "settings.example.toml")
    defaults = read_settings(None)
    assert example.features == defaults.features == FeatureSettings()
    assert (example.folds, example.test_share) == (defaults.folds, defaults.test_share)
    assert list(example.search.spaces) == list(defaults.search.spaces)
    for stage_name, stage in vars(example.stages).items():
        assert type(stage) is type(getattr(defaults.stages, stage_name))


def test_stage_parameters_are_read_from_settings(tmp_path):
    (tmp_path / "s.toml").write_text(
        'stages.sampler = { name = "smote", neighbours = 3 }'
    )
    sampler = read_settings(tmp_path / "s.toml").stages.sampler
    assert isinstance(sampler, Smote) and sampler.getOrDefault("neighbours") == 3


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[feature]", "sections must be"),
        ("[models.svm]", "model must be"),
        ("models.logistic.penalty = 'l1'", "list of values"),
        ("stages.scaler.name = 'log'", "scaler must be"),
        ("comparison.metrics = ['profit']", "metrics must be"),
        ("comparison.cv_folds = 1", "at least 2"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, message):
    (tmp_path / "s.toml").write_text(text)
    with pytest.raises(ValueError, match=message):
        read_settings(tmp_path / "s.toml")


def test_stream_stops_after_processing_available_data(run, small_shop, tmp_path):
    small_shop["order_payments"].write.parquet(f"{tmp_path}/order_payments")
    path_args = "--arrivals", tmp_path, "--output", tmp_path / "totals"
    assert "122.0" in run("stream", "payments", *path_args)
    with pytest.raises(SystemExit):
        run("stream", "cohorts", *path_args)
