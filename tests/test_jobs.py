"""Tests for the batch jobs, including reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from secondcart.features.table import feature_table, recent_buyer_features
from secondcart.jobs.exploration import explore, load_report
from secondcart.jobs.preparation import load_sources, prepare_features
from secondcart.modelling.inputs import ROLES
from secondcart.workspace import materialize


@pytest.fixture(scope="module")
def features(small_shop):
    return materialize(feature_table(small_shop), "features")


def test_exploration_writes_every_report(spark, small_shop, tmp_path):
    summary = explore(small_shop, str(tmp_path)).first().asDict()
    assert summary == {
        "fact_rows": 15,
        "returning_rows": 12,
        "cutoff": datetime(2017, 7, 2),
        "rows_before": 7,
        "feature_rows": 6,
        "dropped_rows": 1,
        "rows_with_nulls": 5,
        "columns_with_nulls": 19,
        "repeat_rows": 4,
        "repeat_share": pytest.approx(4 / 6),
        # The only nonzero distance is measured from the in-country centroid of its zip prefix.
        "mean_distance": pytest.approx(365.2 / 5, abs=0.05),
    }
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 17
    assert load_report(spark, str(tmp_path), "correlation_matrix").count() == 441
    assert load_report(spark, str(tmp_path), "duplicate_feature_rows").count() == 2
