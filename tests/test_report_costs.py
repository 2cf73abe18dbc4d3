"""Tests that analysis reports run concurrently with model fitting."""

import threading
from unittest import mock

import pytest

from secondcart.jobs import exploration


def test_reports_run_concurrently_with_forest_fitting(spark, tmp_path, monkeypatch):
    started = threading.Event()

    def fake_report():
        started.set()
        return spark.range(1)

    def fake_feature_importance(*_, **__):
        raise InterruptedError(
            "side by side" if started.wait(10) else "one after the other"
        )

    monkeypatch.setattr(exploration, "feature_importance", fake_feature_importance)
    monkeypatch.setattr(exploration, "_profiles", lambda _: {"report": fake_report})
    with pytest.raises(InterruptedError, match="side by side"):
        exploration.generate_findings(mock.Mock(spark=spark), str(tmp_path))
