"""Tests for streaming queries with late data, restarts and replayed batches."""

import itertools
from datetime import date

import pytest

from secondcart.features import history, rollups
from secondcart.modelling.inputs import ROLES
from secondcart.streaming import buyers, orders
from secondcart.streaming.live_table import read_parquet_stream
from secondcart.workspace import materialize
from tests import shop
from tests.support import assert_same_rows, collect_sorted_rows


class LandingZone:
    """Writes test shop rows as streaming source files and can delete a stream's last commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.job = str(folder / "job")
        self._files = itertools.count()

    def deliver(self, name, row_indices):
        rows = shop.ROWS[name]
        if name != "shop_orders":
            rows = [
                (line_number, *row) for line_number, row in enumerate(rows, start=1)
            ]
        (self.folder / name).mkdir(exist_ok=True)
        path = self.folder / name / f"{next(self._files)}.parquet"
        shop.write_parquet(name, [rows[i] for i in row_indices], path)

    def stream(self, name):
        (self.folder / name).mkdir(exist_ok=True)
        return read_parquet_stream(
            self.spark, str(self.folder / name), name, files_per_batch=1
        )

    def lose_last_commit(self):
        """Simulate a crash between writing a batch and committing it to the checkpoint."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return LandingZone(spark, tmp_path)


def test_payments_stream_handles_crash_recovery_and_late_data(landing, small_shop):
    def run_stream():
        return orders.track_payments(
            landing.stream("order_payments"), landing.job
        ).wait()

    landing.deliver("order_payments", [1, 4])
    assert collect_sorted_rows(run_stream().select("payment_type")) == [
        ("Voucher ",),
        ("credit_card",),
    ]
    landing.lose_last_commit()
    landing.deliver("order_payments", [0, 2])
    landing.deliver("order_payments", [3])
    assert_same_rows(
        run_stream(), rollups.aggregate_payments(small_shop["order_payments"])
    )


def test_state_store_uses_rocksdb_without_changing_session_config(spark, landing):
    landing.deliver("order_payments", [0])
    live_table = orders.track_payments(landing.stream("order_payments"), landing.job)
    live_table.wait()
    (state_operator,) = live_table.queries[0].lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_reviews_join_to_orders_regardless_of_arrival_order(landing):
    def run_stream():
        streams = landing.stream("shop_orders"), landing.stream("order_reviews")
        df = orders.track_order_reviews(*streams, landing.job).wait()
        return collect_sorted_rows(
            df.select("order_id", "review_count", "review_score")
        )

    landing.deliver("order_reviews", [0, 2])
    assert run_stream() == []
    landing.deliver("shop_orders", [0, 12])
    assert run_stream() == [("o01", 1, 5.0), ("undated", 0, None)]
    landing.deliver("order_reviews", [1])
    assert run_stream() == [("o01", 2, 3.5), ("undated", 0, None)]


def test_late_orders_update_customer_history(landing, small_shop):
    def run_stream():
        stream = landing.stream("shop_orders")
        customers = small_shop["shop_customers"]
        return buyers.track_customer_history(stream, customers, landing.job).wait()

    landing.deliver("shop_orders", [1, 11, 12, 5])
    columns = "customer_unique_id", "order_count", "repeat_so_far"
    assert collect_sorted_rows(run_stream().select(*columns)) == [
        ("A", 2, 0),
        ("C", 1, 0),
        ("D", 1, 0),
    ]
    landing.deliver("shop_orders", [0, 6])
    assert collect_sorted_rows(run_stream().select(*columns)) == [
        ("A", 3, 1),
        ("C", 1, 0),
        ("D", 2, 1),
    ]
    landing.lose_last_commit()
    landing.deliver("shop_orders", [2, 3, 4, 7, 8, 9, 10, 13])
    batch_history = history.customer_history(small_shop).filter("order_count > 0")
    assert_same_rows(run_stream().drop("repeat_so_far"), batch_history)


def test_late_earlier_order_reassigns_customer_cohort(landing, small_shop):
    def run_stream():
        stream = landing.stream("shop_orders")
        customers = small_shop["shop_customers"]
        return collect_sorted_rows(
            buyers.track_monthly_cohorts(stream, customers, landing.job).wait()
        )

    landing.deliver("shop_orders", [1, 3, 10, 12])
    assert run_stream() == [(date(2017, 7, 1), 2, 0), (date(2018, 1, 1), 1, 0)]
    landing.deliver("shop_orders", [0, 2])
    updated_cohorts = [(date(2017, 1, 1), 2, 1), (date(2018, 1, 1), 1, 0)]
    assert run_stream() == updated_cohorts
    landing.lose_last_commit()
    assert run_stream() == updated_cohorts
