"""Training logs as parameter, epoch and summary tables."""

from __future__ import annotations

import pytest

from roadcounts.operators import logs
from roadcounts.plans import logs as log_plans
from roadcounts.plans import logs_sql
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import text_scan
from roadcounts.session import new_work_dir
from tests.conftest import assert_same_rows

# A made-up log: parameters (one with a comma, one non-ASCII name), a
# restart that repeats an epoch, a nan loss, an exponent loss and CRLF ends.
LOG = (
    "lr = 0.001,\r\nbs=32,wd=1\r\nΔt = 5\r\n"
    "Epoch [1/9] Training Loss: 0.90 Validation Loss: 0.80\r\n"
    "Epoch [2/9] Training Loss: nan Validation Loss: 0.25\r\n"
    "Epoch [3/9] Training Loss: 0.50 Validation Loss: 1.5e-05\r\n"
    "Resuming from checkpoint epoch=1\r\n"
    "Epoch [2/9] Training Loss: 0.70 Validation Loss: 0.80\r\n"
)


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([("r1", LOG), ("r1", LOG), ("empty", "crashed before training")], "run STRING, text STRING")


def test_parameters(frame):
    got = [tuple(r) for r in logs.log_parameters(frame).orderBy("run", "pos").collect()]
    assert got == [
        ("r1", 1, "lr", "0.001,"),
        ("r1", 2, "bs", "32,wd=1"),
        ("r1", 3, "Δt", "5"),
        ("r1", 4, "epoch", "1"),
    ]


def test_epochs(frame):
    got = [tuple(r) for r in logs.log_epochs(frame).orderBy("run", "pos").collect()]
    assert got == [("r1", 1, 1, 0.9, 0.8), ("r1", 2, 3, 0.5, 1.5), ("r1", 3, 2, 0.7, 0.8)]


def test_summary_and_best_epoch(frame):
    summary = {r["run"]: r["summary"] for r in logs.parameter_summary(frame).collect()}
    assert summary == {"r1": "lr: 0.001,\nbs: 32,wd=1\nΔt: 5\nepoch: 1", "empty": ""}
    best = [tuple(r) for r in logs.best_epochs(logs.log_epochs(frame)).collect()]
    assert best == [("r1", 1, 1, 0.9, 0.8)]


def test_learning_rate_comparison(frame):
    got = [tuple(r) for r in logs.learning_rate_comparison(logs.log_parameters(frame), logs.log_epochs(frame)).collect()]
    assert got == [("0.001,", 1, 0.8)]


def test_log_folder_is_read_whole(spark, tmp_path):
    (tmp_path / "runs" / "a").mkdir(parents=True)
    (tmp_path / "runs" / "a" / "training.txt").write_bytes(LOG.encode("utf-8"))
    (tmp_path / "b.txt").write_bytes(b"lr = 2\nEpoch [1/1] Training Loss: 1.0 Validation Loss: 2.0")
    files = {r["run"]: r["text"] for r in text_scan(spark, str(tmp_path)).collect()}
    assert files == {"runs/a/training.txt": LOG, "b.txt": "lr = 2\nEpoch [1/1] Training Loss: 1.0 Validation Loss: 2.0"}
    store = TableStore(spark, new_work_dir(spark, "log-test"))
    epochs = log_plans.load_log_folder(spark, str(tmp_path), store)
    assert epochs.count() == 4
    assert store.read("parameter_summary").count() == 2


@pytest.mark.parametrize(
    "query, sql",
    [
        ("log_parameters", "LOG_PARAMETERS"),
        ("log_epochs", "LOG_EPOCHS"),
        ("parameter_summary", "PARAMETER_SUMMARY"),
        ("best_epoch_per_run", "BEST_EPOCH_PER_RUN"),
        ("learning_rate_comparison", "LEARNING_RATE_COMPARISON"),
    ],
)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(getattr(log_plans, query)(spark, sf001), sf001, getattr(logs_sql, sql))


def test_run_names_keep_special_characters(spark, tmp_path):
    folder = tmp_path / "logs 100%+"
    (folder / "runs" / "x y+z").mkdir(parents=True)
    (folder / "runs" / "x y+z" / "tr é.txt").write_bytes(b"lr = 1")
    runs = [r["run"] for r in text_scan(spark, str(folder)).collect()]
    assert runs == ["runs/x y+z/tr é.txt"]
