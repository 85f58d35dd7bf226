"""The folder of stored tables and the loading jobs built on it."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadcounts.operators.updates import update_by_key
from roadcounts.schemas import COUNT_METADATA_SCHEMA
from roadcounts.session import new_work_dir
from roadcounts.sources.store import TableStore
from roadcounts.sources.tables import csv_scan

FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "store-test"))


def three_rows(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k BIGINT, v STRING")


def test_replace_is_idempotent_and_append_is_not(spark, store):
    store.write("t", three_rows(spark))
    store.write("t", three_rows(spark))
    assert store.read("t").count() == 3
    store.append("u", three_rows(spark))
    store.append("u", three_rows(spark))
    assert store.read("u").count() == 6


def test_failed_write_leaves_the_old_table(spark, store):
    store.write("t", three_rows(spark))
    broken = three_rows(spark).withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("disk gone"))).otherwise(F.col("v")))
    with pytest.raises(FAILURES):
        store.write("t", broken)
    assert sorted(r["k"] for r in store.read("t").collect()) == [1, 2, 3]


def test_replacing_a_table_from_itself(spark, store):
    store.write("t", three_rows(spark))
    store.write("t", store.read("t").withColumn("v", F.upper("v")))
    assert sorted(r["v"] for r in store.read("t").collect()) == ["A", "B", "C"]


def metadata_batch(spark, ids):
    return spark.createDataFrame(
        [(i, i, "2020-01-01", 1, "X", 1.0, 2.0, 1, 2, None) for i in ids], COUNT_METADATA_SCHEMA
    )


def test_update_by_key_inserts_nothing(spark):
    table = spark.createDataFrame([("a", 1), ("b", None), (None, None)], "cam_id STRING, count_num BIGINT").withColumn(
        "count_date", F.lit("2021-01-01").cast("date")
    )
    updates = spark.createDataFrame(
        [("b", "2021-01-01", 9), ("z", "2021-01-01", 5)], "cam_id STRING, count_date STRING, count_num BIGINT"
    ).withColumn("count_date", F.col("count_date").cast("date"))
    got = {(r["cam_id"], r["count_num"]) for r in update_by_key(table, updates).collect()}
    assert got == {("a", 1), ("b", 9), (None, None)}
    twice = updates.unionByName(updates)
    with pytest.raises(FAILURES, match="more than once"):
        update_by_key(table, twice).collect()


def test_csv_is_bound_by_header_name(spark, tmp_path):
    # Made-up survey rows with reordered columns and missing-value markers.
    path = tmp_path / "meta.csv"
    path.write_text(
        "px,location,_id,count_id,count_date,location_id,lng,lat,centreline_type,centreline_id\n"
        'NA," A ST, AT B ",7,70,2020-01-01,5,NaN,43.5,12.0,NULL\n'
        ",Été,8,80,2020-01-02,6,-79.25,,1,2\n"
    )
    got = [tuple(r) for r in csv_scan(spark, str(path), COUNT_METADATA_SCHEMA).orderBy("_id").collect()]
    assert got == [
        (7, 70, "2020-01-01", 5, " A ST, AT B ", None, 43.5, 12, None, None),
        (8, 80, "2020-01-02", 6, "Été", -79.25, None, 1, 2, None),
    ]
    bad = tmp_path / "bad.csv"
    bad.write_text("_id,count_id\n1,2\n")
    with pytest.raises(ValueError, match="lacks declared columns"):
        csv_scan(spark, str(bad), COUNT_METADATA_SCHEMA)


def test_retry_after_a_failed_write(spark, store):
    store.write("t", three_rows(spark))
    broken = three_rows(spark).withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("disk gone"))).otherwise(F.col("v")))
    with pytest.raises(FAILURES):
        store.write("t", broken)
    store.write("t", three_rows(spark).where(F.col("k") < 3))
    assert sorted(r["k"] for r in store.read("t").collect()) == [1, 2]


def test_batch_appends_happen_once(spark, store):
    store.append("p", three_rows(spark), batch="b1")
    store.append("p", three_rows(spark), batch="b1")
    store.append("p", three_rows(spark), batch="b2")
    assert store.read("p").count() == 6


def test_an_interrupted_write_is_not_read(spark, store):
    import glob
    import os

    store.write("t", three_rows(spark))
    store.append("t", three_rows(spark), batch="b1")
    # Made up: the second load stopped while its files were being put in place.
    os.remove(glob.glob(f"{store.root}/t/*/load_batch=b1/*/_SUCCESS")[0])
    assert store.read("t").count() == 3 and store.batches("t") == ["all"]
    store.append("t", three_rows(spark), batch="b1")
    assert store.read("t").count() == 6


def test_a_table_can_become_empty(spark, store):
    store.write("t", three_rows(spark))
    store.write("t", three_rows(spark).limit(0))
    assert store.read("t").columns == ["k", "v"] and store.read("t").count() == 0


def test_appends_keep_a_table_partitioned(spark, store):
    store.write("t", three_rows(spark), partition_by=["k"])
    for batch in ("b1", "b#2", "b1"):
        store.append("t", three_rows(spark), batch=batch, partition_by=["k"])
    assert store.read("t").groupBy("k").count().where("count = 3").count() == 3
    assert store.batches("t") == ["all", "b#2", "b1"]


def test_csv_files_of_one_folder_are_bound_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n3,NA\n")
    (tmp_path / "b.csv").write_text("b,a\n20,10\n")
    typed = csv_scan(spark, str(tmp_path), spark.createDataFrame([], "a INT, b INT").schema)
    assert {tuple(r) for r in typed.collect()} == {(1, 2), (3, None), (10, 20)}
    assert {(r["a"], r["b"]) for r in csv_scan(spark, str(tmp_path)).collect()} == {(1, 2), (3, None), (10, 20)}
