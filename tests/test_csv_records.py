"""CSV records with line breaks in quoted fields, read in blocks of a few bytes."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from routewatch.plans.imports import import_transaction_csv
from routewatch.session import RunFolder
from routewatch.sources.csv_records import read_records, records

HEADER = ["isFraud", "nameOrig", "amount", "step", "type", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
          "newbalanceDest", "isFlaggedFraud", "note"]


@pytest.fixture
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "64")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _write(path, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **options).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_split(spark, tmp_path, small_blocks, end):
    rng = random.Random(1)  # made-up names with all that CSV has to quote
    names = ["".join(rng.choice('ab ,"\n\r') for _ in range(rng.randint(0, 30))) for _ in range(200)] + ["x" * 300 + "\n" * 200]
    path = tmp_path / "names.csv"
    _write(path, [["name", "n"], *[[name, i] for i, name in enumerate(names)]], lineterminator=end)
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("name", T.StringType())])
    found = read_records(spark, str(path), schema)
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 50
    assert {r["n"]: r["name"] for r in found.collect()} == {i: name or None for i, name in enumerate(names)}


def test_import_keeps_every_record(spark, tmp_path):
    valid = ["0", ' C1, "x"\nand more ', "12345.67", "5", " cash_out ", "1.10", "", "M1", "0.0", "0.30000000000000004", "0", "ignored"]
    rows = [valid, valid, ["0", "", "1", "", "PAYMENT", *[""] * 7], ["0", "C", "-1", "5", "DEBIT", *[""] * 7], ["0", "C", "1", "5", "REVERSAL", *[""] * 7]]
    _write(tmp_path / "export.csv", [HEADER, *rows])
    run = RunFolder(spark, "import_test")
    found = import_transaction_csv(spark, str(tmp_path / "export.csv"), run).collect()
    assert [tuple(r)[1:] for r in found] == [
        (5, "CASH_OUT", 12345.67, ' C1, "x"\nand more ', 1.1, None, "M1", 0.0, 0.30000000000000004, 0, 0)] * 2
    assert len({r.txn_id for r in found}) == 2
    assert {r.reason for r in spark.read.parquet(run.table("quarantined_records")).collect()} == {
        "missing step", "negative amount", "unknown type"}


def test_missing_column_fails(spark, tmp_path):
    _write(tmp_path / "short.csv", [HEADER[1:]])
    with pytest.raises(ValueError, match="isFraud"):
        import_transaction_csv(spark, str(tmp_path / "short.csv"))


def test_no_records(spark, tmp_path):
    _write(tmp_path / "none.csv", [HEADER])
    assert import_transaction_csv(spark, str(tmp_path / "none.csv")).isEmpty()
    assert records(spark, str(tmp_path / "none.csv")).count() == 1
