"""Report files written and read back."""

import glob
import os
import tempfile
from urllib.parse import unquote

from pyspark.sql import functions as F

from pricetrail.functions.names import safe_file_name
from pricetrail.plans import reports
from tests.conftest import data_dir

REPORT = "Item string, Price double, cost int, ValidFrom date, ValidTo date, Type string"


def written_name(path, root):
    """The name that the folders of a report file spell."""
    return "".join(unquote(folder.split("=", 1)[1]) for folder in os.path.relpath(os.path.dirname(path), root).split("/"))


def test_a_corrected_export_replaces_all_it_loaded(spark):
    head = "Date,Day_Date,Item,Price,Table,Payment"
    good, bad = "2024-01-02 10:00:00,2024-01-02,Oak Btl,5,1,Cash", "too short"
    out = tempfile.mkdtemp(prefix="corrected-")

    def load(**files):  # made-up export lines
        rows = [(f"{name} x.csv", i + 1, line) for name, lines in files.items() for i, line in enumerate([head, *lines])]
        path = tempfile.mkdtemp(prefix="lines-") + "/lines"
        spark.createDataFrame(rows, "export_file string, line_no int, line string").write.parquet(path)
        reports.ingest_exports(spark, "", out, lines_path=path)
        return [sorted(r[0] for r in spark.read.parquet(f"{out}/{t}").select("export_file").collect()) for t in ("typed_ledger", "quarantine")]

    assert load(a=[good, bad], b=[good, bad]) == [["a x.csv", "b x.csv"], ["a x.csv", "b x.csv"]]
    assert load(a=[good, good]) == [["a x.csv", "a x.csv", "b x.csv"], ["b x.csv"]]
    assert load(a=[bad]) == [["b x.csv"], ["a x.csv", "b x.csv"]]


def test_ingest_rerun_replaces_only_its_files(spark):
    folder = f"{data_dir()}/odd"
    out = tempfile.mkdtemp(prefix="ingest-")
    loaded = reports.ingest_exports(spark, folder, out)
    table = spark.read.parquet(f"{out}/typed_ledger")
    assert table.count() == loaded.count()
    reports.ingest_exports(spark, folder, out)
    assert spark.read.parquet(f"{out}/typed_ledger").count() == loaded.count()
    assert spark.read.parquet(f"{out}/quarantine").where(F.col("reason").isNull()).count() == 0


def test_missing_input_path_fails(spark):
    import pytest

    with pytest.raises(Exception):
        reports.ingest_exports(spark, "/nonexistent/folder", tempfile.mkdtemp())
