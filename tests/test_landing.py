"""Landing tree: catalogue, drifting headers bound by name, quarantine and ingest modes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sparkbars.plans.landing_jobs import typed_scan
from sparkbars.sources import landing

STD = "exchange,symbol,open,close,high,low,amount,volume,bob,eob,type,sequence"


def line(day, hh, mm, o, c, seq="1", sym="000001", eob_hh=None, eob_mm=None, swap=False, extra=None):
    eh, em = (hh, mm + 15) if mm + 15 < 60 else (hh + 1, mm - 45)
    if eob_hh is not None:
        eh, em = eob_hh, eob_mm
    bob = f"{day} {hh:02d}:{mm:02d}:00+08:00"
    eob = f"{day} {eh:02d}:{em:02d}:00+08:00"
    first, second = (c, o) if swap else (o, c)
    fields = ["SHX", sym, first, second, "10.5", "9.5", "1000.0", "100.0", bob, eob, "1"]
    if seq is not None:
        fields.append(seq)
    if extra is not None:
        fields.append(extra)
    return ",".join(fields)


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def tree():
    """A small made-up landing tree exercising every header drift and both layouts."""
    root = tempfile.mkdtemp(prefix="sparkbars-landing-")
    os.makedirs(os.path.join(root, "15m/2024/202401/20240101"))
    write(root, "15m/2024/202401/20240102/000001.csv",
          "﻿" + STD + "\r\n" + line("2024-01-02", 9, 30, "10.0", "10.2") + "\r\n"
          + line("2024-01-02", 9, 45, "10.2", "10.4") + "\r\n\r\n")
    no_seq = STD.rsplit(",", 1)[0]
    write(root, "15m/2024/202401/20240103/000001.csv",
          no_seq + "\n" + line("2024-01-03", 9, 30, "10.4", "10.1", seq=None) + "\n")
    swapped = STD.replace("open,close", "close,open")
    write(root, "15m/2024/202401/20240104/000001.csv",
          swapped + "\n" + line("2024-01-04", 9, 30, "10.1", "10.6", swap=True) + "\n"
          + "SHX,000001,1,2,3,4,5,6,2024/01/04 09:45:00+08:00,2024-01-04 10:00:00+08:00,1,1\n")
    write(root, "15m/2024/202401/notes/x.csv", "note,author\nmade up,desk\n")
    write(root, "15m/2024/202402/20240201/000001.csv",
          STD + ",turnover_rate\n" + line("2024-02-01", 9, 30, "11.0", "11.1", extra="0.01") + "\n")
    write(root, "15m/202601/20260105/000001.csv", STD + "\n" + line("2026-01-05", 9, 30, "12.0", "12.1") + "\n")
    day_header = "exchange,symbol,open,close,high,low,amount,volume,bob,eob,type"
    write(root, "1d/2023/202312/20231229/all.csv",
          day_header + "\n" + line("2023-12-29", 9, 30, "9.0", "9.5", seq=None, eob_hh=15, eob_mm=0) + "\n"
          + line("2023-12-29", 9, 30, "20.0", "21.0", seq=None, sym="000002", eob_hh=15, eob_mm=0) + "\n")
    write(root, "1d/2024/202401/20240102/all.csv",
          STD + "\n" + line("2024-01-02", 9, 30, "9.5", "10.4", eob_hh=15, eob_mm=0) + "\n")
    return root


def test_catalogue_ignores_non_day_directories(spark, tree):
    files = landing.read_landing_tree(spark, tree)
    cat = landing.file_catalog(files).collect()
    paths = sorted(r["path"] for r in cat)
    assert "15m/2024/202401/notes/x.csv" not in paths
    assert "15m/202601/20260105/000001.csv" in paths
    assert {r["path"]: (r["day"], r["month"], r["year"]) for r in cat}["15m/202601/20260105/000001.csv"] == (
        "20260105", 202601, 2026)


def test_values_bind_by_header_name(spark, tree):
    files = landing.read_landing_tree(spark, tree)
    quarantine = os.path.join(tempfile.mkdtemp(prefix="sparkbars-scan-"), "quarantine")
    rows = typed_scan(landing.file_catalog(files, "15m"), quarantine, header=None).collect()
    bad = spark.read.parquet(quarantine).collect()
    assert [(r["path"], r["line_no"], r["reason"]) for r in bad] == [("15m/2024/202401/20240104/000001.csv", 2, "bad_time")]
    swapped = [r for r in rows if r["path"].endswith("20240104/000001.csv")]
    assert len(swapped) == 1 and (swapped[0]["open"], swapped[0]["close"]) == (10.1, 10.6)
    no_seq = [r for r in rows if "20240103" in r["path"]][0]
    assert no_seq["sequence"] is None
    assert sum("20240102" in r["path"] for r in rows) == 2


def test_bad_lines_are_quarantined_with_reason(spark, tree):
    files = landing.read_landing_tree(spark, tree)
    bad = landing.quarantined(landing.parse_lines(landing.file_catalog(files))).collect()
    assert [(r["path"].split("/")[-2], r["line_no"], r["reason"]) for r in bad] == [("20240104", 2, "bad_time")]


def test_header_census(spark, tree):
    files = landing.read_landing_tree(spark, tree)
    census = {(r["freq"], r["header"]): (r["n_columns"], r["n_files"])
              for r in landing.header_census(landing.file_catalog(files)).collect()}
    assert census[("15m", STD)] == (12, 2)
    assert census[("15m", STD.replace("open,close", "close,open"))] == (12, 1)


def test_missing_frequency_folder_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="sparkbars-tree-")
    assert landing.read_landing_tree(spark, root).collect() == []
    write(root, "1d/2024/202403/20240304/all.csv", STD + "\n")
    assert [r["freq"] for r in landing.read_landing_tree(spark, root).collect()] == ["1d"]


def test_files_left_out_are_not_opened(spark, tree):
    def without(*years):
        return lambda files: landing.file_catalog(files).where(~F.col("year").isin(*years))

    files = landing.read_landing_tree(spark, tree, choose=without(2024))
    assert sorted(path.split("/")[-2] for path in files.inputFiles()) == ["20231229", "20260105"]
    assert sorted(r["path"] for r in files.collect()) == ["15m/202601/20260105/000001.csv", "1d/2023/202312/20231229/all.csv"]
    assert landing.read_landing_tree(spark, tree, choose=without(2023, 2024, 2026)).collect() == []
