"""Day files: exact text, checked headers, ingestion and the invoice merge. All lines are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from tessera.sources.tables import RETAIL_COLUMNS, RETAIL_FILE_SCHEMA
from tessera.streaming import ingest

HEADER = ",".join(f.name for f in RETAIL_FILE_SCHEMA.fields)


def put(folder, name, *lines, header=HEADER):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([header, *lines]) + "\n")
    return str(folder / name)


def line(invoice, quantity=1, text="CLOCK", day="2031-01-01"):
    return f"{invoice},22726,{text},{quantity},{day}T10:00:00,2.5,7,France"


def test_ingest_of_wrong_files_alone(spark, tmp_path):
    """A batch without a line to keep leaves the table as it is."""
    landing, paths = tmp_path / "in", [str(tmp_path / n) for n in ("table", "rejects", "progress")]
    put(landing, "2031-01-01.csv", line(1))
    ingest.ingest_day_files(spark, str(landing), *paths, RETAIL_FILE_SCHEMA)
    put(landing, "2031-01-02 again.csv", line(2), line(3), header="x,y")
    ingest.ingest_day_files(spark, str(landing), *paths, RETAIL_FILE_SCHEMA)
    assert [r.invoice_no for r in ingest.read_ingested(spark, paths[0], RETAIL_COLUMNS).collect()] == ["1"]
    assert [r.reason for r in ingest.read_rejects(spark, paths[1]).collect()] == ["header differs from the schema"]


def test_ingest_keeps_every_line_once(spark, tmp_path):
    landing, paths = tmp_path / "in", [str(tmp_path / n) for n in ("table", "rejects", "progress")]
    run = lambda: ingest.ingest_day_files(spark, str(landing), *paths, RETAIL_FILE_SCHEMA)
    put(landing, "2031-01-01.csv", line(1), line(1), line(2, text='""'))
    run()
    assert ingest.read_rejects(spark, paths[1]).count() == 0
    put(landing, "2031-01-01-more.csv", line(3), line(4, quantity="many"))
    put(landing, "2031-01-02.csv", line(5), header=HEADER.upper())
    run()
    run()
    rows = ingest.read_ingested(spark, paths[0], RETAIL_COLUMNS).collect()
    assert sorted(r.invoice_no for r in rows) == ["1", "1", "2", "3"] and {r.description for r in rows} == {"CLOCK", ""}
    rejects = {(r._file.rsplit("/")[-1], r.line) for r in ingest.read_rejects(spark, paths[1]).collect()}
    assert rejects == {("2031-01-02.csv", None), ("2031-01-01-more.csv", line(4, quantity="many"))}
