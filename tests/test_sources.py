"""Sources and sinks: CSV round trips, typed and inferred loads, series
payloads, node responses and HTML member tables, on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ledger
from marketlens.sources import csv_files, html, series_json, sinks


def test_csv_export_round_trip_with_quotes_newlines_and_nulls(spark, scratch):
    rows = [(1, 'say "hi", ok', "line\nbreak"), (2, None, ""), (3, ",", '"')]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    sinks.csv_export(df, f"{scratch}/out")
    back = (spark.read.schema("id long, a string, b string").option("header", True)
            .option("multiLine", True).option("escape", '"').csv(f"{scratch}/out"))
    # Empty text may come back as NULL; everything else is unchanged.
    assert sorted(map(tuple, back.collect())) == sorted([(1, 'say "hi", ok', "line\nbreak"), (2, None, None),
                                                         (3, ",", '"')])


def test_typed_load_reads_by_position_and_fails_on_bad_rows(spark, scratch):
    good = f"{scratch}/good.csv"
    with open(good, "w") as fh:
        fh.write('name,when,x\n"A, ""B""\nC",2026-11-30,1.5\nD,2026-12-01,\n')
    df = csv_files.csv_typed_load(spark, good, "symbol string, date date, close double")
    assert sorted(map(tuple, df.collect())) == [('A, "B"\nC', dt.date(2026, 11, 30), 1.5),
                                                ("D", dt.date(2026, 12, 1), None)]
    for body in ("name,when,x\nA,2026-11-30,abc\n", "name,when,x\nA,2026-11-30\n"):
        bad = f"{scratch}/bad{len(body)}.csv"
        with open(bad, "w") as fh:
            fh.write(body)
        with pytest.raises(Exception):
            csv_files.csv_typed_load(spark, bad, "symbol string, date date, close double").collect()


def test_inferred_load_types(spark, scratch):
    path = f"{scratch}/closes.csv"
    with open(path, "w") as fh:
        fh.write("date,symbol,close\n2026-11-27,ABC,10.5\n2026-11-30,ABC,11.25\n")
    df = csv_files.csv_inferred_load(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["date", "string", "double"]


def test_table_replace_replaces(spark, scratch):
    path = f"{scratch}/t"
    sinks.table_replace(spark.range(5), path)
    assert sinks.table_replace(spark.range(2), path).count() == 2


def test_series_payloads(spark):
    payloads = spark.createDataFrame([
        ("ABC", json.dumps({"Technical Analysis: SMA": {"2026-11-30": {"SMA": "10.5"},
                                                        "2026-11-27": {"SMA": "n/a"}}})),
        ("XYZ", json.dumps({"Note": "rate limited"})),
        ("BAD", "not json"),
    ], "symbol string, payload string")
    got = sorted(map(tuple, series_json.indicator_json_rows(payloads, "SMA").collect()))
    assert got == [(dt.date(2026, 11, 27), "ABC", None), (dt.date(2026, 11, 30), "ABC", 10.5)]
    daily = spark.createDataFrame([("ABC", json.dumps({"Time Series (Daily)": {
        "2026-11-30": {"1. open": "1", "4. close": "2", "5. volume": "300"}}}))], "symbol string, payload string")
    row = series_json.daily_bars_json_rows(daily).collect()[0]
    assert (row["open"], row["high"], row["close"], row["volume"]) == (1.0, None, 2.0, 300.0)


def test_latest_block(spark):
    def block(number, txs):
        return json.dumps({"result": {"number": hex(number), "transactions": [f"0x{i:x}" for i in range(txs)]}})
    blocks = spark.createDataFrame([
        (1, block(255, 3)), (2, json.dumps({"error": {"code": -1}})), (3, block(4096, 0)), (4, block(4096, 0)),
        (5, "{broken"),
    ], "fetch_id long, payload string")
    assert tuple(ledger.latest_block_tx_count(blocks).collect()[0]) == (4096, 0)


def test_first_table_only_and_cells_cleaned():
    page = """<html><table><tr><th>Symbol</th><th>Security</th></tr>
      <tr><td><a href="x">AB
      C</a></td><td>A &amp; B</td></tr><tr><td> xyz </td><td>X</td></tr></table>
      <table><tr><th>Symbol</th></tr><tr><td>GONE</td></tr></table></html>"""
    values = html.first_table_column(page, "Symbol")
    assert "GONE" not in values and "XYZ" in values and len(values) == 2


def test_csv_load_fails_on_a_bad_number_even_if_only_counted(spark, scratch):
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as f:
        f.write("s,x\na,1.5\nb,abc\n")
    with pytest.raises(Exception, match="not a double"):
        csv_files.csv_typed_load(spark, f"{scratch}/bad.csv", "s string, x double").count()


def test_csv_round_trip_keeps_padding_quotes_and_newlines(spark, scratch):
    # Made-up texts that need quoting.
    rows = [("  pad  ", 1.0), ('a,"b"\nc', None), ('"', 2.5)]
    sinks.csv_export(spark.createDataFrame(rows, "s string, x double"), f"{scratch}/out")
    back = csv_files.csv_typed_load(spark, f"{scratch}/out", "s string, x double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_tags_inside_a_symbol_leave_no_space(spark):
    page = "<table><tr><th>Symbol</th></tr><tr><td>BRK<br>B</td></tr></table>"
    pages = spark.createDataFrame([(1, None, page)], "page_id long, fetched_at timestamp, html string")
    assert [r["symbol"] for r in html.universe_from_html(pages).collect()] == ["BRKB"]
