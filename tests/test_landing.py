"""Dropped CSV lines: parsing rules, rejects and per-file counts, checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb

from tidemark.jobs import landing as landing_jobs
from tidemark.sources.landing import parse_landing, reject_report
from tidemark.spec import ALL_TABLES, BY_CSV_KIND, CUSTOMERS, PRODUCTS

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_quoting_empty_fields_and_text_kept_as_written(spark):
    # Made-up catalogue lines for the test.
    rows = [
        ("products_0001.csv", 1, "ProductID,ProductName,Category,Price,ModifiedDate"),
        ("products_0001.csv", 2, '1,"Bag, reusable",,0.15,2024-06-01 00:00:00.000'),
        ("products_0001.csv", 3, '2,"Say ""hi""",Toys,3.50,2024-06-01 00:00:00.000\r'),
        ("products_0001.csv", 4, "3, Ünïcødé name ,Kitchen,0,2024-06-01 00:00:00.000"),
        ("products_0001.csv", 5, ""),
        ("products_0001.csv", 6, '4,"",Toys,1.00,2024-06-01 00:00:00.000'),
    ]
    parsed = parse_landing(lines_df(spark, rows), (PRODUCTS,))["Products"]
    loaded = {r["ProductID"]: r for r in parsed.loaded.collect()}
    assert loaded[1]["ProductName"] == "Bag, reusable" and loaded[1]["Category"] is None
    assert loaded[2]["ProductName"] == 'Say "hi"' and loaded[2]["ModifiedDate"] == dt.datetime(2024, 6, 1)
    assert loaded[3]["ProductName"] == " Ünïcødé name " and loaded[3]["Price"] == Decimal("0.00")
    assert [(r["line_no"], r["reason"]) for r in parsed.rejected.collect()] == [(6, "missing_value")]


def test_reject_reasons_in_order(spark):
    # Made-up order lines, each broken in one way.
    head = ("orders_0001.csv", 1, "OrderID,CustomerID,OrderDate,Status,TotalAmount,ModifiedDate")
    rows = [
        head,
        ("orders_0001.csv", 2, "10,1,2024-06-01 10:00:00.000,Shipped,-5.00,2024-06-01 10:00:00.000"),  # loads
        ("orders_0001.csv", 3, "11,1,2024-06-01 10:00:00.000,Shipped,5.00"),  # field_count
        ("orders_0001.csv", 4, '12,1,2024-06-01 10:00:00.000,Shipped,"5,20",2024-06-01 10:00:00.000'),  # bad_value
        ("orders_0001.csv", 5, "13x,1,2024-06-01 10:00:00.000,Shipped,5.00,2024-06-01 10:00:00.000"),  # bad_value
        ("orders_0001.csv", 6, "14,1,01/06/2024 10:00,Shipped,5.00,2024-06-01 10:00:00.000"),  # bad_value
        ("orders_0001.csv", 7, "15,1,2024-06-01 10:00:00.000,,5.00,2024-06-01 10:00:00.000"),  # missing_value
        ("orders_0001.csv", 8, "16,1,2024-02-30 10:00:00.000,Shipped,5.00,2024-06-01 10:00:00.000"),  # bad_value
        ("orders_0001.csv", 9, "17,,2024-06-01 10:00:00.000,Shipped,5.00,2024-06-01 10:00:00.000,extra"),  # field_count
        ("orders_0002.csv", 1, head[2]),  # header only
    ]
    got = {r["line_no"]: r["reason"] for r in reject_report(lines_df(spark, rows)).collect()}
    assert got == {3: "field_count", 4: "bad_value", 5: "bad_value", 6: "bad_value", 7: "missing_value",
                   8: "bad_value", 9: "field_count"}


# -- the whole landing table against a plain-Python reading of the same rules ----------------------

STAMP = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}")
INTEGER = re.compile(r"-?\d+")
DECIMAL = re.compile(r"-?(\d+(\.\d*)?|\.\d+)")


def python_reason(spec, fields, header_count):
    if len(fields) != header_count:
        return "field_count"
    values = [f if f != "" else None for f in fields]
    for f, value in zip(spec.schema.fields, values):
        if value is None:
            continue
        t = f.dataType.simpleString()
        if t in ("bigint", "int"):
            ok = bool(INTEGER.fullmatch(value)) and abs(int(value)) < 2**31 * (2**32 if t == "bigint" else 1)
        elif t.startswith("decimal"):
            try:
                ok = bool(DECIMAL.fullmatch(value)) and abs(Decimal(value)) < Decimal(10) ** 10
            except InvalidOperation:
                ok = False
        elif t == "timestamp_ntz":
            try:
                ok = bool(STAMP.fullmatch(value)) and dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S.%f") is not None
            except ValueError:
                ok = False
        else:
            ok = True
        if not ok:
            return "bad_value"
    for f, value in zip(spec.schema.fields, values):
        if value is None and f.name in spec.not_null:
            return "missing_value"
    return None


def python_parse(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM '{folder}/landing_lines.parquet' ORDER BY 1, 2").fetchall()
    headers, outcome = {}, {}
    for name, no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if no == 1:
            headers[name] = len(fields)
            continue
        kind = re.fullmatch(r"(.+)_\d+\.csv", name).group(1)
        outcome[(name, no)] = python_reason(BY_CSV_KIND[kind], fields, headers[name])
    return outcome


def test_reject_report_matches_python_csv(spark, sf001):
    expected = {k: v for k, v in python_parse(sf001).items() if v is not None}
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in landing_jobs.csv_reject_report(spark, sf001).collect()}
    assert got == expected


def test_bulk_load_counts_match_python_csv(spark, sf001):
    outcome = python_parse(sf001)
    loaded, rejected = Counter(), Counter()
    for (name, _), reason in outcome.items():
        (rejected if reason else loaded)[name] += 1
    got = {r["file_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in landing_jobs.csv_bulk_load(spark, sf001).collect()}
    assert got == {n: (loaded[n], rejected[n]) for n in set(loaded) | set(rejected)}


def test_insert_rows_adds_the_loadable_customer_lines(spark, sf001):
    from tidemark.jobs import edits

    outcome = python_parse(sf001)
    new = sum(1 for (name, _), reason in outcome.items() if name.startswith("customers_") and reason is None)
    before = duckdb.connect().execute(f"SELECT count(*) FROM '{sf001}/customers_src.parquet'").fetchone()[0]
    table = edits.insert_rows(spark, sf001)
    assert table.count() == before + new
    assert table.select("CustomerID").distinct().count() == before + new
    assert table.columns == CUSTOMERS.columns


def test_bulk_load_reads_files_with_spark(spark, tmp_path):
    from tidemark.sources.landing import csv_bulk_load

    # Made-up customer file for the test.
    path = tmp_path / "customers_0001.csv"
    path.write_text(
        "CustomerID,CustomerName,Email,City,State,ModifiedDate\n"
        '1,"Doe, Jane",j@example.com,,NY,2024-06-01 10:00:00.000\n'
        "2,,x@example.com,City,ST,2024-06-01 10:00:00.000\n"
        "3x,Bad,,,,2024-06-01 10:00:00.000\n",
        encoding="utf-8",
    )
    parsed = csv_bulk_load(spark, str(path), CUSTOMERS)
    assert [(r["CustomerID"], r["CustomerName"]) for r in parsed.loaded.collect()] == [(1, "Doe, Jane")]
    assert sorted(r["reason"] for r in parsed.rejected.collect()) == ["bad_value", "missing_value"]
    assert os.path.basename(parsed.rows.first()["file_name"]) == "customers_0001.csv"
    assert {s.csv_kind for s in ALL_TABLES} == set(BY_CSV_KIND)


def test_header_only_file_reports_zero_rows(spark):
    from tidemark.sources.landing import load_summary

    # Made-up drop: one header-only file and one file with a single good line.
    rows = [
        ("customers_0009.csv", 1, "CustomerID,CustomerName,Email,City,State,ModifiedDate"),
        ("customers_0010.csv", 1, "CustomerID,CustomerName,Email,City,State,ModifiedDate"),
        ("customers_0010.csv", 2, "5,Name,,,,2024-06-01 00:00:00.000"),
    ]
    got = {r["file_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in load_summary(lines_df(spark, rows)).collect()}
    assert got == {"customers_0009.csv": (0, 0), "customers_0010.csv": (1, 0)}


def test_split_fields_round_trips_python_csv(spark):
    """Random field lists written by Python's csv module split back into the same fields."""
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from tidemark.sources.landing import split_fields

    text = st.text(alphabet=st.sampled_from(list('ab ,"\'xé明;')), max_size=8)
    rows_strategy = st.lists(st.lists(text, min_size=1, max_size=6), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(rows_strategy)
    def check(rows):
        lines = []
        for fields in rows:
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(fields)
            lines.append((buffer.getvalue(),))
        df = spark.createDataFrame(lines, "line string").select(split_fields(F.col("line")).alias("f"))
        got = [list(r["f"]) for r in df.collect()]
        assert got == [[f if f != "" else None for f in fields] for fields in rows]

    check()


def test_split_fields_keeps_empty_and_very_long_fields(spark):
    """Made-up lines: an empty first, middle and last field, and a quoted field of 100,000 characters."""
    from pyspark.sql import functions as F

    from tidemark.sources.landing import split_fields

    long = 'x""y,' * 20_000
    lines = [(1, ",b,"), (2, "a,,c"), (3, f'"{long}",z')]
    df = spark.createDataFrame(lines, "n int, line string").select("n", split_fields(F.col("line")).alias("f"))
    got = {r["n"]: list(r["f"]) for r in df.collect()}
    assert got == {1: [None, "b", None], 2: ["a", None, "c"], 3: [long.replace('""', '"'), "z"]}


def test_quarantine_keeps_the_text_of_unknown_files(spark):
    """A made-up file of a kind that no table has."""
    from tidemark.sources.landing import rejected_lines

    rows = [("notes_0001.csv", 1, "a,b"), ("notes_0001.csv", 2, "1,2")]
    got = [tuple(r) for r in rejected_lines(lines_df(spark, rows)).collect()]
    assert got == [("notes_0001.csv", 2, "1,2", "unknown_kind")]
