"""Landed rows are admitted only where the declared rules allow; all lines here are made up."""

from __future__ import annotations

from collections import Counter


from tidemark.jobs import landing
from tidemark.jobs.context import JobContext
from tidemark.plans.admission import admit, loaded_lines
from tidemark.sources.landing import judged_lines, reject_report
from tidemark.spec import ALL_TABLES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

STAMP = "2024-06-01 00:00:00.000"


def landed(spark, **files):
    rows = []
    for kind, bodies in files.items():
        width = len(next(s for s in ALL_TABLES if s.csv_kind == kind).columns)
        rows += [(f"{kind}_0001.csv", i, line) for i, line in enumerate([",".join("h" * width), *bodies], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_a_refused_customer_refuses_their_orders_and_lines(spark):
    lines = landed(
        spark,
        customers=[f"1,Known,,,,{STAMP}", f"10,New,,,,{STAMP}", f"11,Twice,,,,{STAMP}", f"11,Twice,,,,{STAMP}"],
        orders=[
            f"100,10,{STAMP},Open,5,{STAMP}",  # 2: admitted
            f"101,11,{STAMP},Open,5,{STAMP}",  # 3: its customer is refused
            f"102,1,{STAMP},Open,-5,{STAMP}",  # 4: breaks a check
            f"103,1,{STAMP},Open,5,{STAMP}",  # 5: the refused line's key is in the table
        ],
        order_items=[f"{i},{order},7,{n},1,{STAMP}" for i, order, n in ((1, 100, 1), (2, 101, 1), (3, 102, 1), (4, 103, 0), (5, 103, 2))],
    )
    known = {CUSTOMERS.name: (CUSTOMERS, 1), PRODUCTS.name: (PRODUCTS, 7)}
    sources = {s.name: spark.createDataFrame([], s.schema) for s in ALL_TABLES}
    for name, (spec, key) in known.items():
        sources[name] = spark.createDataFrame([(key, *[None] * (len(spec.columns) - 1))], spec.schema)
    result = admit(loaded_lines(judged_lines(lines)), sources, ALL_TABLES)
    refused = {(r["file_name"].rsplit("_", 1)[0], r["line_no"]): r["reason"] for r in result.refused.collect()}
    assert refused == {
        ("customers", 2): "duplicate_key", ("customers", 4): "duplicate_key", ("customers", 5): "duplicate_key",
        ("orders", 3): "missing_parent", ("orders", 4): "check",
        ("order_items", 3): "missing_parent", ("order_items", 4): "missing_parent", ("order_items", 5): "check",
    }
    assert {r["OrderItemID"] for r in result.admitted[ORDER_ITEMS.name].collect()} == {1, 5}
    empty = admit(loaded_lines(judged_lines(lines.limit(0))), sources, ALL_TABLES)
    assert empty.refused.count() == 0


def test_stray_carriage_returns_are_rejected(spark):
    lines = landed(spark, order_items=[f"1,1,1,1\r,1,{STAMP}", f"2,1,1,1,1,{STAMP}\r", f"3,1,1,1,1,{STAMP}\r\r"])
    assert {r["line_no"]: r["reason"] for r in reject_report(lines).collect()} == {2: "bad_value", 4: "bad_value"}


def test_whole_drop_matches_plain_rules(spark, sf0001):
    tables = JobContext.reading(spark, sf0001).tables
    rows = {name: df.collect() for name, df in loaded_lines(judged_lines(tables.landing_lines())).items()}
    held = {s.name: {r[0] for r in tables.extract(s).select(s.key).collect()} for s in ALL_TABLES}
    want, admitted = {}, {}
    for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        times = Counter(r[spec.key] for r in rows[spec.name])
        admitted[spec.name] = set()
        for r in rows[spec.name]:
            amounts = [r[c] for c in ("Price", "TotalAmount", "UnitPrice") if c in r.asDict() and r[c] is not None]
            if r[spec.key] in held[spec.name] or times[r[spec.key]] > 1:
                reason = "duplicate_key"
            elif any(a < 0 for a in amounts) or r.asDict().get("Quantity", 1) <= 0:
                reason = "check"
            elif any(r[fk.column] not in held[fk.parent_table] | admitted[fk.parent_table] for fk in spec.foreign_keys):
                reason = "missing_parent"
            else:
                admitted[spec.name].add(r[spec.key])
                continue
            want[r["file_name"], r["line_no"]] = reason
    assert {(r[0], r[1]): r[2] for r in landing.admit_landed_rows(spark, sf0001).collect()} == want


def test_every_line_of_a_drop_is_accounted_for(spark, sf0001):
    tables = JobContext.reading(spark, sf0001).tables
    got = {(r[0], r[1]): (r[2], r[3]) for r in landing.deliver_landed_files(spark, sf0001).collect()}
    rejected = {(r[0], r[1]): ("rejected", r[2]) for r in landing.csv_reject_report(spark, sf0001).collect()}
    refused = {(r[0], r[1]): ("refused", r[2]) for r in landing.admit_landed_rows(spark, sf0001).collect()}
    marks = {r["TableName"]: r["LastWatermark"] for r in tables.control().collect()}
    want = {}
    for name, rows in loaded_lines(judged_lines(tables.landing_lines())).items():
        for r in rows.select("file_name", "line_no", "ModifiedDate").collect():
            want[r[0], r[1]] = ("late" if marks[name] and r[2] <= marks[name] else "delivered", None)
    assert got == want | rejected | refused and len(set(got.values())) >= 3
