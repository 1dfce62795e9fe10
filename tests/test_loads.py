"""Loads against a warehouse: checkpoints, crash safety, guards and the insert, update and delete scenarios."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.lsn import format_lsn
from tidemark.operators.merge import KeyViolation
from tidemark.operators.reconcile import reconcile_counts
from tidemark.plans.life_cycle import run_life_cycle
from tidemark.plans.loads import Loader, NullPosition
from tidemark.plans.store import CONTROL_SCHEMA, UnknownTable, Warehouse, checkpoint_root
from tidemark.spec import CUSTOMERS, ORDERS
from tidemark.streaming.cdc_stream import CdcStream

NOW = dt.datetime(2024, 7, 1, 12, 0, 0)
D0 = dt.datetime(2024, 1, 1)


def pos(n: int) -> bytes:
    return n.to_bytes(10, "big")


def order(k, status, amount, stamp=D0):
    return (k, 1, D0, status, Decimal(amount), stamp)


def change(p, op, k, status, amount, seq=0):
    return (bytearray(pos(p)), seq, op, D0 + dt.timedelta(minutes=p), k, 1, D0, status, Decimal(amount), D0)


def fresh_warehouse(spark):
    return Warehouse(spark, f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}", fresh=True)


def control_rows(orders_lsn=None, orders_wm=None, customers_lsn=None):
    cols = {
        "Orders": ["OrderID", "CustomerID", "OrderDate", "Status", "TotalAmount", "ModifiedDate"],
        "Customers": ["CustomerID", "CustomerName", "Email", "City", "State", "ModifiedDate"],
    }
    return [
        ("Customers", None, customers_lsn, None, None, cols["Customers"]),
        ("Orders", orders_wm, orders_lsn, "SUCCESS", None, cols["Orders"]),
    ]


def setup(spark, target_rows, orders_lsn=format_lsn(pos(0)), orders_wm=None):
    wh = fresh_warehouse(spark)
    target_path = f"{wh.root}/seed/Orders"
    spark.createDataFrame(target_rows, ORDERS.schema).write.parquet(target_path)
    control = spark.createDataFrame(control_rows(orders_lsn, orders_wm), CONTROL_SCHEMA)
    wh.control.bootstrap(control, {"Orders": target_path})
    return wh, Loader(wh, now=NOW)


def as_dict(df):
    return {r["OrderID"]: (r["Status"], r["TotalAmount"]) for r in df.collect()}


# Snapshot and log in the shape of the replay cases: key k's history is chosen by k.
SNAPSHOT = [order(1, "v0", "1.00"), order(2, "v0", "2.00"), order(7, "v0", "7.00")]
LOG = [
    change(101, 2, 3, "v1", "3.01"),  # window 1: insert 3
    change(102, 2, 4, "v1", "4.01"),  # window 1: insert 4
    change(103, 1, 7, "v0", "7.00"),  # window 1: delete 7
    change(104, 4, 1, "v1", "1.01"),  # window 1: update 1
    change(201, 4, 3, "v2", "3.02"),  # window 2: update 3 -> wider window nets I
    change(202, 1, 4, "v1", "4.01"),  # window 2: delete 4 -> wider window nets nothing
    change(203, 2, 7, "v2", "7.02"),  # window 2: re-insert 7 -> wider window nets U
]
FINAL = {1: ("v1", Decimal("1.01")), 2: ("v0", Decimal("2.00")), 3: ("v2", Decimal("3.02")), 7: ("v2", Decimal("7.02"))}


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, ORDERS.changelog_schema)


def test_windows_in_turn_reach_the_final_table(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(199))
    loader.cdc_load(ORDERS, log, pos(299))
    assert as_dict(wh.control.target(ORDERS)) == FINAL
    assert wh.control.row("Orders")["LastProcessedLSN"] == format_lsn(pos(299))


def test_crash_before_checkpoint_then_rerun_is_correct_even_strict(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(199), commit=False)  # data written, position not saved
    assert wh.control.row("Orders")["LastProcessedLSN"] == format_lsn(pos(0))
    assert as_dict(wh.control.target(ORDERS)) == as_dict(spark.createDataFrame(SNAPSHOT, ORDERS.schema))
    loader.cdc_load(ORDERS, log, pos(299))  # the rerun reads a later end
    assert as_dict(wh.control.target(ORDERS)) == FINAL


def test_strict_merge_over_a_published_first_window_corrupts_converge_repairs(spark, log):
    """What a strict rerun does when the first window's data was published without its position."""
    from tidemark.operators.changes import net_changes
    from tidemark.operators.merge import merge_cdc

    snap = spark.createDataFrame(SNAPSHOT, ORDERS.schema)
    first = merge_cdc(snap, net_changes(log, ["OrderID"], None, pos(199)), ["OrderID"])
    strict = as_dict(merge_cdc(first, net_changes(log, ["OrderID"], None, pos(299)), ["OrderID"]))
    assert strict[3] == ("v1", Decimal("3.01"))  # stale: the insert+update nets to I and is ignored
    assert 4 in strict  # extra: insert+delete nets to nothing
    assert 7 not in strict  # missing: delete+insert nets to U and is ignored
    both = net_changes(log, ["OrderID"], None, pos(299), keep_cancelled=True)
    assert as_dict(merge_cdc(first, both, ["OrderID"], mode="converge")) == FINAL


def test_idle_run_writes_no_data_but_advances(spark, log):
    wh, loader = setup(spark, SNAPSHOT, orders_lsn=format_lsn(pos(299)))
    before = wh.control.row("Orders")["TargetPath"]
    result = loader.cdc_load(ORDERS, log, pos(299))
    assert result.outcome == "skipped"
    row = wh.control.row("Orders")
    assert row["TargetPath"] == before and row["LastRunStatus"] == "SUCCESS" and row["LastRunTime"] == NOW


def test_null_position_fails_and_unknown_table_is_an_error(spark, log):
    wh, loader = setup(spark, SNAPSHOT, orders_lsn=None)
    with pytest.raises(NullPosition):
        loader.cdc_load(ORDERS, log, pos(299))
    with pytest.raises(UnknownTable):
        wh.control.update("Nope", NOW, lsn=format_lsn(pos(1)))
    results = loader.cdc_load_all([CUSTOMERS, ORDERS], {"Orders": log}, pos(299))
    assert [r.outcome for r in results] == ["failed", "failed"]


def test_watermark_load_moves_only_the_watermark(spark):
    wh, loader = setup(spark, SNAPSHOT, orders_wm=D0)
    later = D0 + dt.timedelta(days=1)
    source = spark.createDataFrame(
        [order(1, "new", "9.00", later), order(2, "v0", "2.00", D0), order(8, "ins", "8.00", later)], ORDERS.schema
    )
    loader.incremental_load(ORDERS, source)
    assert as_dict(wh.control.target(ORDERS)) == {
        1: ("new", Decimal("9.00")),
        2: ("v0", Decimal("2.00")),
        7: ("v0", Decimal("7.00")),  # deleted at the source, but a watermark load cannot see it
        8: ("ins", Decimal("8.00")),
    }
    row = wh.control.row("Orders")
    assert row["LastWatermark"] == later and row["LastProcessedLSN"] == format_lsn(pos(0))


def test_null_watermark_loads_everything_and_duplicate_keys_block(spark):
    wh, loader = setup(spark, [], orders_wm=None)
    dup = spark.createDataFrame([order(1, "a", "1.00"), order(1, "b", "2.00")], ORDERS.schema)
    with pytest.raises(KeyViolation):
        loader.incremental_load(ORDERS, dup)
    assert wh.control.row("Orders")["LastWatermark"] is None
    ok = spark.createDataFrame([order(1, "a", "1.00"), order(2, "b", "2.00")], ORDERS.schema)
    loader.incremental_load(ORDERS, ok)
    assert len(as_dict(wh.control.target(ORDERS))) == 2


def test_full_load_refuses_bad_keys_and_existing_targets(spark):
    wh = fresh_warehouse(spark)
    loader = Loader(wh, now=NOW)
    good = spark.createDataFrame(SNAPSHOT, ORDERS.schema)
    bad = spark.createDataFrame([order(1, "a", "1.00"), order(1, "a", "1.00")], ORDERS.schema)
    root = f"{wh.root}/full"
    rows = loader.full_load({"Orders": good, "Customers": bad.select(
        F.col("OrderID").alias("CustomerID"), F.lit("n").alias("CustomerName"), F.lit(None).cast("string").alias("Email"),
        F.lit(None).cast("string").alias("City"), F.lit(None).cast("string").alias("State"), "ModifiedDate")},
        [ORDERS, CUSTOMERS], root)
    by = {r["TableName"]: r for r in rows}
    assert by["Orders"]["Status"] == "SUCCESS" and by["Orders"]["RowsWritten"] == 3
    assert by["Customers"]["Status"] == "FAILED" and by["Customers"]["RowsWritten"] == 0
    assert not os.path.exists(f"{root}/Customers".replace("file:", ""))
    with pytest.raises(FileExistsError):
        Loader(Warehouse(spark, wh.root)).full_load({"Orders": good}, [ORDERS], root)


def test_insert_update_delete_scenarios_on_customers(spark):
    """Update a city, insert a row and delete it: in one window the net is one U."""
    from tidemark.operators import dml
    from tidemark.operators.changes import net_changes

    # Made-up customers for the test.
    base = spark.createDataFrame(
        [(1, "Ann", "a@example.com", "Northam", "NM", D0), (2, "Bo", None, "Fenwick", "FW", D0)], CUSTOMERS.schema
    )
    t1, t2, t3 = (D0 + dt.timedelta(days=d) for d in (1, 2, 3))
    updated = dml.update_rows(base, F.col("CustomerID") == 1, {"City": "Lakeside"}, CUSTOMERS, t1)
    new = spark.createDataFrame([(77, "Cleo", "cleo@example.com", "Marsh End", "ME")],  # made up
                                "CustomerID bigint, CustomerName string, Email string, City string, State string")
    inserted = dml.insert_rows(updated, new, CUSTOMERS, t2)
    deleted = dml.delete_rows(inserted, F.col("CustomerID") == 77)
    assert {r["CustomerID"]: r["City"] for r in deleted.collect()} == {1: "Lakeside", 2: "Fenwick"}
    assert [r["ModifiedDate"] for r in updated.where("CustomerID = 1").collect()] == [t1]

    from tidemark.operators.changes import capture_changes

    def as_log(before, after, p):
        return capture_changes(before, after, ["CustomerID"]).select(
            F.lit(bytearray(pos(p))).alias("lsn"), F.lit(0).cast("bigint").alias("seq"), "op",
            F.lit(t3).alias("commit_ts"), *CUSTOMERS.columns)

    log = as_log(base, updated, 1).unionByName(as_log(updated, inserted, 2)).unionByName(as_log(inserted, deleted, 3))
    raw = sorted((bytes(r["lsn"])[-1], r["op"]) for r in log.collect())
    assert raw == [(1, 3), (1, 4), (2, 2), (3, 1)]  # the raw log shows the delete
    netted = {r["CustomerID"]: r["CDC_Operation"] for r in net_changes(log, ["CustomerID"]).collect()}
    assert netted == {1: "U"}  # one window nets the insert and delete away
    counts = {r["label"]: r["keys"] for r in reconcile_counts(deleted, base, ["CustomerID"]).collect()}
    assert counts == {"equal": 1, "different": 1, "missing": 0, "extra": 0}


def test_replay_of_a_window_changes_nothing(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(299), mode="converge")
    once = as_dict(wh.control.target(ORDERS))
    loader.replay_window(ORDERS, log, pos(0), pos(299))
    loader.replay_window(ORDERS, log, format_lsn(pos(150)), format_lsn(pos(299)))
    assert as_dict(wh.control.target(ORDERS)) == once == FINAL


def test_staging_layout_and_conforming(spark):
    from tidemark.operators.staging import conform, project_columns, to_staging

    rows = spark.createDataFrame(
        [("5", "1", "2024-01-01 00:00:00.123456", "x", "1.5", "2024-03-10 02:30:00.999999")],
        "OrderID string, CustomerID string, OrderDate string, Status string, TotalAmount string, ModifiedDate string",
    )
    typed = conform(rows, ORDERS)
    r = typed.first()
    assert r["OrderID"] == 5 and r["TotalAmount"] == Decimal("1.50")
    assert r["ModifiedDate"] == dt.datetime(2024, 3, 10, 2, 30, 0, 999000)
    staged = to_staging(typed, ORDERS)
    assert staged.columns == ORDERS.columns + ["CDC_Operation"] and staged.first()["CDC_Operation"] is None
    assert project_columns(staged, ["OrderID", "Status"]).columns == ["OrderID", "Status", "CDC_Operation"]
    with pytest.raises(KeyError):
        project_columns(staged, ["Nope"])


@pytest.mark.parametrize("max_deltas", [0, 1, 2, 8])
def test_compaction_setting_does_not_change_the_table(spark, log, max_deltas):
    """Watermark upsert, then strict windows, then a converging replay: same table however often compacted."""
    wh, loader = setup(spark, SNAPSHOT, orders_wm=D0)
    loader.max_deltas = max_deltas
    later = D0 + dt.timedelta(days=1)
    source = spark.createDataFrame([order(2, "wm", "2.50", later), order(9, "wm9", "9.00", later)], ORDERS.schema)
    loader.incremental_load(ORDERS, source)
    loader.cdc_load(ORDERS, log, pos(150))
    loader.cdc_load(ORDERS, log, pos(199))
    loader.cdc_load(ORDERS, log, pos(299))
    loader.replay_window(ORDERS, log, pos(0), pos(299))
    expected = dict(FINAL)
    expected.update({2: ("wm", Decimal("2.50")), 9: ("wm9", Decimal("9.00"))})
    assert as_dict(wh.control.target(ORDERS)) == expected
    deltas = wh.control.deltas(ORDERS)
    assert len(deltas) <= max_deltas
    if max_deltas >= 4:
        assert [d.mode for d in deltas] == ["upsert", "strict", "strict", "converge"]  # (150, 199] is empty


def test_strict_deltas_respect_presence_left_by_earlier_deltas(spark):
    from tidemark.plans.deltas import Delta, replay

    wh = fresh_warehouse(spark)
    base = spark.createDataFrame([order(1, "base", "1.00")], ORDERS.schema)

    def delta(rows, name):
        path = f"{wh.root}/d/{name}"
        spark.createDataFrame(rows, ORDERS.staging_schema).write.parquet(path)
        return path

    d1 = delta([order(1, "x", "0") + ("D",), order(2, "ins", "2.00") + ("I",)], "1")
    d2 = delta([order(1, "again", "1.50") + ("U",), order(2, "dup", "2.50") + ("I",)], "2")
    d3 = delta([order(1, "back", "1.70") + ("I",), order(3, "gone", "3") + ("D",)], "3")
    got = replay(spark, base, [Delta(d1, "strict", 2), Delta(d2, "strict", 2), Delta(d3, "strict", 2)], ["OrderID"], ORDERS.schema)
    # 1: deleted, then U ignored (absent), then I re-inserts; 2: inserted, second I ignored; 3: D on absent ignored.
    assert as_dict(got) == {1: ("back", Decimal("1.70")), 2: ("ins", Decimal("2.00"))}


def test_a_batch_is_appended_whatever_its_size(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.broadcast_max_rows = 3  # the first window stages 4 net rows
    loader.cdc_load(ORDERS, log, pos(199))
    assert len(wh.control.deltas(ORDERS)) == 1
    loader.cdc_load(ORDERS, log, pos(299))
    assert as_dict(wh.control.target(ORDERS)) == FINAL


def test_a_stopped_commit_does_not_block_the_next(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(199))
    run = wh.control.latest_run()
    # A folder as a stopped write leaves it: made, but without a finished file.
    stopped = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{wh.root}/_control/RunNumber={run + 1}/_temporary/0")
    stopped.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(stopped)
    again = Warehouse(spark, wh.root)
    Loader(again, now=NOW).cdc_load(ORDERS, log, pos(299))
    assert as_dict(Warehouse(spark, wh.root).control.target(ORDERS)) == FINAL


def test_published_data_without_its_position_is_recovered(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(199), mode="converge", save_position=False)
    assert wh.control.row("Orders")["LastProcessedLSN"] == format_lsn(pos(0))
    assert len(wh.control.deltas(ORDERS)) == 1
    loader.cdc_load(ORDERS, log, pos(299), mode="converge")
    assert as_dict(wh.control.target(ORDERS)) == FINAL


def test_catch_up_ends_at_the_shared_end(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_catch_up(ORDERS, log, pos(999))  # another table's log reaches further
    assert wh.control.row("Orders")["LastProcessedLSN"] == format_lsn(pos(999))


def test_any_failure_is_recorded_and_the_run_goes_on(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    results = loader.cdc_load_all([ORDERS], {"Orders": log.drop("Status")}, pos(299))
    assert [r.outcome for r in results] == ["failed"]
    assert wh.control.row("Orders")["LastProcessedLSN"] == format_lsn(pos(0))
    assert [(r["status"], bool(r["error"])) for r in wh.metrics().collect()] == [("FAILED", True)]


def test_compact_folds_deltas_and_keeps_checkpoints(spark, log):
    wh, loader = setup(spark, SNAPSHOT)
    loader.cdc_load(ORDERS, log, pos(199))
    loader.cdc_load(ORDERS, log, pos(299))
    before = wh.control.row("Orders")
    assert len(wh.control.deltas(ORDERS)) == 2
    path = loader.compact(ORDERS)
    after = wh.control.row("Orders")
    assert after["TargetPath"] == path and wh.control.deltas(ORDERS) == []
    assert after["LastProcessedLSN"] == before["LastProcessedLSN"] and after["LastRunStatus"] == before["LastRunStatus"]
    assert after["LastRunTime"] == before["LastRunTime"]
    assert as_dict(wh.control.base(ORDERS)) == FINAL
    assert loader.compact(ORDERS) is None


def test_an_overwritten_target_reads_as_the_new_copy(spark):
    wh, loader = setup(spark, [order(1, "old", "1.00")])
    root = f"{wh.root}/full"
    first = spark.createDataFrame(SNAPSHOT, ORDERS.schema)
    loader.full_load({"Orders": first}, [ORDERS], root)
    second = spark.createDataFrame([order(5, "new", "5.00")], ORDERS.schema)
    rows = loader.full_load({"Orders": second}, [ORDERS], root, overwrite=True)
    assert rows[0]["TargetPath"] != f"{root}/Orders"
    found = Warehouse(spark, wh.root).control
    assert as_dict(found.target(ORDERS)) == {5: ("new", Decimal("5.00"))}
    assert found.row("Orders")["LastWatermark"] == D0 and found.row("Orders")["LastProcessedLSN"] == format_lsn(pos(0))
    assert as_dict(spark.read.parquet(f"{root}/Orders")) == as_dict(first)
    assert as_dict(spark.read.parquet(rows[0]["TargetPath"])) == {5: ("new", Decimal("5.00"))}


@pytest.mark.parametrize("between, status", [("compaction", "new"), ("watermark load", "new"), ("change load", "newest")])
def test_an_older_change_that_arrives_late_never_wins(spark, between, status):
    wh, loader = setup(spark, [order(1, "old", "1.00")], orders_wm=D0)
    loader.max_deltas = 0  # every load compacts

    def arrive(row):
        spark.createDataFrame([row], ORDERS.changelog_schema).write.mode("append").parquet(f"{wh.root}/arrivals")
        CdcStream(spark, wh, ORDERS, source=f"{wh.root}/arrivals", checkpoint_location=f"{wh.root}/arrived").run()

    arrive(change(20, 4, 1, "new", "2.00"))
    if between == "compaction":
        assert loader.compact(ORDERS)
    elif between == "watermark load":
        rows = [order(2, "other", "3.00", D0 + dt.timedelta(days=1))]
        loader.incremental_load(ORDERS, spark.createDataFrame(rows, ORDERS.schema))
    else:
        log = spark.createDataFrame([change(30, 4, 1, "newest", "4.00")], ORDERS.changelog_schema)
        loader.cdc_load(ORDERS, log, pos(30))
    arrive(change(10, 4, 1, "late", "9.00"))
    assert as_dict(wh.control.target(ORDERS))[1][0] == status


def test_life_cycle_ends_equal_to_the_source(spark):
    wh, loader = setup(spark, [])
    later = D0 + dt.timedelta(days=1)
    copied = spark.createDataFrame([order(1, "a", "1.00"), order(2, "b", "1.00"), order(3, "c", "1.00")], ORDERS.schema)
    # Order 1 moved on, 2 was deleted, 3 changed without a new stamp, 4 is new.
    now = [order(1, "a2", "1.00", later), order(3, "c2", "1.00"), order(4, "d", "1.00", later)]
    changes = [change(6, 4, 1, "a2", "1.00"), change(7, 1, 2, "b", "1.00"), change(8, 4, 3, "c2", "1.00"), change(9, 2, 4, "d", "1.00")]
    changes[0] = (*changes[0][:-1], later)
    log = spark.createDataFrame(changes, ORDERS.changelog_schema)
    found = run_life_cycle(loader, ORDERS, copied, format_lsn(pos(5)), spark.createDataFrame(now, ORDERS.schema), log, pos(9))
    counts = {(r["stage"], r["label"]): r["keys"] for r in found.collect()}
    assert {label: n for (stage, label), n in counts.items() if stage == "full_load" and n} == {"different": 2, "extra": 1, "missing": 1}
    assert {label: n for (stage, label), n in counts.items() if stage == "watermark_load" and n} == {"equal": 2, "different": 1, "extra": 1}
    assert {label: n for (stage, label), n in counts.items() if stage == "cdc_load" and n} == {"equal": 3}
    row = wh.control.row("Orders")
    assert row["LastWatermark"] == later and row["LastProcessedLSN"] == format_lsn(pos(9))
