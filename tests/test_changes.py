"""Change-log operators on small hand-built logs."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tidemark.functions.lsn import format_lsn, lsn_text, parse_lsn
from tidemark.operators import changes as ch
from tidemark.operators.merge import CONVERGE, merge_cdc

LOG_SCHEMA = "lsn binary, seq bigint, op int, commit_ts timestamp_ntz, id bigint, v string"
T0 = dt.datetime(2024, 1, 1)


def pos(n: int) -> bytearray:
    return bytearray(n.to_bytes(10, "big"))


def log_rows(*changes):
    """(position, seq, op, id, value) → log rows; commit time follows the position."""
    return [(pos(p), s, op, T0 + dt.timedelta(seconds=p % 100_000), k, v) for p, s, op, k, v in changes]


def net(spark, rows, lo=None, hi=None, keep_cancelled=False):
    log = spark.createDataFrame(log_rows(*rows), LOG_SCHEMA)
    out = ch.net_changes(log, ["id"], lo, hi, keep_cancelled=keep_cancelled)
    return {r["id"]: (r["CDC_Operation"], r["v"]) for r in out.collect()}


def test_net_change_table(spark):
    rows = [
        (1, 0, 2, 1, "a"), (2, 0, 4, 1, "b"),  # insert, update -> I with last image
        (1, 1, 2, 2, "a"), (3, 0, 1, 2, "a"),  # insert, delete -> nothing
        (1, 2, 4, 3, "x"), (4, 0, 4, 3, "y"),  # update, update -> U
        (1, 3, 1, 4, "x"), (5, 0, 2, 4, "z"),  # delete, insert -> U
        (1, 4, 4, 5, "x"), (6, 0, 1, 5, "x2"),  # update, delete -> D with deleted image
        (1, 5, 1, 6, "gone"),  # delete -> D
    ]
    assert net(spark, rows) == {1: ("I", "b"), 3: ("U", "y"), 4: ("U", "z"), 5: ("D", "x2"), 6: ("D", "gone")}
    assert net(spark, rows, keep_cancelled=True)[2] == ("D", "a")


def test_before_images_copies_and_unknown_codes_are_ignored(spark):
    rows = [
        (1, 0, 3, 1, "old"), (1, 0, 4, 1, "new"), (1, 0, 4, 1, "new"),  # copy of the after-image
        (2, 0, 9, 2, "odd"),  # unknown code only: no net row
    ]
    assert net(spark, rows) == {1: ("U", "new")}


def test_window_bounds_are_exclusive_below_inclusive_above(spark):
    rows = [(5, 0, 2, 1, "a"), (6, 0, 4, 1, "b"), (7, 0, 4, 1, "c")]
    assert net(spark, rows, lo=bytes(pos(5)), hi=bytes(pos(6))) == {1: ("U", "b")}
    assert net(spark, rows, lo=format_lsn(bytes(pos(6)))) == {1: ("U", "c")}


def test_order_within_a_commit_follows_seq(spark):
    rows = [(1, 1, 4, 1, "second"), (1, 0, 2, 1, "first")]
    assert net(spark, rows) == {1: ("I", "second")}


def test_positions_above_64_bits_compare_unsigned(spark):
    lo, hi = (1 << 72) + 0xFF, (1 << 72) + 0x100  # 0x…00FF then 0x…0100
    rows = [(lo, 0, 2, 1, "a"), (hi, 0, 4, 1, "b"), ((1 << 79) + 5, 0, 4, 1, "c")]
    assert net(spark, rows, hi=bytes(pos(hi))) == {1: ("I", "b")}
    assert net(spark, rows, lo=bytes(pos(hi))) == {1: ("U", "c")}


def test_lsn_text_round_trip(spark):
    text = "0x0000000000000000FF00"
    assert format_lsn(parse_lsn(text)) == text
    assert parse_lsn("0xff") == bytes(9) + b"\xff"
    with pytest.raises(ValueError):
        parse_lsn("12")
    row = spark.createDataFrame([(pos((1 << 79) + 1),)], "lsn binary").select(lsn_text("lsn").alias("t")).first()
    assert row["t"] == "0x80000000000000000001"


def _history_strategy():
    # Every sequence of up to five changes for one key that is legal from an absent or present start.
    for start_present in (False, True):
        for length in range(1, 6):
            for ops in itertools.product((1, 2, 4), repeat=length):
                present = start_present
                ok = True
                for op in ops:
                    if (op == 2 and present) or (op in (1, 4) and not present):
                        ok = False
                        break
                    present = op != 1
                if ok:
                    yield start_present, ops


def test_net_then_converge_equals_replaying_every_change(spark):
    """For every legal single-key history, snapshot + net changes = final state, whole or split."""
    histories = list(_history_strategy())
    log, snapshot, expected = [], [], {}
    for key, (present, ops) in enumerate(histories):
        state = f"s{key}" if present else None
        if present:
            snapshot.append((key, state))
        for i, op in enumerate(ops):
            state = None if op == 1 else f"k{key}v{i}"
            image = f"k{key}v{i}" if op != 1 else (log[-1][5] if log and log[-1][4] == key else f"s{key}")
            log.append((pos(10 + i), key, op, T0, key, image))
        if state is not None:
            expected[key] = state
    log_df = spark.createDataFrame(log, LOG_SCHEMA)
    snap_df = spark.createDataFrame(snapshot, "id bigint, v string")

    def apply(target, lo, hi):
        netted = ch.net_changes(log_df, ["id"], lo, hi, keep_cancelled=True)
        return merge_cdc(target, netted, ["id"], mode=CONVERGE)

    whole = {r["id"]: r["v"] for r in apply(snap_df, None, None).collect()}
    assert whole == expected
    split = apply(apply(snap_df, None, bytes(pos(12))), bytes(pos(12)), None)
    assert {r["id"]: r["v"] for r in split.collect()} == expected
    again = apply(apply(snap_df, None, None), None, None)
    assert {r["id"]: r["v"] for r in again.collect()} == expected


def test_capture_changes_round_trip(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "same")], "id bigint, v string")
    after = spark.createDataFrame([(2, "B"), (3, None), (4, "same"), (5, "new")], "id bigint, v string")
    rows = {(r["op"], r["id"], r["v"]) for r in ch.capture_changes(before, after, ["id"]).collect()}
    assert rows == {(1, 1, "a"), (3, 2, "b"), (4, 2, "B"), (2, 5, "new")}
    log = ch.capture_changes(before, after, ["id"]).select(
        F.lit(bytearray(10)).alias("lsn"), F.lit(0).cast("bigint").alias("seq"), "op", F.lit(None).cast("timestamp_ntz").alias("commit_ts"), "id", "v"
    )
    applied = merge_cdc(before, ch.net_changes(log, ["id"], keep_cancelled=True), ["id"], mode=CONVERGE)
    assert sorted(applied.collect()) == sorted(after.collect())


def test_change_history_is_newest_first_and_distinct(spark):
    log = spark.createDataFrame(
        log_rows((1, 0, 2, 1, "a"), (2, 0, 3, 1, "a"), (2, 0, 4, 1, "b"), (2, 0, 4, 1, "b"), (3, 1, 1, 1, "b")),
        LOG_SCHEMA,
    )
    out = [(r["lsn_text"][-2:], r["seq"], r["op"], r["operation"]) for r in ch.change_history(log).collect()]
    assert out == [("03", 1, 1, "delete"), ("02", 0, 4, "update_after"), ("02", 0, 3, "update_before"), ("01", 0, 2, "insert")]


def test_decode_operation_tags_without_netting(spark):
    log = spark.createDataFrame(log_rows((1, 0, 2, 1, "a"), (2, 0, 3, 1, "a"), (2, 0, 4, 1, "b"), (3, 0, 7, 2, "z")), LOG_SCHEMA)
    tags = sorted((r["lsn_text"][-2:], r["CDC_Operation"]) for r in ch.decode_operation(log).collect())
    assert tags == [("01", "I"), ("02", "U"), ("03", None)]
