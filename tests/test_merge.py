"""Merge outcomes for every tag and presence, and the key guard."""

from __future__ import annotations

import pytest

from tidemark.operators.merge import (
    CONVERGE,
    STRICT,
    KeyViolation,
    merge_cdc,
    merge_outcomes,
    merge_upsert,
    require_unique_keys,
)

TARGET = [(1, "t1"), (2, "t2"), (3, "t3"), (4, "t4"), (9, "untouched")]
# Keys 1-4 are in the target, 5-8 are not; each pair covers one tag.
STAGED = [
    (1, "s1", "I"), (5, "s5", "I"),
    (2, "s2", "U"), (6, "s6", "U"),
    (3, "s3", "D"), (7, "s7", "D"),
    (4, None, None), (8, "s8", None),
]


@pytest.fixture()
def frames(spark):
    target = spark.createDataFrame(TARGET, "id bigint, v string")
    staged = spark.createDataFrame(STAGED, "id bigint, v string, CDC_Operation string")
    return target, staged


def as_dict(df):
    return {r["id"]: r["v"] for r in df.collect()}


def test_upsert_ignores_the_tag_and_takes_nulls(frames):
    target, staged = frames
    out = as_dict(merge_upsert(target, staged.drop("CDC_Operation"), ["id"]))
    assert out == {1: "s1", 2: "s2", 3: "s3", 4: None, 5: "s5", 6: "s6", 7: "s7", 8: "s8", 9: "untouched"}


def test_strict_cdc(frames):
    target, staged = frames
    out = as_dict(merge_cdc(target, staged, ["id"], mode=STRICT))
    assert out == {1: "t1", 2: "s2", 4: "t4", 5: "s5", 9: "untouched"}


def test_converge_cdc(frames):
    target, staged = frames
    out = as_dict(merge_cdc(target, staged, ["id"], mode=CONVERGE))
    assert out == {1: "s1", 2: "s2", 4: "t4", 5: "s5", 6: "s6", 9: "untouched"}


@pytest.mark.parametrize("rows", [None, 10**9])
def test_broadcast_bound_does_not_change_results(frames, rows):
    target, staged = frames
    out = as_dict(merge_cdc(target, staged, ["id"], mode=STRICT, staged_rows=rows, broadcast_max_rows=5))
    assert out == {1: "t1", 2: "s2", 4: "t4", 5: "s5", 9: "untouched"}


def test_outcome_counts(frames):
    target, staged = frames
    assert merge_outcomes(target, staged, ["id"], STRICT) == {"inserted": 1, "updated": 1, "deleted": 1, "ignored": 5}
    assert merge_outcomes(target, staged, ["id"], CONVERGE) == {"inserted": 2, "updated": 2, "deleted": 1, "ignored": 3}


def test_empty_batch_and_empty_target(spark, frames):
    target, staged = frames
    empty = staged.limit(0)
    assert as_dict(merge_cdc(target, empty, ["id"])) == dict(TARGET)
    assert as_dict(merge_upsert(target.limit(0), staged.drop("CDC_Operation").limit(2), ["id"])) == {1: "s1", 5: "s5"}


def test_composite_key(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k1 bigint, k2 bigint, v string")
    staged = spark.createDataFrame([(1, 2, "B", "U"), (2, 1, "c", "I")], "k1 bigint, k2 bigint, v string, CDC_Operation string")
    out = {(r["k1"], r["k2"]): r["v"] for r in merge_cdc(target, staged, ["k1", "k2"]).collect()}
    assert out == {(1, 1): "a", (1, 2): "B", (2, 1): "c"}


def test_key_guard(spark):
    ok = spark.createDataFrame([(1,), (2,)], "id bigint")
    require_unique_keys(ok, ["id"])
    for bad in ([(1,), (1,)], [(None,), (2,)]):
        with pytest.raises(KeyViolation):
            require_unique_keys(spark.createDataFrame(bad, "id bigint"), ["id"])
