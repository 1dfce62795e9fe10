"""Past states read off the change log, against plain loops over random histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import net_changes
from tidemark.operators.history import change_summary, merged_summary, replica_faults, row_versions, state_at, summary_net_changes
from tidemark.spec import ORDERS

D0 = dt.datetime(2024, 1, 1)
IMAGE = ("CustomerID", "OrderDate", "Status", "TotalAmount", "ModifiedDate")


def history(seed: int, n: int = 400):
    """A made-up source from its first state on: the log, the rows at every position, and the last rows.

    Key 1 gets a third of all changes.
    """
    rng = random.Random(seed)
    rows = {k: (k, D0, "start", Decimal("1.00"), D0) for k in range(1, 12)}
    log, states = [], {0: dict(rows)}
    for p in range(1, n):
        k = 1 if rng.random() < 1 / 3 else rng.randrange(2, 20)
        head = (bytearray(p.to_bytes(10, "big")), 0)
        when, new = D0 + dt.timedelta(hours=p), (rng.randrange(9), D0, f"s{p}", Decimal(p), None)
        if k not in rows:
            log.append((*head, 2, when, k, *new))
            rows[k] = new
        elif rng.random() < 0.3:
            log.append((*head, 1, when, k, *rows.pop(k)))
        else:
            log += [(*head, 3, when, k, *rows[k]), (*head, 4, when, k, *new)]
            rows[k] = new
        states[p] = dict(rows)
    return log, states


def frames(spark, log, rows, seed):
    arrived = log + random.Random(seed).sample(log, 40)  # copies, in no order
    random.Random(seed + 1).shuffle(arrived)
    extract = spark.createDataFrame([(k, *v) for k, v in rows.items()], ORDERS.schema)
    return spark.createDataFrame(arrived, ORDERS.changelog_schema).repartition(3), extract


def plain_versions(log, rows):
    by_key = defaultdict(list)
    for change in sorted(log):
        by_key[change[4]].append(change)
    found = []
    for key, changes in by_key.items():
        events = [c for c in changes if c[2] != 3]
        versions = [(None, events[0][3], changes[0][5:])] if changes[0][2] in (1, 3) else []
        ends = [*(e[3] for e in events[1:]), None]
        versions += [(e[3], end, e[5:]) for e, end in zip(events, ends) if e[2] != 1]
        found += [(key, i, start, end, *image) for i, (start, end, image) in enumerate(versions, 1)]
    return found + [(k, 1, None, None, *v) for k, v in rows.items() if k not in by_key]


@pytest.mark.parametrize("stretch_rows", [10**6, 60])
def test_versions_match_a_plain_loop(spark, stretch_rows):
    log, states = history(1)
    changes, extract = frames(spark, log, states[max(states)] | {99: (1, D0, "still", Decimal(1), D0)}, 5)
    got = row_versions(extract, changes, ORDERS, stretch_rows=stretch_rows)
    want = plain_versions(log, {99: (1, D0, "still", Decimal(1), D0)})
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_versions_of_empty_tables(spark):
    log, states = history(2, 50)
    changes, extract = frames(spark, log, states[0], 5)
    assert row_versions(extract.limit(0), changes.limit(0), ORDERS).count() == 0
    assert row_versions(extract, changes.limit(0), ORDERS).where("version_no = 1 and valid_from is null").count() == len(states[0])


@pytest.mark.parametrize("keep_cancelled", [False, True])
def test_summaries_of_days_give_the_net_changes_of_any_span(spark, keep_cancelled):
    log, states = history(3)
    changes, _ = frames(spark, log, states[0], 7)
    days = change_summary(changes, ORDERS.keys)
    halves = [merged_summary(days.where(F.dayofmonth("change_day") % 2 == i), ORDERS.keys) for i in (0, 1)]
    assert merged_summary(days, ORDERS.keys).agg(F.sum("changes")).first()[0] == len({(bytes(c[0]), c[2]) for c in log if c[2] != 3})
    first, last = (merged_summary(days.where(cond), ORDERS.keys) for cond in ("change_day < '2024-01-09'", "change_day >= '2024-01-09'"))
    want = sorted(map(repr, net_changes(changes, ORDERS.keys, keep_cancelled=keep_cancelled).collect()))
    for merged in (merged_summary(days, ORDERS.keys), merged_summary(first.unionByName(last), ORDERS.keys)):
        assert sorted(map(repr, summary_net_changes(merged, keep_cancelled).collect())) == want
    assert sum(h.agg(F.sum("changes")).first()[0] for h in halves) == days.agg(F.sum("changes")).first()[0]


def test_earlier_states_and_faults_of_a_replica(spark):
    log, states = history(4)
    changes, extract = frames(spark, log, states[max(states)], 9)
    at = (200).to_bytes(10, "big")
    then = {r[0]: tuple(r)[1:] for r in state_at(extract, changes, ORDERS, at).collect()}
    assert then == states[200]
    touched = {c[4] for c in log}
    held = dict(states[200])
    missing, stale = sorted(k for k in held if k in touched)[:2]
    absent = next(k for k in sorted(touched) if k not in held)
    del held[missing]
    held[stale] = (0, D0, "wrong", None, D0)
    held[absent] = (0, D0, "extra", Decimal(1), D0)
    _, replica = frames(spark, log, held, 9)
    later = {c[4] for c in log if bytes(c[0]) > at}
    got = {r["OrderID"]: (r["fault"], r["pending"]) for r in replica_faults(replica, changes, ORDERS, at).collect()}
    assert got == {k: (fault, k in later) for k, fault in ((missing, "missing"), (stale, "stale"), (absent, "unexpected"))}
