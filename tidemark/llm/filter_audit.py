"""Tell how quality filters overlap, and what each one costs in every order of applying them.

For each part of a corpus and each filter, the numbers of the documents that fail it form a
sorted list, kept in blocks of neighbouring numbers.  One merge of a block's lists tells how
many documents fail exactly which filters.  It gallops: where only one list has documents,
the whole run is counted at once.  Sizes of unions and differences are sums of these counts,
and they are the same for every order that applies the same filters before.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle
from tidemark.llm.sharding import number_rows

#: Neighbouring document numbers that one block of the lists covers.
BLOCK = 65_536


def mark_repeats(rows: DataFrame, digest: str, name: str) -> DataFrame:
    """Add the true/false column ``name``: whether a smaller ``doc_id`` has the same ``digest``.

    The smallest id of each digest comes from an aggregate and meets its row by id and
    digest, so no task gets all copies of a text.  Rows without an id count as the last.
    """
    firsts = rows.groupBy(digest).agg(F.min("doc_id").alias("_first")).withColumnRenamed(digest, "_digest")
    same = F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col(digest) == F.col("_digest"))
    return rows.join(firsts, same, "left").withColumn(name, F.col("_digest").isNull()).drop("_first", "_digest")


def _run_end(ids: Sequence[int], start: int, limit: int) -> int:
    """The first place from ``start`` on whose id is not below ``limit``, by steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        start, step = start + step, 2 * step
    return bisect_left(ids, limit, start, min(start + step, len(ids)))


def overlaps(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids lie in exactly which sorted lists; bit i of a key stands for list i."""
    found: Counter[int] = Counter()
    at = {i: 0 for i, ids in enumerate(lists) if ids}
    while at:
        heads = sorted((lists[i][place], i) for i, place in at.items())
        lowest = heads[0][0]
        holders = [i for head, i in heads if head == lowest]
        if len(holders) == 1:
            (i,) = holders
            end = _run_end(lists[i], at[i], heads[1][0]) if len(heads) > 1 else len(lists[i])
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
        for i in holders:
            if at[i] == len(lists[i]):
                del at[i]
    return found


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for part, n, *lists in zip(*(column.to_pylist() for column in batch.columns)):
            found = overlaps(lists)
            found[0] = n - sum(found.values())
            rows += [(part, held, count) for held, count in found.items()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]
        if columns:
            yield pa.RecordBatch.from_arrays(columns, ["part", "held", "docs"])


def posting_lists(judged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sorted lists of document numbers per ``part`` and block, one column for each true/false column in ``names``.

    Documents are numbered without gaps, so a list has at most ``BLOCK`` numbers whatever the
    ids look like.  ``docs`` counts the part's documents in the block.
    """
    numbered, _ = number_rows(judged.select("doc_id", "part", *names), F.col("doc_id"), F.col("part"), *map(F.col, names))
    lists = [F.sort_array(F.collect_list(F.when(F.col(name), F.col("row_number")))).alias(name) for name in names]
    block = F.floor(F.col("row_number") / BLOCK).alias("block")
    return numbered.groupBy("part", block).agg(F.count("*").alias("docs"), *lists)


def audit(judged: DataFrame, filters: Sequence[str], marks: Mapping[str, str]) -> DataFrame:
    """What every filter removes at every step, for each part and each order of the filters.

    ``judged`` has ``doc_id``, ``part`` and true/false columns: ``filters`` names those that
    tell a failed filter, and ``marks`` those whose removed documents are counted, each with
    the name of its count.  NULL counts as false, each row as a document, and a NULL part as
    an empty name.

    A row per part, ``filter_order`` (names joined) and ``step`` (from 1) holds the numbers of
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed
    before) and ``unique_fails`` (failing no other filter), the counts of the marks, and
    ``shapley``, what the filter removes in all orders together.  An empty table gives no rows.
    """
    names = [*filters, *marks]
    rows = judged.withColumn("part", F.coalesce(F.col("part").cast("string"), F.lit("")))
    lists = posting_lists(settle(rows.select("doc_id", "part", *names), "judged"), names)
    counts = lists.select("part", "docs", *names).mapInArrow(_merged, "part string, held long, docs long")
    counts = counts.groupBy("part", "held").agg(F.sum("docs").alias("docs"))  # at most 2 ** names a part

    bits = {name: 1 << i for i, name in enumerate(names)}
    every = sum(bits[name] for name in filters)
    steps = []
    for order in itertools.permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, bits[name], before))
            before |= bits[name]
    pairs = F.array(*[F.struct(F.lit(f).alias("bit"), F.lit(b).alias("before")) for f, b in sorted({s[2:] for s in steps})])

    def fails(of: Column | int) -> Column:
        return F.col("held").bitwiseAND(of if isinstance(of, Column) else F.lit(of)) != 0

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("docs"))), F.lit(0))

    here, gone = fails(F.col("bit")), fails(F.col("before"))
    sizes = (
        counts.select("*", F.explode(pairs).alias("pair"))
        .select("part", "held", "docs", "pair.*")
        .groupBy("part", "bit", "before")
        .agg(
            total(~here & ~gone).alias("kept"),
            total(here & ~gone).alias("removed"),
            total(here & gone).alias("redundant"),
            total(F.col("held").bitwiseAND(F.lit(every)) == F.col("bit")).alias("unique_fails"),
            *[total(here & ~gone & fails(bits[mark])).alias(name) for mark, name in marks.items()],
        )
    )
    orders = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, bit long, before long")
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley")
    return sizes.join(F.broadcast(orders), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks.values(), shapley
    )
