"""Draw the documents that make a corpus resemble a target collection of texts.

Runs of one to three words are hashed into buckets.  A bucket's gain is the log ratio of its
shares in the target and in the corpus, and a document weighs the sum of its runs' gains.
Random noise of the Gumbel distribution is added to the weight, and the highest sums are
drawn: that is sampling without replacement in proportion to the weights' exponentials.

The highest sums are ranked by a radix sort over the whole cluster.  It goes through the
digits of score and id from the least to the most significant.  Each pass counts the digits
per chunk of rows, adds the counts up to global offsets, and moves every row to its digit's
next free place; rows with equal digits keep their order.  No task ever holds more than a
chunk, and each pass is written out, so a lost executor costs one pass.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle, slices

#: Buckets that runs of words are hashed into.
BUCKETS = 10_000
#: Longest run of words.
RUN = 3
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Share of these documents to draw, in percent.
PERCENT = 5
#: Bits of a digit and of a row's place within its chunk.
DIGIT, CHUNK = 12, 20
#: A to Z become lower case; other signs of ASCII than letters and digits part words.
_SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def runs(text: str | None) -> tuple[np.ndarray, int]:
    """The bucket of every run of one to three words in a text, and the number of words."""
    words = (text or "").encode().translate(_SIGNS).split()
    following = [b" " + word for word in words]
    found = [list(map(crc32, words))]
    for n in range(1, RUN):  # a checksum goes on from that of the run without its last word
        found.append(list(map(crc32, following[n:], found[-1])))
    size = sum(map(len, found))
    return np.fromiter(itertools.chain.from_iterable(found), np.int64, size) % BUCKETS, len(words)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            counts += np.bincount(runs(text)[0], minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "runs"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket; one small array whatever the corpus."""
    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select("text").mapInArrow(_counted, "bucket long, runs long")
    for r in found.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[r["bucket"]] = r["runs"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its shares in target and corpus, in thousandths, rounded down."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """Weigh every document by its likeness to ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns ``doc_id``,
    ``n_words``, ``n_features`` (runs of words), ``weight`` and ``score`` (with noise), a row
    per input row.  NULL, empty and blank texts have no runs and weigh 0; if the target is
    empty, every bucket's gain comes from the corpus alone.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1).to_pylist()):
                buckets, n_words = runs(text)
                weight = int(gain[buckets].sum())
                rows.append((n_words, len(buckets), weight, weight + _noise(doc_id, seed)))
            numbers = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, numbers)], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(weighed, ", ".join(f"{name} long" for name in names))


def _placing(digit_bits: int, chunk_bits: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A chunk's part of one pass: each row's new place, by a stable counting sort."""

    def placed(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        now = np.empty(len(rows), np.int64)
        now[rows["place"].to_numpy() % 2**chunk_bits] = np.arange(len(rows))
        digits = rows["digit"].to_numpy().astype(np.uint16)[now]
        held = np.bincount(digits, minlength=2**digit_bits)
        first = np.zeros(2**digit_bits, np.int64)
        first[starts["digit"].to_numpy()] = starts["start"].to_numpy()
        order = np.argsort(digits, kind="stable")  # counts, as digits are short
        moved = rows.iloc[now[order]].drop(columns=["digit", "chunk"])
        return moved.assign(place=np.repeat(first - np.cumsum(held) + held, held) + np.arange(len(rows)))

    return placed


def radix_sorted(rows: DataFrame, *keys: str, digit_bits: int = DIGIT, chunk_bits: int = CHUNK) -> DataFrame:
    """Add ``place``, from 0 without gaps, in ascending order of ``keys``, the most significant first.

    Keys are whole numbers without NULLs.  Rows with equal keys get places of their own.  No
    column may be called ``place``, ``chunk`` or ``digit``.
    """
    # Numbered part by part, which is dense within every chunk.
    rows = settle(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    ends = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    schema = rows.schema
    for key in reversed(keys):
        low, high = ends[f"min_{key}"] or 0, ends[f"max_{key}"] or 0
        for shift in range(0, (high - low).bit_length(), digit_bits):
            digit = F.shiftright(F.col(key) - low, shift) % 2**digit_bits
            dealt = rows.select("*", digit.cast("int").alias("digit"), F.shiftright("place", chunk_bits).alias("chunk"))
            counts = settle(dealt.groupBy("digit", "chunk").agg(F.count("*").alias("held")), "digits")
            both = dealt.groupBy("chunk").cogroup(_starts(counts).groupBy("chunk"))
            rows = settle(both.applyInPandas(_placing(digit_bits, chunk_bits), schema), "sorted")
    # Without any digit to sort by, all rows are equal and only need places without gaps.
    return rows if any(ends[f"min_{k}"] != ends[f"max_{k}"] for k in keys) else _numbered(rows, chunk_bits)


def _before(rows: Column, window: Window) -> Column:
    return F.coalesce(F.sum(rows).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _starts(counts: DataFrame) -> DataFrame:
    """Where each chunk's rows of each digit begin: after all smaller digits and all earlier chunks."""
    digits = counts.groupBy("digit").agg(F.sum("held").alias("all"))  # 4,096 rows at most
    first = digits.select("digit", _before(F.col("all"), Window.orderBy("digit")).alias("first"))
    earlier = _before(F.col("held"), Window.partitionBy("digit").orderBy("chunk"))
    return counts.join(F.broadcast(first), "digit").select("digit", "chunk", (F.col("first") + earlier).alias("start"))


def _numbered(rows: DataFrame, chunk_bits: int) -> DataFrame:
    chunks = rows.groupBy(F.shiftright("place", chunk_bits).alias("chunk")).agg(F.count("*").alias("held"))
    first = chunks.select("chunk", _before(F.col("held"), Window.orderBy("chunk")).alias("first"))
    placed = rows.withColumn("chunk", F.shiftright("place", chunk_bits)).join(first, "chunk")
    return placed.withColumn("place", F.col("first") + F.col("place") % 2**chunk_bits).drop("chunk", "first")


def draw(scores: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank`` to what :func:`importance` returns: 1 for the highest score, NULL for rows not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down.
    Ties go to smaller ids, and rows without an id come last among them.

    Only rows that can be drawn are sorted: a count of scores by value range tells where the
    draw must end.
    """
    scores = settle(scores.withColumn("row", F.monotonically_increasing_id()), "scores")
    fit = scores.where(F.col("n_words") >= min_words)
    n, best, worst, last = fit.agg(F.count("*"), F.max("score"), F.min("score"), F.max("doc_id")).first()
    wanted = percent * n // 100
    if not wanted:
        return scores.drop("row").withColumn("rank", F.lit(None).cast("long"))
    below = F.lit(best) - F.col("score")
    step = (best - worst) // 2**DIGIT + 1
    held = {r["range"]: r["count"] for r in fit.groupBy(F.floor(below / step).alias("range")).count().collect()}
    taken = itertools.accumulate(held.get(i, 0) for i in range(2**DIGIT))
    ranges = next(i for i, rows in enumerate(taken) if rows >= wanted) + 1
    near = fit.where(below < ranges * step).select(
        "row", below.alias("below"), F.coalesce("doc_id", F.lit((last or 0) + 1)).alias("id")
    )
    ranks = radix_sorted(near, "below", "id").where(F.col("place") < wanted)
    ranks = ranks.select("row", (F.col("place") + 1).alias("rank"))
    return scores.join(settle(ranks, "ranks"), "row", "left").drop("row")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """The drawn documents themselves, with the columns of ``docs``; rows that share an id go together."""
    drawn = draw(importance(docs, target, seed), percent).where("rank is not null").select("doc_id")
    return docs.join(settle(drawn.distinct(), "drawn"), "doc_id", "left_semi").select(docs.columns)
