"""Mix the sources of a corpus to target weights.

Sources weigh differently in a training mix than in the corpus.  :func:`source_targets`
shares the corpus's words among its sources by weight, with an upper limit on how often a
source may repeat.  :func:`mix` then repeats or thins out whole documents, each source at
its own rate: every document comes ``floor(rate)`` times, and once more with a probability
equal to the rate's fraction.  The draw hashes the document, so a rerun gives the same mix.

Only one row per source is shuffled and joined back; texts stay where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle, unit_hash, word_count

#: Weights dealt to the sources in order of their names, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: A source gives at most this many times its own words.
MAX_REPEATS = 3.0
#: Seeds that each source tries.
DRAWS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Share all words among the sources by weight.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  The result adds
    ``target``.  A source stops at ``max_repeats`` times its size, and what it leaves is
    shared by weight among the others.  That is one common level of words per unit of weight,
    except for the sources that stop below it; they are found in the order in which a
    rising level reaches their limits.

    Names are ordered by code point, a NULL source comes last.  The windows run over one
    small row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("stops_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    dealt = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    limited = (
        sizes.select("source", "source_size", dealt.alias("weight"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("stops_at", F.col("limit") / F.col("weight"))
    )
    stopped_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_rising = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn(
        "level", (F.sum("source_size").over(everywhere) - stopped_before) / still_rising
    ).withColumn("stops", F.col("level") > F.col("stops_at"))
    common = F.max(F.when(~F.col("stops"), F.col("level"))).over(everywhere)
    target = F.when(F.col("stops"), F.col("limit")).otherwise(F.least(F.col("limit"), common * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, draw: Column) -> Column:
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix(docs: DataFrame, seed: int = 0, **options: object) -> DataFrame:
    """Tell how often each document enters the mix.

    Returns ``doc`` (the whole input row as a struct, so that no column name clashes),
    ``size`` (its words), ``source_size``, ``target`` (both of its source) and ``copies``.
    ``options`` go to :func:`source_targets`.

    A source of few or very uneven documents can miss its target by chance.  So each source
    tries ``DRAWS`` seeds on its document sizes and keeps the one that comes nearest.

    NULL sources form one source.  NULL and empty texts count no words; they follow their
    source's rate, and a source without any words keeps each document once.  Equal rows
    share one draw.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    sized = rows.withColumn("size", word_count(F.col("doc.text"))).withColumn(
        "name", F.xxhash64("doc.doc_id", "doc.text")
    )
    sizes = settle(sized.select(F.col("doc.source").alias("source"), "name", "size"), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = settle(source_targets(totals, **options).withColumn("rate", rate), "mix-targets")

    seeds = [seed * DRAWS + i for i in range(DRAWS)]
    tried = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    missed = [
        F.abs(F.sum(F.col("size") * _copies(F.col("rate"), unit_hash(s, F.col("name")))) - F.first("target"))
        for s in seeds
    ]
    nearest = F.array_min(F.array(*[F.struct(m.alias("missed"), F.lit(s).alias("seed")) for m, s in zip(missed, seeds)]))
    chosen = settle(
        tried.groupBy("source")
        .agg(nearest["seed"].alias("seed"), *[F.first(c).alias(c) for c in ("source_size", "target", "rate")]),
        "mix-seeds",
    )
    return sized.join(chosen, F.col("doc.source").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", _copies(F.col("rate"), unit_hash(F.col("seed"), F.col("name"))).alias("copies")
    )


def mixed_documents(docs: DataFrame, seed: int = 0, **options: object) -> DataFrame:
    """The mix itself: the input's columns, each document as often as :func:`mix` says."""
    chosen = mix(docs, seed, **options).where("copies > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
