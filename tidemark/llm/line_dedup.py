"""Drop the lines that a site repeats on many of its pages.

Menus, notices and footers stand on many of a site's pages; sentences do not.  Each line's
share is the number of the site's pages that hold it over the number of all its pages.
Different pages may share a short line by chance, but hardly a long one, so the share that
a line may have is ``max_share`` for the shortest lines and falls with length, for a sentence
down to ``SENTENCE_SHARE``.  A whole passage is never shared by chance, so its share may fall
further.  Lines above their share are removed wherever the site has them.  Copies of a page
count as one page, or else the lines of a page that was copied often would all go.

Only hashes of lines are counted and shuffled, and only pages that lose a line are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.copies import copy_weights
from tidemark.llm.shared import settle

#: A line on a larger share of a site's pages is boilerplate.  This is the bound for the shortest lines.
MAX_SHARE = 0.02
#: The bound halves with every so many characters, as different pages hardly share long lines by chance.
HALVING = 5
#: The bound does not fall below this for a line shorter than ``PASSAGE`` characters: a sentence may be quoted.
SENTENCE_SHARE = 0.001
PASSAGE = 200
#: A line on fewer pages than this stays: on a small site a few copies of a page are no boilerplate.
MIN_PAGES = 5

#: Up to this many names of dropped lines (8 bytes each) are sent to all executors; beyond it the texts are shuffled once.
BROADCAST_LINES = 4_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_name(line: Column) -> Column:
    """A line's name within its site; blanks around it do not matter."""
    return F.xxhash64("site", F.trim(line))


def allowed_share(length: Column, max_share: float) -> Column:
    """The share of a site's pages that may hold a line of this length."""
    falling = max_share * F.pow(F.lit(0.5), length / HALVING)
    return F.when(length < PASSAGE, F.greatest(falling, F.lit(min(SENTENCE_SHARE, max_share)))).otherwise(falling)


def boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate of each page that has some: ``page`` and ``dropped`` (array of line names).

    ``pages`` has ``site`` and ``page`` (long) and ``text``; rows that share a ``page`` are one.
    A line repeated within one page counts once.  Blank lines never count.
    """
    weights = settle(copy_weights(pages.select(F.col("site").alias("part"), F.col("page").alias("name"), "text")), "copies")
    weights = weights.withColumnRenamed("name", "page")
    weight = F.sum(F.coalesce("weight", F.lit(1.0)))
    lines = settle(
        pages.select("site", "page", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), F.trim))).alias("line"))
        .where("line != ''")
        .select("site", "page", _line_name(F.col("line")).alias("line"), F.length("line").alias("length")),
        "lines",
    )
    holding = (
        lines.distinct()
        .join(weights, "page", "left")
        .groupBy("site", "line", "length")
        .agg(weight.alias("holding"))
        .where(F.col("holding") >= min_pages)
    )
    totals = pages.select("site", "page").distinct().join(weights, "page", "left").groupBy("site").agg(weight.alias("pages"))
    repeated = holding.join(totals, "site").where(F.col("holding") > F.col("pages") * allowed_share(F.col("length"), max_share))
    return (
        lines.join(settle(repeated.select("line"), "repeated-lines"), "line", "left_semi")
        .groupBy("page")
        .agg(F.collect_set("line").alias("dropped"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove each site's boilerplate lines from its texts.

    Returns ``doc`` (the whole input row as a struct, so that no column name clashes),
    ``text`` (what is left), ``n_lines`` and ``n_dropped``.

    Every row stays.  A NULL text stays NULL with no lines; a text made of boilerplate
    alone becomes empty.  Rows with a NULL site form one site.
    """
    rows = docs.select(F.struct("*").alias("doc")).withColumn("site", F.xxhash64(f"doc.{site}"))
    rows = rows.withColumn("page", F.xxhash64("site", "doc.text"))
    found = settle(boilerplate(rows.select("site", "page", "doc.text"), max_share, min_pages), "boilerplate")
    few = (found.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= BROADCAST_LINES
    lines = _lines(F.col("doc.text"))
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("dropped", _line_name(line)))
    )
    return (
        rows.join(F.broadcast(found) if few else found, "page", "left")
        .select("doc", lines.alias("lines"), kept.alias("kept"))
        .select(
            "doc",
            F.when(F.size("kept") == F.size("lines"), F.col("doc.text"))
            .otherwise(F.array_join("kept", "\n"))
            .alias("text"),
            F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
