"""Count texts that are copies of one another as one.

Counts over texts mislead where one text was copied many times.  Here each text gets a
weight: 1 if it stands alone, and about 1/n if n texts share most of its wording.

A text's sketch holds the lowest hashes of its three-word shingles.  Copies with a few changed
words have most of their sketches in common.  Only the hashes that several texts hold are
followed up, so no pair of texts is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Hashes in a sketch.
SKETCH = 64
#: A text is a copy if others hold at least this share of its sketch.
SHARED = 2 / 3


def copy_weights(texts: DataFrame) -> DataFrame:
    """Weights of the texts that have copies: ``name`` and ``weight``.  All others weigh 1.

    ``texts`` has ``part``, ``name`` (long) and ``text``.  Only texts of one part are compared,
    and rows that share a name are one text.  NULL and blank texts have no copies.
    """
    words = F.transform(F.split(F.lower(F.trim("text")), r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))

    def shingles(hashes: Column) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    # The outer array has one element, so that a text is split once and not again for each word.
    every = F.flatten(F.transform(F.array(words), shingles))
    lowest = texts.where("trim(text) != ''").select(
        "part", "name", F.slice(F.sort_array(F.array_distinct(every)), 1, SKETCH).alias("lowest")
    )
    held = settle(
        lowest.select("name", F.size("lowest").alias("size"), F.explode("lowest").alias("hash"), "part")
        .select("name", "size", F.xxhash64("part", "hash").alias("hash"))
        .distinct(),
        "sketches",
    )
    common = settle(held.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1"), "common-hashes")
    needed = F.ceil(F.col("size") * SHARED).cast("int")
    return (
        held.join(common, "hash")
        .groupBy("name", "size")
        .agg(F.sort_array(F.collect_list("texts"), asc=False).alias("texts"))
        .where(F.size("texts") >= needed)
        .select("name", (1 / F.get("texts", needed - 1)).alias("weight"))
    )
