"""Find groups of documents that share most of their wording.

Two documents are linked if the sets of their five-word shingles have a Jaccard similarity
of 0.75 or more; linked documents form groups.  The steps:

1. **Sketch.**  Each shingle set becomes a SetSketch: 128 registers, each holding the
   smallest of the set's hashes on an exponentially spaced scale.  Documents with equal
   sets go on as one.
2. **Band.**  Sketches are cut into 32 bands of 4 registers.  Two sets that are linked
   share a band in all but 5 of a million cases.  Only bands that several sets hold go on.
3. **Estimate.**  Within a band the likelihood of the registers, given both sets' sizes,
   tells which pairs could reach the similarity.  Such pairs connect sets to candidate groups.
4. **Verify.**  The full sets of each candidate group are read again and compared exactly.
5. **Group.**  Verified links join into connected components.

A band or group of many sets is compared in blocks of bounded size, which many tasks share.
Each block returns one link per document at most, not its pairs, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shared import settle, slices

SHINGLE_WORDS = 5
#: Sets are linked if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
REGISTERS, BAND = 128, 4
#: Scale of the registers: base and rate of the exponential hashes, and the highest value.
BASE, RATE, HIGHEST = 1.001, 20.0, 2**16 - 1
#: Pairs are verified if their most likely similarity is at least this, four standard errors below the limit.
PLAUSIBLE = 0.6
#: Sets, and shingles in them, that one half of a block holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1_000_000
#: Rows of sketches, and shingles, that one Python group handles on average.
GROUP_ROWS, GROUP_SHINGLES = 2_000, 1_000_000
#: Up to this many ids (8 bytes each) are sent to all executors instead of shuffling texts to them.
BROADCAST_IDS = 2_000_000

_rng = np.random.default_rng(20240229)
_TIMES = _rng.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles.

    A to Z count as lower case.  A shorter text is one shingle, a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i : i + n]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: the minimum of its hashes per register, on a truncated exponential scale.

    The register-wise maximum of two sketches is the sketch of the union.
    """
    lowest = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 1024):
        np.minimum(lowest, (_TIMES[:, None] * hashes[i : i + 1024] + _PLUS[:, None]).min(axis=1), out=lowest)
    smallest = -np.log1p(-np.minimum((lowest.astype(np.float64) + 0.5) * 2.0**-64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def plausible(registers: np.ndarray, sizes: np.ndarray, limit: float = PLAUSIBLE) -> np.ndarray:
    """Which pairs of sketches have their most likely similarity at ``limit`` or above (a square matrix).

    With u and v the sizes' shares, a register is higher in the first set with probability
    u - vJ, in the second with v - uJ, and equal with J.  This likelihood is concave in J, so
    its maximum lies at or above ``limit`` if its slope there is not negative.
    """
    n = len(registers)
    higher = np.empty((n, n), np.float32)
    for i in range(n):
        higher[i] = (registers[i] > registers).sum(axis=1)
    equal = REGISTERS - higher - higher.T
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    first, second = share - share.T * limit, share.T - share * limit
    possible = (first > 0) & (second > 0)
    slope = equal / limit
    slope -= higher * share.T / np.where(possible, first, 1)
    slope -= higher.T * share / np.where(possible, second, 1)
    fits = 100 * np.minimum(sizes[:, None], sizes[None, :]) >= SIMILAR * np.maximum(sizes[:, None], sizes[None, :])
    return possible & fits & (slope >= 0)


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets are linked, by their exact intersections (a square matrix)."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    held = np.diff(np.r_[starts, len(values)])
    column = np.repeat(np.cumsum(held > 1) - 1, held)
    shared = np.repeat(held > 1, held)
    column, owners = column[shared], owners[shared]
    common = np.zeros((n, n), np.int64)
    width = 4096  # columns at a time: a count stays exact in float32
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [at, at + width])
        held_by = np.zeros((n, width), np.float32)
        held_by[owners[i:j], column[i:j] - at] = 1
        common += (held_by @ held_by.T).astype(np.int64)
    return 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected to."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            label[i], ahead = i, [i]
            while ahead:
                new = np.flatnonzero(linked[ahead.pop()] & (label < 0))
                label[new] = i
                ahead += new.tolist()
    return label


def _blocks(group: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The blocks of a group, each in order of ``doc_id``."""
    group = group.sort_values(["block", "doc_id"], ignore_index=True)
    keys = group["block"].to_numpy()
    ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True]) + 1
    for start, end in zip(np.r_[0, ends[:-1]], ends):
        yield group.iloc[start:end]


def _links(group: pd.DataFrame, linked: Callable[[pd.DataFrame], np.ndarray]) -> pd.DataFrame:
    """Link each set of a block to the smallest id that it is connected to there."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in _blocks(group):
        ids, label = block["doc_id"].to_numpy(), _lowest_linked(linked(block))
        moved = label != np.arange(len(ids))
        a.append(ids[moved])
        b.append(ids[label[moved]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _plausible_links(group: pd.DataFrame) -> pd.DataFrame:
    def linked(block: pd.DataFrame) -> np.ndarray:
        return plausible(np.stack(block["registers"].to_numpy()).view(np.uint16), block["n_shingles"].to_numpy(np.float64))

    return _links(group, linked)


def _verified_links(group: pd.DataFrame) -> pd.DataFrame:
    return _links(group, lambda block: similar([np.frombuffer(s, np.uint64) for s in block["shingles"]]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, names, registers = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            registers.append(sketch(found).view(np.int64) if len(found) else None)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(registers, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_name", "registers"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(text).tobytes() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _parts() -> Column:
    """Into how many parts to cut what ``sets`` sets with ``shingles`` shingles share."""
    return F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("parts")


def _dealt(members: DataFrame, *key: str) -> DataFrame:
    """Deal the sets that share ``key`` into blocks: ``doc_id`` and ``block``.

    Each pair of the key's ``parts`` is a block, which also compares the sets within each part.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("part"))
    )
    blocks = members.withColumn("part", part).select("*", F.explode(others).alias("other"))
    return blocks.select(
        "doc_id", F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("block")
    )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Sets that plausible pairs connect: ``doc_id`` and ``component``."""
    bands = sets.select("doc_id", "n_shingles", F.posexplode("registers").alias("band", "value"))
    held = (
        bands.groupBy("band", "value")
        .agg(
            F.count("*").alias("sets"),
            F.sum("n_shingles").alias("shingles"),
            F.min("doc_id").alias("lowest"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        .where("sets > 1")
    )
    # Bands that hold the same sets need one comparison.
    once = held.groupBy("sets", "shingles", "lowest", "members").agg(F.min(F.struct("band", "value")).alias("key"))
    once = settle(once.select("key.band", "key.value", _parts()), "bands")
    blocks = settle(_dealt(bands.join(once, ["band", "value"]), "band", "value"), "blocks")
    groups = blocks.count() // GROUP_ROWS + 1
    links = (
        blocks.join(sets, "doc_id")
        .groupBy(F.pmod("block", F.lit(groups)).alias("group"))
        .applyInPandas(_plausible_links, "a long, b long")
    )
    return components(links).withColumnRenamed("node", "doc_id")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group near copies: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, a row per input row.

    ``component_id`` is the smallest id that a document is linked to, directly or through
    others, itself included; the document of that id is ``kept``.

    NULL, empty and blank texts are linked with nothing.  A row without an id is linked
    with nothing either; it has no component and is kept.  Rows that share an id are one
    document and stay or go together.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = settle(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_name binary, registers array<long>"), "sketches"
    )
    first = F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first")
    named = sketched.where("set_name is not null and doc_id is not null")
    copies = settle(named.groupBy("set_name").agg(first).select("set_name", "first.*"), "sets")

    candidates = settle(
        _candidate_groups(copies.drop("set_name")).join(copies.select("doc_id", "n_shingles"), "doc_id"), "candidates"
    )
    wanted = candidates.select("doc_id")
    if candidates.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles binary")
    sizes = candidates.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    sizes = settle(sizes.select("*", _parts()), "sizes")
    repeats = F.greatest(F.col("parts") - 1, F.lit(1))  # a set takes part in a block with each other part
    rows, held = sizes.agg(F.sum(F.col("sets") * repeats), F.sum(F.col("shingles") * repeats)).first()
    groups = max((rows or 0) // GROUP_ROWS, (held or 0) // GROUP_SHINGLES) + 1
    links = (
        _dealt(candidates.join(sizes.select("component", "parts"), "component"), "component")
        .join(sets, "doc_id")
        .groupBy(F.pmod("block", F.lit(groups)).alias("group"))
        .applyInPandas(_verified_links, "a long, b long")
    )
    labels = settle(components(links), "components")
    grouped = copies.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        F.col("set_name").alias("name"), F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.join(settle(grouped, "groups"), F.col("set_name") == F.col("name"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The input without the near copies of documents that stay; see :func:`near_duplicates`."""
    surplus = settle(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "surplus")
    return docs.join(F.broadcast(surplus) if surplus.count() <= BROADCAST_IDS else surplus, "doc_id", "left_anti").select(docs.columns)
