"""Corpus jobs over a data set folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    disclosure,
    filter_audit,
    line_dedup,
    mixing,
    multi_index,
    near_dup,
    repetition,
    resampling,
    sharding,
    toxicity,
    url_filter,
    vector_search,
)
from tidemark.llm.shared import settle


#: Addresses that are always taken or left out; others are judged by what these teach.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(doc_id: str) -> Column:
    """A fifth of all ids, chosen by their checksum."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both tell whether two runs or tools agree."""
    tokens = bpe.encode(_table(spark, folder, "documents"), vocabulary_file())
    back = bpe.decode(tokens, vocabulary_file())
    return back.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    cleaned = line_dedup.drop_boilerplate(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc.doc_id", "doc.source", "text", "n_lines", "n_dropped")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_dup.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, in a shuffled order."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    dealt = sharding.shard(rows, 8, F.col("doc_id"), F.col("text_crc32"), F.col("size"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity.  A fifth of the ids is held out from fitting, to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~_held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc.doc_id", _held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector among all others, in steps of 1/256 per component.

    Components beyond a million count as a million, so that scores fit a long.
    """

    def steps(x: Column) -> Column:
        return F.floor(256 * F.greatest(F.lit(-1e6), F.least(F.lit(1e6), x.cast("double"))))

    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    vectors = _table(spark, folder, "embeddings").where(sound).select("vec_id", F.transform("embedding", steps).alias("vector"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their address."""
    judged = url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "labelled", "learned", "held_out")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, and where it stands, with the words that disclose it."""

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: ~s["kind"].isin("secret", "term"))
    return disclosure.find(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *map(counted, ("email", "ip", "card", "phone")),
        F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        *map(counted, ("secret", "term")),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules on length and repetition, with what they measure."""
    return repetition.repetition(_table(spark, folder, "documents").select("doc_id", "text")).select("doc.doc_id", *repetition.COLUMNS)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn by it."""
    scores = resampling.importance(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return resampling.draw(scores).select("doc_id", "n_features", "weight", "score", "rank")


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others by cosine for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return multi_index.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in every order of applying them.

    A: short texts; B: repeated words; C: many capitals; D: signs of markup and code;
    E: texts that a smaller id has already.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    docs = _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("part"), text.alias("text"))
    judged = docs.withColumn("words", words).select(
        "doc_id",
        "part",
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
    )
    labels = _table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = filter_audit.mark_repeats(settle(judged, "filters"), "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.audit(marked, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
