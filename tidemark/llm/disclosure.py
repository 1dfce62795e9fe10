"""Find personal data and credentials, and the words that give them away.

Patterns find mail addresses, network addresses, card numbers, phone numbers, and passwords
and keys.  Removing them may not be enough: a name that only comes in texts with one address
still tells whose it is.  The corpus shows such words.  With p the share of documents that
hold something,

    disclosure(word, entity) = log(p(both) / (p(word) p(entity))) / log(1 / p(entity))

is 1 if the word never comes without the entity, and 0 if the two have nothing to do with
each other.  A word that discloses an entity beyond a threshold is marked wherever it stands,
also in texts without the entity.

Words are counted over whole documents.  Copies of a text count as one, and a word must meet
its entity more often than chance explains, given how many pairs there are.
"""

from __future__ import annotations

import bisect
import itertools
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.copies import copy_weights
from tidemark.llm.shared import settle, slices

#: Kinds of personal data, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "term")
#: Disclosure from which a word is marked.
THRESHOLD = 0.9
#: Documents in which word and entity must meet; copies of a text are one.
MIN_DOCS = 3
#: Pairs of word and entity that may pass by chance, over the whole corpus.
BY_CHANCE = 0.01
#: Up to this many words (8 bytes each) are sent to all executors instead of shuffling the corpus's words.
BROADCAST_WORDS = 2_000_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED = re.compile(
    r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?[ \t]*[:=][ \t]*[\"']?([^\s\"',;]{8,})"
)
_KEY_ID = re.compile(r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])")  # access keys of a cloud account
_OTHER = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^ \t-\r]+")
_EDGES = "\"'.,;:!?()[]{}<>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from the ``@`` on and then extended to the left, so that plain words cost nothing."""
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _secrets(text: str) -> set[tuple[int, int]]:
    """Values given to a password, token or key, if they hold letters and digits, and access key ids."""
    assigned = {m.span(1) for m in _ASSIGNED.finditer(text) if not m[1].isalpha() and any(map(str.isalpha, m[1]))}
    return assigned | {m.span() for m in _KEY_ID.finditer(text)}


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of the personal data in a text, in order."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _OTHER.sub("", m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_OTHER.sub("", m.group())) <= 15:
            spans.append(("phone", *m.span()))
    spans += [("secret", *span) for span in _secrets(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def words_outside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match[str]]:
    """The words of a text that share no character with ``spans``, which are in order of their start."""
    begun, ended = [s for _, s, _ in spans], list(itertools.accumulate((e for *_, e in spans), max))
    for m in _WORD.finditer(text):
        before = bisect.bisect_left(begun, m.end())
        if not before or ended[before - 1] <= m.start():
            yield m


def _word_name(word: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(word, F.lit(_EDGES))))


def _word_names(text: str) -> Column:
    """Names of the distinct words in a column of texts."""
    return F.array_distinct(F.transform(F.split(text, r"[\x20\x09-\x0D]+"), _word_name))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32())]))
_SPANS_SQL = "array<struct<start:int,place:int,end:int>>"


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's spans and entities; if it has any, also its other words."""
    for batch in slices(batches):
        spans, entities, rest = [], [], []
        for text in batch.column("text").to_pylist():
            here = personal_data(text or "")
            spans.append([{"start": start, "place": KINDS.index(kind), "end": end} for kind, start, end in here])
            entities.append(sorted({f"{kind}:{text[start:end].lower()}" for kind, start, end in here}))
            rest.append(" ".join(m.group() for m in words_outside(text, here)) if here else None)
        columns = [pa.array(spans, _SPANS), pa.array(entities, pa.list_(pa.string())), pa.array(rest, pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), *columns], ["doc_id", "row", "spans", "entities", "rest"]
        )


def _disclosing(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Names of the words that disclose an entity: ``word``."""
    unit = 1_000_000  # documents are summed in millionths, so that the order of rows does not matter
    holders = found.where(F.size("entities") > 0).groupBy("row")
    holders = holders.agg(F.first("entities").alias("entities"), F.first("rest").alias("rest"), F.count("*").alias("times"))
    copies = copy_weights(found.select(F.lit(0).alias("part"), F.col("row").alias("name"), F.col("rest").alias("text")))
    weight = F.round(F.coalesce("weight", F.lit(1.0)) * unit).cast("long").alias("weight")
    holders = settle(
        holders.join(copies, F.col("row") == F.col("name"), "left").select(
            "row", "entities", _word_names("rest").alias("words"), "times", weight
        ),
        "holders",
    )
    documents = F.sum("weight")
    of_entity = holders.select("row", F.explode("entities").alias("entity"), "weight")
    entities = settle(of_entity.groupBy("entity").agg(documents.alias("with_entity")).where(F.col("with_entity") >= MIN_DOCS * unit), "entities")
    words = holders.select(F.explode("words").alias("word"), "times", "weight").where(F.col("word") != _word_name(F.lit("")))
    words = settle(words.groupBy("word").agg(documents.alias("inside"), F.sum("times").alias("times")).where(F.col("inside") >= MIN_DOCS * unit), "words")

    shared = of_entity.join(entities, "entity", "left_semi").groupBy("row").agg(F.collect_list("entity").alias("entities"))
    pairs = (
        holders.select("row", "words", "weight")
        .join(shared, "row")
        .select(F.explode("words").alias("word"), "entities", "weight")
        .join(words.select("word"), "word", "left_semi")
        .select("word", F.explode("entities").alias("entity"), "weight")
        .groupBy("entity", "word")
        .agg(documents.alias("both"))
        .where(F.col("both") >= MIN_DOCS * unit)
    )
    pairs = settle(pairs, "pairs")
    wanted = settle(pairs.select("word").distinct(), "pair-words")
    everywhere = docs.select(F.explode(_word_names("text")).alias("word")).join(_sent(wanted), "word", "left_semi")
    everywhere = everywhere.groupBy("word").agg(F.count("*").alias("documents"))

    rows, weights = holders.agg(F.sum("times"), documents).first()
    n = F.lit(float((docs.count() - (rows or 0)) * unit + (weights or 0)))
    tests = max(1, entities.count() * words.count())
    # A double, as the product of two sums in millionths outgrows a long.
    with_word = ((F.col("documents") - F.col("times")) * unit + F.col("inside")).cast("double")
    told = F.log(n * F.col("both") / (with_word * F.col("with_entity")))
    rarity = F.log(n / F.col("with_entity"))
    return (
        pairs.join(everywhere, "word")
        .join(words, "word")
        .join(entities, "entity")
        .where((F.try_divide(told, rarity) >= THRESHOLD) & (F.col("both") / unit * rarity >= F.log(F.lit(tests / BY_CHANCE))))
        .select("word")
        .distinct()
    )


def _sent(words: DataFrame) -> DataFrame:
    """A written table of word names, sent to all executors if it is small enough."""
    return F.broadcast(words) if words.count() <= BROADCAST_WORDS else words


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the words listed with a text stand in it, outside its personal data."""
    for batch in slices(batches):
        terms = []
        for text, listed in zip(batch.column("text").to_pylist(), batch.column("words").to_pylist()):
            marked, place = set(listed), KINDS.index("term")
            found = (m.span() for m in words_outside(text, personal_data(text)) if m.group() in marked)
            terms.append([{"start": start, "place": place, "end": end} for start, end in found])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(terms, _SPANS)], ["row", "terms"])


def _row_name() -> Column:
    return F.xxhash64("doc_id", "text")


def _marked(docs: DataFrame) -> DataFrame:
    """What :func:`find` returns, with the name of each row."""
    rows = docs.select("doc_id", _row_name().alias("row"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row long, spans {_SPANS_SQL}, entities array<string>, rest string"
    hashed = F.transform("entities", lambda entity: F.xxhash64(entity))
    found = settle(rows.mapInArrow(_found, schema).withColumn("entities", hashed), "personal-data")
    telling = settle(_disclosing(found, docs), "disclosing")
    word = F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("as_written")
    holding = (
        rows.select("row", word)
        .withColumn("word", _word_name(F.col("as_written")))
        .join(_sent(telling), "word", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("as_written").alias("words"))
    )
    texts = rows.select("row", "text").join(settle(holding, "holding"), "row")
    terms = texts.mapInArrow(_terms, f"row long, terms {_SPANS_SQL}").groupBy("row").agg(F.first("terms").alias("terms"))
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms")))
    names = F.array(*map(F.lit, KINDS))
    return found.join(settle(terms, "terms"), "row", "left").select(
        "doc_id",
        "row",
        F.transform(
            every, lambda s: F.struct(F.get(names, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        ).alias("spans"),
    )


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every text: ``doc_id`` and ``spans`` (array of kind, start, end), a row per input row.

    Spans come in order of their start; those of kind ``term`` are disclosing words.  NULL and
    empty texts have none.  Equal rows get equal spans, and rows that lack an id or share one
    are told apart by their text.
    """
    return _marked(docs).select("doc_id", "spans")


def replaced(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one, of the first's kind."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def _replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("doc").field("text").to_pylist()
        texts = [t and replaced(t, spans or []) for t, spans in zip(texts, batch.column("spans").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace all that :func:`find` marks, personal data and disclosing words, by its kind, as in ``[email]``.

    Returns ``doc`` (the whole input row as a struct, so that no column name clashes) and
    ``text`` (the whole text after replacement).  Every row stays; a NULL text stays NULL.
    """
    spans = settle(_marked(docs).where(F.size("spans") > 0).groupBy("row").agg(F.first("spans").alias("spans")), "spans")
    rows = docs.select(F.struct("*").alias("doc"), _row_name().alias("row")).join(spans, "row", "left").select("doc", "spans")
    return rows.mapInArrow(_replaced, T.StructType([rows.schema["doc"]]).add("text", "string"))
