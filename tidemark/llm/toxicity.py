"""Find toxic passages and score whole documents for toxicity.

A linear-chain conditional random field tags each word as toxic or not.  It sees the word,
its beginnings and its endings, and how tags follow each other, so a word near toxic ones
counts for more.  Labels exist for documents only.  Words that stand almost only in
documents labelled toxic are therefore taken as labelled toxic where such documents hold
them.

The words' marginal probabilities, from the forward-backward algorithm, add up to a
document's evidence, and a logistic curve fitted to labelled documents turns it into a
score.  The model is fitted on a bounded sample of labelled documents; tagging covers every
word of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import settle, slices

#: Labelled documents of either class that a model is fitted on.
MAX_DOCS = 4_000
#: Words in a chain; longer texts are tagged in stretches of this length.
STRETCH = 64
#: Documents of the sample that must hold a feature before it gets a weight.
MIN_DOCS = 4
#: How far a feature's log odds must lie above even, after two standard errors, to label a word.
TELLING = 1.0
STEPS, BATCH, RATE, SHRINK = 150, 2_048, 0.1, 1e-4
#: Most features a word has.
FEATURES = 7
#: Words whose weights a worker remembers.
REMEMBERED = 300_000
_WORD = re.compile(r"\S+")
_EDGES = "\"'.,;:!?()[]{}|#$%&*<>"


def features(word: str) -> list[str]:
    """What the tagger sees of a word: itself, its beginnings and its endings, in lower case."""
    word = word.strip(_EDGES).lower()
    heads = [f"{word[:n]}-" for n in (3, 4, 5, 6) if len(word) > n]
    return [word, *heads, *[f"-{word[-n:]}" for n in (3, 4) if len(word) > n]]


def marginals(weights: np.ndarray, bias: float, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and the expected counts of the four tag changes.

    ``weights`` has a chain per row.  ``stay`` is the 2 by 2 matrix of transition scores.
    """
    odds = np.ascontiguousarray(np.exp(np.clip(weights + bias, -30, 30)).T)
    (cc, ct), (tc, tt) = np.exp(stay)  # c: clean, t: toxic
    ahead, behind = np.empty((2, *odds.shape)), np.ones((2, *odds.shape))
    clean, toxic = np.ones(len(weights)), np.ones(len(weights))
    for i, here in enumerate(odds):
        toxic = toxic * here
        total = clean + toxic
        clean, toxic = ahead[0, i], ahead[1, i] = clean / total, toxic / total
        clean, toxic = clean * cc + toxic * tc, clean * ct + toxic * tt
    for i in range(len(odds) - 1, 0, -1):
        clean, toxic = behind[0, i], behind[1, i] * odds[i]
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        behind[0, i - 1], behind[1, i - 1] = clean * cc + toxic * ct, clean * tc + toxic * tt
    both = ahead * behind
    after = behind[0, 1:], behind[1, 1:] * odds[1:]
    pairs = [ahead[a, :-1] * after[b] * m for a, b, m in ((0, 0, cc), (0, 1, ct), (1, 0, tc), (1, 1, tt))]
    total = sum(pairs)
    return (both[1] / (both[0] + both[1])).T, np.array([(p / total).sum() for p in pairs]).reshape(2, 2)


@dataclass
class Model:
    """A fitted tagger and the curve that turns its evidence into a score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    stay: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 0.0]))


class _Weights(dict):
    """Weights of whole words, worked out when first met."""

    def __init__(self, model: Model) -> None:
        self._of = model.weights.get

    def __missing__(self, word: str) -> float:
        weight = sum(self._of(f, 0.0) for f in features(word))
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


def _tagged(texts: list[str | None], model: Model, known: _Weights) -> list[np.ndarray]:
    """Each text's marginals, one per word between white space."""
    weights = [np.fromiter(map(known.__getitem__, words), np.float64, len(words)) for words in ((t or "").split() for t in texts)]
    rows = [-(-len(w) // STRETCH) for w in weights]
    chains = np.full((sum(rows), STRETCH), -30.0)
    at = 0
    for w, n in zip(weights, rows):
        chains[at : at + n].reshape(-1)[: len(w)] = w
        at += n
    toxic = np.concatenate([marginals(chains[i : i + 8192], model.bias, model.stay)[0] for i in range(0, len(chains), 8192)] or [chains])
    ends = np.cumsum([0, *rows])
    return [toxic[ends[i] : ends[i + 1]].reshape(-1)[: len(w)] for i, w in enumerate(weights)]


def _evidence(toxic: np.ndarray) -> tuple[float, float, float]:
    """Constant, strength and density of a document's toxic words."""
    total = float(toxic.sum())
    return 1.0, float(np.log1p(total)), total / (len(toxic) + 20.0) * 20.0


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Offsets of runs of words that are more likely toxic than not (code points, end exclusive)."""
    spans: list[dict[str, int]] = []
    if (toxic >= 0.5).any():
        last = -2
        for i, m in enumerate(_WORD.finditer(text)):
            if toxic[i] >= 0.5:
                if i == last + 1:
                    spans[-1]["end"] = m.end()
                else:
                    spans.append({"start": m.start(), "end": m.end()})
                last = i
    return spans


def _telling(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Which features mark a word as toxic, by the toxic and clean documents that hold them."""
    odds = np.log((toxic + 0.5) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals[0] + 1))
    return odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)) > TELLING


def _fit_tagger(toxic: np.ndarray, doc: np.ndarray, chains: np.ndarray, words: list[str]) -> Model:
    """Maximise the likelihood of the labelled words by gradient steps (Adam) on a batch of chains each.

    ``chains`` holds numbers of ``words``, or -1 after a chain's end; ``doc`` tells each
    chain's document, and ``toxic`` each document's label.
    """
    names: dict[str, int] = {}
    of_word = np.full((len(words) + 1, FEATURES), -1, np.int32)  # the last row stands for no word
    for i, word in enumerate(words):
        found = features(word)
        of_word[i, : len(found)] = [names.setdefault(f, len(names)) for f in found]
    held = np.zeros((2, len(names)), np.int32)
    for rows in np.split(np.arange(len(chains)), np.flatnonzero(np.diff(doc)) + 1):
        here = np.unique(of_word[np.unique(chains[rows])])
        held[toxic[doc[rows[0]]], here[here >= 0]] += 1
    common = held.sum(axis=0) >= MIN_DOCS
    telling = common & _telling(held[1], held[0], tuple(np.bincount(toxic, minlength=2)))
    marked = telling[of_word] & (of_word >= 0)
    number = np.where(common, np.cumsum(common), 0)  # 0 has no weight
    of_word, marked = np.where(of_word >= 0, number[of_word], 0), marked.any(axis=1)

    size = int(common.sum()) + 1
    w, bias, stay = np.zeros(size), -4.0, np.zeros((2, 2))
    slow, fast = np.zeros(size + 5), np.zeros(size + 5)
    rng = np.random.default_rng(1)
    for step in range(1, STEPS + 1):
        batch = rng.choice(len(chains), min(BATCH, len(chains)), replace=False)
        real, seen = chains[batch] >= 0, of_word[chains[batch]]
        tags = (marked[chains[batch]] & (toxic[doc[batch]] == 1)[:, None] & real).astype(np.int64)
        changes = np.bincount((2 * tags[:, :-1] + tags[:, 1:]).reshape(-1), minlength=4)  # a chain's unused end is clean
        found, expected = marginals(np.where(real, w[seen].sum(axis=2), -30.0), bias, stay)
        missing = np.where(real, tags - found, 0.0)
        slope = np.bincount(seen.reshape(-1), np.repeat(missing.reshape(-1), FEATURES), size) - SHRINK * len(batch) * w
        slope = np.r_[slope, missing.sum(), changes - expected.reshape(-1) - SHRINK * len(batch) * stay.reshape(-1)]
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2
        move = RATE * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
        w, bias, stay = w + move[:-5], bias + move[-5], stay + move[-4:].reshape(2, 2)
        w[0] = 0.0
    return Model({f: float(w[number[i]]) for f, i in names.items() if abs(w[number[i]]) > 1e-2}, float(bias), stay)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression by Newton steps; classes weigh as in all labels, of which ``share`` are toxic."""
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    curve = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (weight * (toxic - p)) - 0.1 * curve
        bend = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> Model:
    """Fit a model on the whole texts of up to ``max_docs`` documents of either class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    The sample is chosen by a hash of the id.  Labels that are NULL or belong to no document
    do not count.  If either class is missing, the model gives every document a low score.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model()
    of_class = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for c in (0, 1)]
    chosen = settle(of_class[0].union(of_class[1]), "labelled")
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null"), "labelled-texts")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = text.split()
                starts = range(0, len(words), STRETCH)
                ids += [doc_id] * len(starts)
                out += [words[i : i + STRETCH] for i in starts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.list_(pa.string()))], ["doc_id", "words"])

    rows = sample.mapInArrow(stretches, "doc_id long, words array<string>").join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    if len(rows["toxic"].unique()) < 2:
        return Model()
    _, first, doc = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    written = rows["words"].combine_chunks()
    coded = written.flatten().dictionary_encode()
    lengths = written.value_lengths().to_numpy()
    chains = np.full((len(rows), STRETCH), -1, np.int32)
    chains[np.arange(STRETCH) < lengths[:, None]] = coded.indices.to_numpy()
    toxic = rows["toxic"].to_numpy()[first]
    model = _fit_tagger(toxic, doc, chains, coded.dictionary.to_pylist())

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Weights(model)
        for batch in slices(batches):
            found = [_evidence(t) for t in _tagged(batch.column("text").to_pylist(), model, words)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.float64()))], ["toxic", "evidence"])

    seen = sample.mapInArrow(weighed, "toxic int, evidence array<double>").toPandas()
    share = counts[1] / sum(counts.values())
    model.curve = _fit_curve(np.stack(seen["evidence"].to_numpy()), seen["toxic"].to_numpy(), share)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every document and find its toxic passages.

    Returns ``doc`` (the whole input row as a struct, so that no column name clashes),
    ``score`` (0 to 1) and ``spans`` (array of ``start`` and ``end`` in code points).  A
    NULL, empty or blank text has no evidence and gets the lowest score.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Weights(shared.value)
        for batch in slices(batches):
            texts = batch.column(0).field("text").to_pylist()
            toxic = _tagged(texts, shared.value, words)
            evidence = np.array([_evidence(t) for t in toxic]).reshape(-1, 3) @ shared.value.curve
            spans = [_spans(text or "", t) for text, t in zip(texts, toxic)]
            columns = [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(evidence, -30, 30)))), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "score", "spans"])

    span = T.StructType().add("start", "integer").add("end", "integer")
    schema = T.StructType([*rows.schema.fields]).add("score", "double").add("spans", T.ArrayType(span))
    return rows.mapInArrow(scored, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
