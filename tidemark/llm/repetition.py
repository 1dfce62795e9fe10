"""Quality rules that find texts which repeat themselves.

Hashes of a text's words are combined into rolling hashes of word sequences.  Sequences
whose hash comes back mark the words they cover, and the share of the text's characters
under such marks is its coverage.  Long sequences may cover less than short ones before a
text is rejected.  Repeated lines are measured in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest share of a text's word characters that repeated sequences of so many words may cover.
COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in repeated lines.
LINE_COVERAGE = 0.20
MIN_WORDS = 50
#: Largest share of words, in percent, within three-word windows that a text holds more than once.
MAX_REPEAT_WORDS = 50
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\r\v\f"
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Measures:
    """What one text measures.  ``coverage`` is the share of characters per sequence length."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_coverage: float
    coverage: dict[int, float]

    @property
    def base_failed(self) -> bool:
        """Too short, or too many repeated windows of three words."""
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEAT_WORDS * self.n_words

    @property
    def kept(self) -> bool:
        return (
            not self.base_failed
            and self.line_coverage <= LINE_COVERAGE
            and all(self.coverage[n] <= limit for n, limit in COVERAGE.items())
        )


def _covered(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a sequence of ``n`` words that the text holds more than once."""
    count = len(hashes) - n + 1
    marked = np.zeros(len(hashes), bool)
    if count > 1:
        rolling = np.zeros(count, np.uint64)
        for i in range(n):
            rolling = rolling * _STEP + hashes[i : i + count]
        order = np.argsort(rolling)
        same = rolling[order[1:]] == rolling[order[:-1]]
        again = np.zeros(count, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        for i in range(n):
            marked[i : i + count] |= again
    return marked


def measure(text: str | None) -> Measures:
    """Measure a whole text.  Words lie between spaces and the control characters from tab to carriage return."""
    text = text or ""
    words = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    word_chars = len(text) - sum(map(text.count, _BLANKS))
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    seen: set[str] = set()
    repeated = [line for line in lines if line in seen or seen.add(line)]
    triples = _covered(hashes, 3)
    coverage = dict.fromkeys(COVERAGE, 0.0)
    if triples.any():
        chars = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        for n in COVERAGE:
            marked = _covered(hashes, n)
            if not marked.any():
                break  # a longer sequence that comes back holds a shorter one that does
            coverage[n] = float(chars[marked].sum() / word_chars)
    return Measures(
        n_words=len(words),
        word_chars=word_chars,
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(repeated),
        n_repeat_words=int(triples.sum()),
        line_coverage=sum(map(len, repeated)) / max(1, len(text)),
        coverage=coverage,
    )


_SCHEMA = (
    T.StructType()
    .add("n_words", "long")
    .add("word_chars", "long")
    .add("n_symbols", "long")
    .add("n_dup_lines", "long")
    .add("n_repeat_words", "long")
    .add("base_failed", "boolean")
    .add("kept", "boolean")
    .add("line_coverage", "double")
    .add("coverage", T.ArrayType(T.DoubleType()))
)
COLUMNS = _SCHEMA.names


def repetition(docs: DataFrame) -> DataFrame:
    """Measure and judge every text: ``doc`` (the whole input row as a struct) and the columns of the rules.

    ``coverage`` lists the shares for the sequence lengths in ``COVERAGE``.  A NULL, empty
    or blank text has no words and fails.  Repeated rows are judged one by one.
    """
    rows = docs.select(F.struct("*").alias("doc"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text) for text in batch.column(0).field("text").to_pylist()]
            plain = [pa.array([getattr(m, name) for m in found]) for name in _SCHEMA.names[:-1]]
            coverage = pa.array([list(m.coverage.values()) for m in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *plain, coverage], ["doc", *_SCHEMA.names])

    return rows.mapInArrow(judged, T.StructType([*rows.schema.fields, *_SCHEMA.fields]))
