"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A text is split into pieces by the vocabulary's pattern, and each piece into bytes.  The
ranks of all adjacent pairs lie in one short array.  The lowest rank is looked up again and
again; its pair becomes one part, the boundary between them goes, and only the ranks beside
it are looked up anew.  Pieces too long for such scans keep their ranks in a heap.  Each
worker remembers the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import slices

#: The byte-level pattern: English endings; letters, digits or other signs with one space before them; white space.
#: White space is Unicode's property: Python's own ``\s`` also has four control characters.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces of more bytes than this keep their ranks in a heap.
LONG_PIECE = 256
#: Pieces that a worker remembers.
REMEMBERED = 200_000
_NONE = 1 << 60


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the others follow from 256 upwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary, read from the text of its JSON file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        signs, ids = _byte_signs(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = token.encode() if token in self.added else bytes(signs[c] for c in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()
        self.first = [0] * 256
        for sign, b in signs.items():
            self.first[b] = ids[sign]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks: list[dict[int, int]] = [{} for _ in self.bytes_of]  # by first part, then by second
        for rank, (a, b) in enumerate(pairs):
            self.ranks[ids[a]][ids[b]] = rank
        self.joined = [ids[a + b] for a, b in pairs]
        self._pieces = regex.compile(PATTERN)
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, longest_first))) if self.added else None
        self._known = _Pieces(self)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        parts, ranks_of = [self.first[b] for b in piece], self.ranks
        if len(parts) > LONG_PIECE:
            return self._merge_long(parts)
        ranks = [ranks_of[a].get(b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != _NONE:
            i = ranks.index(low)
            parts[i] = made = self.joined[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = ranks_of[parts[i - 1]].get(made, _NONE)
            if i < len(ranks):
                ranks[i] = ranks_of[made].get(parts[i + 1], _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """As :meth:`merge`, in time that grows little faster than the piece."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (rank := self.ranks[a].get(b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or self.ranks[parts[i]].get(parts[j]) != rank:
                continue  # one of the two has been joined to another part since
            parts[i], parts[j], after[i] = self.joined[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := self.ranks[parts[left]].get(parts[right])) is not None:
                    heapq.heappush(heap, (found, left))
        return [p for p in parts if p >= 0]

    def _plain(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self._known.__getitem__, self._pieces.findall(text)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.  Added tokens written in the text get their own ids."""
        ids: list[int] = []
        at = 0
        for m in self._added.finditer(text) if self._added else ():
            ids += self._plain(text[at : m.start()])
            ids.append(self.added[m.group()])
            at = m.end()
        ids += self._plain(text[at:])
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class _Pieces(dict):
    """Token ids of pieces, worked out when first met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merge = vocabulary.merge

    def __missing__(self, piece: str) -> list[int]:
        found = self._merge(piece.encode())
        if len(piece) <= LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(text: str) -> Vocabulary:
    """The vocabulary of this worker, built once."""
    key = hash(text)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(text)
    return _loaded[key]


def _file_text(df: DataFrame, path: str) -> object:
    """Broadcast the vocabulary file, which has a fixed size whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode whole texts with the vocabulary file at the path ``vocabulary``.

    Returns ``doc_id`` and ``token_ids`` (array of int), one row per input row.  A NULL
    text is taken as empty and gives no tokens; NULL and repeated ids pass through.
    """
    shared = _file_text(docs, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(shared.value)
        for batch in slices(batches):
            ids = [np.array(vocab.encode(t.as_py() or ""), np.int32) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "token_ids"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text)).mapInArrow(encoded, f"doc_id {kind}, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Turn ``token_ids`` back into ``text``; the other columns stay.  NULL ids give an empty text."""
    shared = _file_text(encoded, vocabulary)
    kept = [c for c in encoded.columns if c != "text"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(shared.value)
        for batch in slices(batches):
            # Row by row: as Python numbers, the ids of a whole batch would take ten times their size.
            texts = [vocab.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, "text"])

    schema = encoded.select(*kept).schema.add("text", "string")
    return encoded.select(*kept).mapInArrow(decoded, schema)
