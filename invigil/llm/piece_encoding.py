"""SentencePiece ids of whole texts, found by backtracking instead of merging, and back to text.

A byte-pair encoding is the one sequence of pieces in which every two neighbours would come
out again if their joined text were merged anew. So a word is encoded by taking the longest
matching piece at each position, checking it against the piece before, and stepping back to
a shorter one where no piece fits; a bit for each failed position keeps it from being tried
again. Checks of neighbours are remembered, and so are words.

No piece of these models holds a space after another character, so texts are cut before
spaces. Line breaks and characters without a piece never merge; their bytes stand for them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from invigil.llm.token_counts import vocabulary_path
from invigil.sources.tables import read_table

#: Vocabulary file in the tokenizer folder.
VOCABULARY = "piece_bpe_32k.model"
#: Words, and pairs of neighbouring pieces, that a worker remembers before it starts afresh.
REMEMBERED = 700_000

_SPACE = "▁"  # how pieces write a space
_UNITS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


class PieceEncoder:
    """Encodes and decodes exactly as the sentencepiece library does with the given model."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = self.library
        plain = [i for i in range(len(pieces)) if not (pieces.IsControl(i) or pieces.IsUnknown(i) or pieces.IsByte(i))]
        self.ids = {pieces.IdToPiece(i): i for i in plain}
        self.texts = {i: s for s, i in self.ids.items()}
        self.ranks = {s: pieces.GetScore(i) for s, i in self.ids.items()}
        self.bytes = [pieces.PieceToId(f"<0x{b:02X}>") for b in range(256)]
        if any(_SPACE in s.lstrip(_SPACE) for s in self.ids) or self.library.encode("a b") != self.library.encode("a") + self.library.encode("b"):
            raise ValueError(f"{path} has pieces that span words")
        self.matches = ahocorasick.Automaton()
        self.sizes, self.shorter = [0] * len(pieces), [-1] * len(pieces)
        for s, i in self.ids.items():
            self.matches.add_word(s, (len(s), i))
            self.sizes[i] = len(s)
            # The next shorter piece that begins the same text: where stepping back goes on.
            self.shorter[i] = next((self.ids[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in self.ids), -1)
        self.matches.make_automaton()
        self.known = {s for s in self.ids if len(s) == 1}
        self._words: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain merging: join the neighbours whose piece ranks highest, leftmost first."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 1:
            joined = [ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((r for r in joined if r is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def merge_run(self, text: str) -> list[str]:
        """As ``merge``, for long texts: candidates wait in a heap, by rank, then place."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int]] = []

        def offer(at: int) -> None:
            joined = parts[at] + parts[after[at]]
            if joined in self.ranks:
                heappush(heap, (-self.ranks[joined], at, len(joined)))

        for at in range(len(parts) - 1):
            offer(at)
        while heap:
            _, at, size = heappop(heap)
            follower = after[at]
            if parts[at] is None or follower == len(parts) or len(parts[at]) + len(parts[follower]) != size:
                continue  # one of the two has been merged with another neighbour
            parts[at], parts[follower] = parts[at] + parts[follower], None
            after[at] = after[follower]
            if after[at] < len(parts):
                before[after[at]] = at
                offer(at)
            if before[at] >= 0:
                offer(before[at])
        return [p for p in parts if p is not None]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' joined text gives the same two pieces; left 0: the text's start."""
        known = self._fits.get(left << 32 | right)
        if known is None:
            if len(self._fits) > REMEMBERED:
                self._fits.clear()
            parts = [self.texts[i] for i in (left, right) if i]
            known = self._fits[left << 32 | right] = self.merge("".join(parts)) == parts
        return known

    def _backtrack(self, text: str) -> list[int]:
        """Ids of a text whose characters all have pieces."""
        longest = [0] * len(text)
        for stop, (size, i) in self.matches.iter(text):
            longest[stop + 1 - size] = i  # matches come by their end, so the longest comes last
        sizes, shorter, fits = self.sizes, self.shorter, self._fits
        failed = 0  # bit p: no valid sequence goes on from position p
        taken: list[int] = []
        at, left, i = 0, 0, longest[0]
        while at < len(text):
            stop = at + sizes[i]
            fit = fits.get(left << 32 | i)
            if not failed >> stop & 1 and (self.fits(left, i) if fit is None else fit):
                taken.append(i)
                at, left = stop, i
                i = longest[at] if at < len(text) else -1
                continue
            i = shorter[i]
            while i < 0:
                failed |= 1 << at
                i = taken.pop()
                at, left, i = at - sizes[i], taken[-1] if taken else 0, shorter[i]
        return taken

    def _encode_unit(self, unit: str) -> list[int]:
        if unit.count(_SPACE) > 2:  # runs of spaces have equal ranks, where neighbours do not settle the order
            return self._ids_of(self.merge_run(unit))
        if self.known.issuperset(unit):
            return self._backtrack(unit)
        return [i for part in self._known_runs(unit) for i in
                (self._backtrack(part) if part[0] in self.ids else self._ids_of([part]))]

    def _known_runs(self, unit: str) -> Iterator[str]:
        start = 0
        for at, c in enumerate(unit):
            if c not in self.ids:
                if start < at:
                    yield unit[start:at]
                yield c
                start = at + 1
        if start < len(unit):
            yield unit[start:]

    def _ids_of(self, parts: list[str]) -> list[int]:
        return [i for s in parts for i in ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])]

    def _word(self, word: str) -> bytes:
        text = _SPACE + word
        if self.known.issuperset(word) and _SPACE not in word:
            ids = self._backtrack(text)
        else:
            ids = [i for unit in _UNITS.findall(text.replace(" ", _SPACE)) for i in self._encode_unit(unit)]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if text[0] == " " or "  " in text or _SPACE in text:  # runs of spaces may merge with each other
            return self._word(text)
        words, known = text.split(" "), self._words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(words).difference(known):
                known[word] = self._word(word)
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process and file."""
    return PieceEncoder(path)


def id_lists(encoded: Sequence[bytes]) -> pa.Array:
    """An Arrow list column of the encoded texts' ids."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def piece_ids(text: Column, path: str) -> Column:
    """Ids of each text, without begin or end ids; null counts as empty."""
    return F.arrow_udf(lambda texts: id_lists([encoder(path).encode(t) for t in texts.to_pylist()]), "array<int>")(text)


def piece_text(ids: Column, path: str) -> Column:
    """The text that the ids stand for."""

    def decode(lists: pa.Array) -> pa.Array:
        offsets, values = lists.offsets.to_pylist(), lists.values.to_numpy()
        library = encoder(path).library
        return pa.array([library.decode(values[a:b].tolist()) if a < b else "" for a, b in zip(offsets, offsets[1:])], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Each row's text encoded and decoded again: token count and digests of ids and text."""
    ids = docs.select("doc_id", piece_ids(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(piece_text(F.col("ids"), path), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path(VOCABULARY))
