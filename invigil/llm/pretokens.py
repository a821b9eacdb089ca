"""Token ids of whole texts from a word-piece vocabulary file, by remembering pre-tokens.

The tokenizers this module reads lower-case the text, drop white space and merge inside
pre-tokens only: letter runs, single digits, contractions and runs of other signs. A
document's ids are therefore those of its pre-tokens, and these repeat: most of them are
looked up, and the library merges those that are new, many at a time.

Words with characters outside Latin script, or with "<", which may begin a special token, are
left to the library uncut, as its Unicode tables may differ from Python's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, decoders, pre_tokenizers

#: Pre-tokens that a worker remembers before it starts afresh, and the longest one it remembers.
REMEMBERED, LONGEST = 600_000, 100
#: Texts whose new pre-tokens are merged in one call.
TEXTS_AT_ONCE = 256

_LETTERS, _DIGITS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
_PRE_TOKENS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\\s{_LETTERS}{_DIGITS}]+")
_OTHER = re.compile("[^\t-\r -;=-~¡-įı-ſ]")
_OTHER_WORD = re.compile("(?<![^\t-\r ])([^\t-\r ]*[^\t-\r -;=-~¡-įı-ſ][^\t-\r ]*)")
_WORD_END = "</w>"


class _Memory(dict):
    """Numbers of the pre-tokens seen so far, and the ids of each, or with ``counts`` only how many there are."""

    def __init__(self, counts: bool, single: Sequence[str] = ()):
        super().__init__(zip(single, range(len(single))))
        self.counts, self.given, self.new = counts, len(single), []
        self.sizes, self.ids, self.used = np.ones(len(single) + 1, np.int64), np.empty(1, np.int32), 0
        self.starts = np.zeros(1, np.int64)

    def __missing__(self, part: str) -> int:
        number = self[part] = self.given
        self.given += 1
        self.new.append(part)
        return number

    def learn(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ids of the pre-tokens in ``new``, which follow each other in ``ids``."""
        first = self.given - len(sizes)
        self.sizes = _with_room(self.sizes, self.given)
        self.sizes[first:self.given] = sizes
        if not self.counts:
            self.starts, self.ids = _with_room(self.starts, self.given), _with_room(self.ids, self.used + len(ids))
            self.starts[first:self.given] = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        for part in self.new:
            if len(part) > LONGEST:
                del self[part]
        self.new = []


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    if len(values) >= size:
        return values
    return np.concatenate([values, np.empty(max(size, 2 * len(values)) - len(values), values.dtype)])


class PreTokenEncoder:
    """Encodes texts exactly as the tokenizers library does with the given vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for s, i in vocabulary.items() if s.endswith(_WORD_END)]] = True
        if self._whole("A b1") != [*self._whole("a"), *self._whole(" B"), *self._whole("\n1 ")] or not self.ends_word.any():
            raise ValueError(f"{path} keeps white space or case, or merges over word ends")
        # For pre-tokens already lower-cased and cut: the same merges without normalising again.
        self.merger = Tokenizer(self.library.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.alone = self._alone(vocabulary)
        self._counts, self._ids = _Memory(True, self.alone), _Memory(False)

    def _whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _alone(self, vocabulary: dict[str, int]) -> list[str]:
        """Vocabulary strings proven to encode alone as one token, as pre-tokens."""
        decode = decoders.ByteLevel().decode
        words = [decode([s.removesuffix(_WORD_END)]) for s in vocabulary if s.endswith(_WORD_END)]
        words = [w for w in words if w and not _OTHER.search(w) and _PRE_TOKENS.fullmatch(w) and w == w.lower()]
        return [w for w, n in zip(words, self._merge(words)[0]) if n == 1]

    def _merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each pre-token, and all their ids; a pre-token's last token closes a word."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        ids = np.array(self.merger.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.int32)
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(words):
            raise ValueError("a pre-token was split further")
        return np.diff(stops, prepend=0), ids

    def _learn(self, memory: _Memory) -> None:
        """Have the library merge the new pre-tokens together, and each new word of other scripts by itself."""
        whole = [bool(_OTHER.search(p)) for p in memory.new]
        if not any(whole):
            memory.learn(*self._merge(memory.new))
            return
        sizes, ids = self._merge([p for p, w in zip(memory.new, whole) if not w])
        cut = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        found = iter(self.library.encode_batch_fast([p for p, w in zip(memory.new, whole) if w], add_special_tokens=False))
        each = [np.array(next(found).ids, dtype=np.int32) if w else next(cut) for w in whole]
        memory.learn(np.fromiter(map(len, each), np.int64, len(each)), np.concatenate(each))

    def _blocks(self, texts: Sequence[str | None], memory: _Memory) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: its pre-tokens' numbers, the running total of their tokens, and where each text ends."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [_split(text or "") for text in texts[start:start + TEXTS_AT_ONCE]]
            numbers = np.fromiter(map(memory.__getitem__, chain.from_iterable(split)), np.int64)
            if memory.new:
                self._learn(memory)
            yield numbers, np.concatenate([[0], np.cumsum(memory.sizes[numbers])]), np.cumsum([0, *map(len, split)])

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Number of tokens of each text; null and empty texts have none."""
        if len(self._counts) > REMEMBERED:
            self._counts = _Memory(True, self.alone)
        return np.concatenate([np.empty(0, np.int64), *(np.diff(total[ends]) for _, total, ends in self._blocks(texts, self._counts))])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self._ids) > REMEMBERED:
            self._ids = _Memory(False)
        out: list[bytes] = []
        for numbers, total, ends in self._blocks(texts, self._ids):
            moved = np.repeat(self._ids.starts[numbers] - total[:-1], np.diff(total))
            ids, stops = self._ids.ids[np.arange(total[-1]) + moved].astype("<i4").tobytes(), (4 * total[ends]).tolist()
            out += [ids[a:b] for a, b in zip(stops, stops[1:])]
        return out


def _split(text: str) -> list[str]:
    """Pre-tokens of a text in order; words with characters of other scripts stay whole."""
    if not _OTHER.search(text):
        return _PRE_TOKENS.findall(text.lower())
    parts: list[str] = []
    for i, part in enumerate(_OTHER_WORD.split(text)):
        if i % 2:
            parts.append(part)
        else:
            parts += _PRE_TOKENS.findall(part.lower())
    return parts


@lru_cache(maxsize=2)
def encoder(path: str) -> PreTokenEncoder:
    """One encoder for each worker process and file."""
    return PreTokenEncoder(path)
