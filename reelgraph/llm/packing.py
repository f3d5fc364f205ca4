"""Packing of tokenised documents into training windows by the sum-of-squares rule.

Each partition of the input is packed as a stream of its own, so nothing is shuffled and a lost task is simply
run again.  A level array counts the open windows at each fill level.  A document goes to the level whose choice
gives the smallest sum of squared counts, which keeps all levels in stock for the documents to come.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
SYMBOLS = ".,;:!?#$%&*|"
#: Combining marks, which join some small letters only, and capitals whose small letter depends on their place.
CASE_MATTERS = re.compile("[\u0300-\u036f\u03a3\u0130]")


class Codec:
    """Token ids of texts, as unsigned 32-bit little-endian bytes.

    It suits tokenizers that ignore case and white space, keep letters apart from symbols, and mark each word's last
    token with `word_end`.  Words are encoded once and remembered, up to `limit` of them.
    """

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000, word_end: str = "</w>") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = Tokenizer(self.tokenizer.model)  # small letters need no more than a cut at spaces
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self.limit = limit
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        if not CASE_MATTERS.search(text):
            text = text.lower()
        parts = text.replace("\n", " ").split(" ")
        new = {part for part in set(parts) if part not in self.known}
        if new:
            if len(self.known) + 2 * len(new) > self.limit:
                self.known = {"": b""}
                new = set(parts) - {""}
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words; the symbols after a word are encoded apart from it."""
        cut = []
        for word in new:
            stem = word.rstrip(SYMBOLS)
            if stem != word and stem[-1:].isalpha():
                cut.append((word, stem, word[len(stem):]))
        whole = new.difference(word for word, _, _ in cut)
        whole.update(part for _, *parts in cut for part in parts)
        whole = [word for word in whole if word not in self.known]
        letters, others = [], []
        for word in whole:
            plain = word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word)
            (letters if plain else others).append(word)
        for at in range(0, len(letters), 1000):
            self._learn_letters(letters[at:at + 1000])
        self._learn_each(others)
        for word, stem, symbols in cut:
            self.known[word] = self.known[stem] + self.known[symbols]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of small letters as one text, and cut its ids after each word's last token."""
        ids = np.array(self.letters.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        raw = ids.tobytes()
        self.known.update((word, raw[a:b]) for word, a, b in zip(words, [0, *ends[:-1]], ends, strict=True))

    def _learn_each(self, words: list[str]) -> None:
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)


class Packer:
    """Sum-of-squares packing of one stream; yields rows of `PIECES` for every window that closes.

    At most `max_open` windows stay open.  Beyond that, and at the end, their pieces are laid end to end and cut
    at the window size.  What is left at the very end fills windows of ever smaller powers of two, which need no padding.
    """

    def __init__(self, size: int, stream: int, max_open: int = 2048) -> None:
        self.size, self.max_open = size, max_open
        self.next_id = stream << 36
        self.counts = np.zeros(size, np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def level_for(self, n: int) -> int:
        """The fill level to add `n` tokens to; 0 opens a window.

        Moving a window from level h to h + n changes the sum of squares by 2 * (N[h+n] - N[h]) + 2; full windows
        and empty ones count as none.  Of equal changes the fullest level wins.
        """
        change = 2 * (self.counts[n:] - self.counts[:self.size - n]) + 2
        change[self.counts[:self.size - n] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[n] + 1
        best = len(change) - 1 - int(np.argmin(change[::-1]))
        exact = self.size - n
        if self.counts[exact] and 1 - 2 * self.counts[exact] <= change[best]:
            return exact
        return best

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        total, width = len(ids) // 4, 4 * self.size
        whole = len(ids) - len(ids) % width
        for at in range(0, whole, width):
            yield from self._close([(doc_id, at // 4, ids[at:at + width], total)])
        n = total - whole // 4
        if not n:
            return
        level = self.level_for(n)
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        window.append((doc_id, whole // 4, ids[whole:], total))
        if level + n == self.size:
            yield from self._close(window)
            return
        self.open.setdefault(level + n, []).append(window)
        self.counts[level + n] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self.settle(last=False)

    def settle(self, last: bool = True) -> Iterator[tuple]:
        """Close all open windows but for, unless it is the `last` call, the one that stays partly filled."""
        pieces = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(ids) for _, _, ids, _ in pieces) // 4
        self.open, self.n_open = {}, 0
        self.counts[:] = 0

        def room() -> int:
            return 1 << max(left, 1).bit_length() - 1 if last and left < self.size else self.size

        window, filled, full = [], 0, room()
        for doc_id, start, ids, total in pieces:
            while ids:
                part = ids[:4 * (full - filled)]
                n = len(part) // 4
                window.append((doc_id, start, part, total))
                ids, start, filled, left = ids[len(part):], start + n, filled + n, left - n
                if filled == full:
                    yield from self._close(window)
                    window, filled, full = [], 0, room()
        if window:
            self.open[filled], self.n_open = [window], 1
            self.counts[filled] = 1


@lru_cache(maxsize=1)
def codec(tokenizer_file: str) -> Codec:
    """One codec for all tasks of a Python worker, so that each starts with the words of earlier ones."""
    return Codec(tokenizer_file)


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of at most `size` tokens, by the columns of `PIECES`.

    Each row's whole text (null: empty) is encoded and closed by `end_id`; every token lies in one piece.  `ids`
    holds the piece's tokens as unsigned 32-bit little-endian bytes, `start` the document's tokens before it and
    `offset` the sequence's.  Sequences are full, but for the last ones of each input partition, which hold a power of two.  Rows that repeat a doc_id
    are packed one by one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = codec(tokenizer_file).encode
        packer = Packer(size, TaskContext.get().partitionId())
        columns = [field.split()[0] for field in PIECES.split(", ")]
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for row in packer.add(doc_id, encode(text or "") + end):
                    rows.append(row)
                    if len(rows) == 2000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        for row in packer.settle():
            rows.append(row)
            if len(rows) == 2000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)
