"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text, and a forward Viterbi pass keeps, for each
position, only the best score and the number of pieces on the best path.  Ties go to the path whose last piece is
the longest, as in common unigram tokenizers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

SPACE = "▁"
#: How much worse than the worst piece a character without a piece is.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of texts; `pieces` are (text, score), with spaces written as U+2581.

    A character that no piece of its own covers may be taken as unknown; it then counts as one piece, or, with
    `byte_fallback`, as one for each of its UTF-8 bytes.  Results for the parts between spaces are remembered, up
    to `limit` parts, if no piece reaches over the start of a run of spaces.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True, limit: int = 500_000) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.limit = limit if apart else 0
        self.known: dict[str, int] = {}

    def _viterbi(self, text: str) -> int:
        """Number of pieces on the best path through `text`."""
        n = len(text)
        score, count = [0.0] + [None] * n, [0] * (n + 1)
        found = self.automaton.iter(text) if len(self.automaton) else iter(())
        match = next(found, None)
        for end in range(1, n + 1):
            best, pieces = None, 0
            while match is not None and match[0] == end - 1:  # the longest comes first
                length, own = match[1]
                total = score[end - length] + own
                if best is None or total > best:
                    best, pieces = total, count[end - length] + 1
                match = next(found, None)
            char = text[end - 1]
            if char not in self.single and (best is None or score[end - 1] + self.unknown > best):
                best = score[end - 1] + self.unknown
                pieces = count[end - 1] + (len(char.encode("utf-8", "surrogatepass")) if self.byte_fallback else 1)
            score[end], count[end] = best, pieces
        return count[n]

    def count(self, text: str) -> int:
        """Pieces of a text, to which a leading space is added; 0 for an empty text."""
        if not text:
            return 0
        total = 0
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            n = self.known.get(part)
            if n is None:
                n = self._viterbi(part)
                if len(self.known) >= self.limit:
                    self.known.clear()
                if self.limit and len(part) <= 100:
                    self.known[part] = n
            total += n
        return total


def sentencepiece_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, score) of a sentencepiece model's ordinary pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """(doc_id, n_tokens, n_chars) for every row of `docs` (doc_id, text; other columns are ignored).

    Whole texts are counted; a null or empty text has no tokens, and repeated rows are counted one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value, byte_fallback)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter.count(t) for t in texts],
                                "n_chars": [len(t) for t in texts]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_tokens long, n_chars long")
