"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: A character that no piece covers scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker keeps.
KNOWN_WORDS = 500_000

SPACE = "▁"


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of each space-led word.

    An Aho-Corasick automaton lists all pieces ending at each character; best score and
    piece count are carried along. Of equal scores, the longest last piece wins. A
    character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        """The number of pieces of one word, its leading mark included."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best = [(0.0, 0)]
        for end, pieces in enumerate(ends):
            top, count = None, 0
            for size, score in sorted(pieces, reverse=True):
                before = best[end + 1 - size]
                if top is None or before[0] + score > top:
                    top, count = before[0] + score, before[1] + 1
            if not pieces or min(pieces)[0] > 1:
                before = best[end]
                if top is None or before[0] + self.unknown > top:
                    top, count = before[0] + self.unknown, before[1] + len(word[end].encode())
            best.append((top, count))
        return best[-1][1]

    def of_text(self, text: str) -> int:
        """The number of pieces of a text; a space belongs to the word after it."""
        words = text.split(" ")
        if words[0] == "":
            del words[0]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.of_word(SPACE + word)
        return sum(map(self.known.__getitem__, words))


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens, n_chars) of each whole text, under a vocabulary of scored pieces.

    A null text is empty and has no tokens. `docs` needs `doc_id` and `text`; other
    columns are not read. The vocabulary reaches each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = pa.array([counter.of_text(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(map(len, texts), pa.int64())], ["doc_id", "n_tokens", "n_chars"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, n_chars long")
