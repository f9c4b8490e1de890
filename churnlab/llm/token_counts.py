"""Numbers of unigram tokens of whole texts, without making the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlab.llm.common import id_and_text, small_batches

SPACE = "▁"
#: How far an unknown character scores below the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Memory of a worker's word cache before it starts anew, and what an entry takes besides its characters.
CACHED_BYTES = 96 << 20
_ENTRY_BYTES = 190


def piece_scores(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model file and their scores, by id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts the pieces on the best path through a unigram vocabulary.

    The same rules as the tokenizers library's unigram model behind a splitting metaspace:
    spaces become U+2581 and begin a word, one is put before a text that has none, and each
    word is cut by itself. Of paths with equal scores the one with the longer last piece
    stays. Characters that no piece covers count one for each UTF-8 byte if the vocabulary
    has all byte pieces, else a run of them counts one.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.by_byte = {f"<0x{b:02X}>" for b in range(256)} <= {p for p, _ in pieces}
        self.words: dict[str, int] = {}
        self.size = 0

    def count_word(self, word: str) -> int:
        """Best score and piece count up to each position; matches come by their end, longest first."""
        best, count = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        open_run = [False] * (len(word) + 1)  # whether the best path ends in an unknown character
        found, ends = self.matches.iter(word), 0
        match = next(found, None)
        for end in range(1, len(word) + 1):
            top, single = None, False
            while match is not None and match[0] + 1 == end:
                size, score = match[1]
                single |= size == 1
                score += best[end - size]
                if top is None or score > top:
                    top, ends = score, count[end - size] + 1
                match = next(found, None)
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, open_run[end] = best[end - 1] + self.unknown, True
                ends = count[end - 1] + (len(word[end - 1].encode("utf-8", "surrogatepass")) if self.by_byte else not open_run[end - 1])
            best[end], count[end] = top, int(ends)
        return count[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)
        if self.size > CACHED_BYTES:
            self.words, self.size = {}, 0
        for word in set(words):
            if word not in self.words:
                self.words[word] = self.count_word(SPACE + word)
                self.size += _ENTRY_BYTES + 4 * len(word)
        return sum(map(self.words.__getitem__, words))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs``: the unigram tokens of its whole text.

    A null or empty text has none. Repeated rows and ids stay, other columns are ignored.
    ``pieces`` is a tokenizer's vocabulary with scores, a few megabytes at most, and goes to
    every task.
    """

    def apply(batches):
        counter = UnigramCounter(pieces)
        for batch in small_batches(batches):
            counts = np.array([counter.count(t) for t in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts)], names=["doc_id", "n_tokens"])

    return id_and_text(docs).mapInArrow(apply, "doc_id long, n_tokens long")
