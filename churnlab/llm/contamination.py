"""Benchmark passages inside documents, within an edit budget, by counting shared q-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text, small_batches

Q = 8
#: Characters of text that a task looks at together, and of benchmark items in one pass.
WINDOW, BLOCK_CHARS = 1 << 20, 4_000_000
_TABLE_BITS = 22


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    """Each character in lower case where that is one character; white space is a blank."""
    lower = [chr(c).lower() for c in range(1 << 16)]
    return np.array([32 if chr(c).isspace() else ord(x) if len(x) == 1 else c for c, x in enumerate(lower)], np.uint32)


def characters(text: str) -> np.ndarray:
    """The text as plain characters; positions are those of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _plain()[codes] if not len(codes) or codes.max() < 1 << 16 else np.where(codes < 1 << 16, _plain()[codes & 0xFFFF], codes)


def q_grams(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run of Q (eight) characters."""
    h = codes
    for size, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        h = h[:-size] * np.uint32(factor) + h[size:]
        h = h ^ (h >> np.uint32(15))
    return h * np.uint32(0x9E3779B1)


def banded_distance(item: np.ndarray, text: np.ndarray, free_start: bool = True) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where it ends.

    Only diagonals from 0 to len(text) - len(item) are followed. The stretch may begin
    anywhere in that band, or else at the first character.
    """
    width = len(text) - len(item) + 1
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros(width, np.int32) if free_start else steps.copy()
    for i, c in enumerate(item):
        new = row + (text[i:i + width] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end + len(item)


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        kept = [(i, characters(t.strip())) for i, t in items]
        kept = [(i, c) for i, c in kept if len(c) >= Q]
        self.ids, self.texts = [i for i, _ in kept], [c for _, c in kept]
        size = np.array([len(c) for c in self.texts], np.int64)
        # So many edits leave at least one q-gram whole.
        self.budget = np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - Q * self.budget
        self.band = self.budget + 1
        self.grams = grams = [q_grams(c) for c in self.texts]
        key = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(key, kind="stable")
        self.keys = key[order]
        self.item = np.repeat(np.arange(len(kept)), size - Q + 1)[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else key.astype(np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.keys >> np.uint32(32 - _TABLE_BITS)] = True
        self.reach = int((size + 4 * self.band).max(initial=0))

    def candidates(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of each band of diagonals with as many shared q-grams as an
        occurrence within the budget must have. Bands overlap by half, so each set of
        diagonals that such an occurrence touches lies in one of them whole."""
        grams = q_grams(codes)
        at = np.flatnonzero(self.table[grams >> np.uint32(32 - _TABLE_BITS)])
        low = np.searchsorted(self.keys, grams[at], "left")
        many = np.searchsorted(self.keys, grams[at], "right") - low
        at, low, many = at[many > 0], low[many > 0], many[many > 0]
        rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        item = self.item[rows]
        strip = (np.repeat(at, many) - self.place[rows] + self.reach) // self.band[item]
        every = np.sort(item << 32 | strip)
        first = np.flatnonzero(np.diff(every, prepend=-1))
        key, count = every[first], np.diff(first, append=len(every))
        # A band is two neighbouring strips; the lower of them may have no hit.
        follows = np.diff(key, prepend=-2) == 1
        both = count + np.where(np.append(follows[1:], False), np.append(count[1:], 0), 0)
        key, both = np.concatenate([key, key[~follows] - 1]), np.concatenate([both, count[~follows]])
        good = both >= self.least[key >> 32]
        return [(int(k >> 32), int((k & 0xFFFFFFFF) * self.band[k >> 32] - self.reach)) for k in key[good]]

    def find(self, codes: np.ndarray) -> set[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the occurrences within the budget."""
        found = set()
        for item, diagonal in self.candidates(codes) if len(codes) >= Q else []:
            text, budget = self.texts[item], int(self.budget[item])
            low = max(0, diagonal - budget)
            part = codes[low:max(0, diagonal + 2 * int(self.band[item]) + len(text) + budget)]
            same = part.tobytes().find(text.tobytes())
            if same >= 0 and same % 4 == 0:  # on one diagonal, without edits
                found.add((item, low + same // 4, low + same // 4 + len(text), 0))
                continue
            # Hits of one q-gram at many places count once for each place in the item.
            if len(part) < Q or np.isin(self.grams[item], q_grams(part)).sum() < self.least[item]:
                continue
            most = len(text) + 2 * int(self.band[item]) + 2 * budget
            part = np.concatenate([part, np.zeros(most - len(part), np.uint32)])
            edits, end = banded_distance(text, part)
            if edits <= budget:
                head = part[max(0, end - len(text) - budget):end][::-1]
                head = np.concatenate([head, np.zeros(max(0, len(text) + budget - len(head)), np.uint32)])
                found.add((item, low + end - banded_distance(text[::-1], head, free_start=False)[1], low + end, edits))
        return found

    def scan(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, start, end, edits) over whole texts, joined by a character that no item has."""
        codes = [characters(t) for t in texts]
        edge = np.zeros(self.reach, np.uint32)  # an occurrence's diagonals may begin before the text
        starts = np.cumsum([self.reach, *(len(c) + 1 for c in codes)])
        joined = np.concatenate([edge, *(x for c in codes for x in (c, edge[:1])), edge])
        found = set()
        for i in range(0, len(joined) if self.ids else 0, WINDOW):
            found |= {(k, a + i, b + i, e) for k, a, b, e in self.find(joined[i:i + WINDOW + self.reach])}
        for k, a, b, e in sorted(found):
            row = int(np.searchsorted(starts, b - 1, "right")) - 1
            first = int(starts[row])
            yield row, self.ids[k], max(0, a - first), min(b - first, len(codes[row])), e


def passage_indexes(benchmark: DataFrame, edit_rate: float) -> Iterator[PassageIndex]:
    """Indexes of all items (item_id, text) in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    for item, text in rows.toLocalIterator():
        if size + len(text) > BLOCK_CHARS and block:
            yield PassageIndex(block, edit_rate)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield PassageIndex(block, edit_rate)


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """Occurrences of whole benchmark items in ``docs``: doc_id, item_id, start, end, edits.

    Case and kinds of white space are ignored; otherwise up to ``edit_rate`` edits for each
    character of the item are allowed, but never so many that no run of eight characters
    stays whole. ``start`` and ``end`` (exclusive) count code points. Items that are null or
    shorter than eight characters are not looked for; null and empty texts hold none.
    Repeated items, rows and ids are reported each; other columns are ignored.

    Every text is read where it lies, once for each block of the benchmark, without a shuffle.
    """

    def search(index: PassageIndex) -> DataFrame:
        def apply(batches):
            for batch in small_batches(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[r], *x) for r, *x in index.scan(batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        return id_and_text(docs).mapInArrow(apply, "doc_id long, item_id long, start long, end long, edits long")

    return reduce(DataFrame.union, map(search, passage_indexes(benchmark, edit_rate)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1) -> DataFrame:
    """The rows of ``docs`` without any benchmark item (see ``find_passages``), all columns kept."""
    for index in passage_indexes(benchmark, edit_rate):
        def apply(batches, index=index):
            for batch in small_batches(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[r for r, *_ in index.scan([t or "" for t in batch.column("text").to_pylist()])]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(apply, docs.schema)
    return docs
