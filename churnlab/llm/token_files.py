"""Token ids as ORC files that can be read by stripe and pruned by document id."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Collection, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text, small_batches

FILE_SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"
#: Memory of a worker's word cache, beyond which only the words of the last batch stay.
CACHED_BYTES = 96 << 20
#: What an entry takes besides its characters and ids: two objects and their place in the cache.
_ENTRY_BYTES = 190
#: Punctuation encoded apart from the word before it; white space whose split into words
#: depends on more than its neighbours.
_PUNCTUATION = ".,;:!?#$%&*)|"
_LONG_SPACE = re.compile(r"\A\s|\s\s(?:\s|\Z)")
#: Of words joined by spaces, those with white space other than one line feed at their start.
_SPACED_WORD = re.compile(r"(?:\A|(?<= ))\n?+[^\s]*+(?! |\Z)[^ ]+")


class Encoder:
    """Ids of whole texts as little-endian 32-bit integers, as the tokenizers library gives them.

    Byte-level BPE with the usual word pattern never joins characters across the start of
    a word, nor letters with the punctuation behind them, so the library encodes each
    different word once and the ids are joined from that. Texts with longer runs of white
    space, and all texts of other kinds of tokenizer, go to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        made = json.loads(self.tokenizer.to_str())
        split = made.get("pre_tokenizer") or {}
        self.line_feed = self._ids(["\n"])[0]
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not made.get("normalizer")
                        and len(self.line_feed) == 4
                        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in made["added_tokens"]))
        self.special = [t["content"] for t in made["added_tokens"]]
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.spaced: set[str] = set()
        self.again: set[str] = set()
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> None:
        """Words without other white space are encoded as the lines of one text."""
        lines = [w for w in words if w not in self.spaced and w != "\n"]
        ids = self._ids(["\n".join([w[1:] if w[0] == "\n" else " " + w for w in lines])])[0]
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_feed, "<u4")[0]) * 4
        if len(ends) != max(0, len(lines) - 1):
            lines = []
        for w, a, b in zip(lines, [0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)]):
            self.words[w] = self.line_feed + ids[a:b] if w[0] == "\n" else ids[a:b]
        rest = [w for w in words if w not in self.words] if len(lines) < len(words) else []
        self.words.update(zip(rest, self._ids([w if w[:1] == "\n" else " " + w for w in rest])))

    def _learn(self, words: list[str]) -> None:
        joined = " ".join(words)
        self.spaced.update(_SPACED_WORD.findall(joined), {"", "\n"}.intersection(words))
        if self._has_special(joined):
            self.spaced.update(w for w in words if self._has_special(w))
        stems = [w if w[-1:].isalnum() or not (s := w.rstrip(_PUNCTUATION))[-1:].isalnum() else s for w in words]
        self._encode_words([s for s in set(stems) if s not in self.words])
        for w, s in zip(words, stems):
            if s is not w and w not in self.words:
                tail = w[len(s):]
                if tail not in self.tails:
                    self.tails[tail] = self._ids([tail])[0]
                self.words[w] = self.words[s] + self.tails[tail]

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _forget(self) -> None:
        """Keep the words that were met again after their batch, or none where they alone take
        half of the memory."""
        known = {w: self.words[w] for w in self.again}
        self.size = self._bytes(known, known.values())
        if self.size > CACHED_BYTES // 2:
            known, self.size = {}, 0
        self.words, self.tails, self.spaced, self.again = known, {}, self.spaced.intersection(known), set()

    @staticmethod
    def _bytes(words: Collection[str], ids: Iterable[bytes]) -> int:
        """Memory of words and their ids, at up to four bytes a character."""
        return len(words) * _ENTRY_BYTES + 4 * len("".join(words)) + len(b"".join(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word or not texts:
            return self._ids(texts)
        if self.size > CACHED_BYTES:
            self._forget()
        # A word stands for itself with the space before it, or with the line feed that it begins with.
        parts = pc.split_pattern(pa.array(["\n" + t.replace("\n", " \n") for t in texts], pa.large_string()), " ")
        places = parts.values.dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        # The ids of each different word are looked up once and then dealt to its places.
        found = list(map(self.words.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = [words[i] for i in missing]
        self.again.update(w for w, ids in zip(words, found) if ids is not None)
        before = len(self.words) + len(new)
        self._learn(new)
        learnt = [self.words[w] for w in new]
        self.size += self._bytes(new, learnt) + _ENTRY_BYTES * (len(self.words) - before)
        for i, ids in zip(missing, learnt):
            found[i] = ids
        joined = pa.array(found, pa.large_binary()).take(places.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[parts.offsets.to_numpy()].tolist()
        ids, skip = memoryview(joined.buffers()[2] or b""), len(self.line_feed)
        out = [bytes(ids[a + skip:b]) for a, b in zip(ends, ends[1:])]
        if not self.spaced.isdisjoint(words):  # only such words come from longer white space or special tokens
            whole = [i for i, t in enumerate(texts) if _LONG_SPACE.search(t) or self._has_special(t)]
            for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
                out[i] = ids
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      stripe_bytes: int = 16 << 20, row_index_stride: int = 1000) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to ``path``.

    One row per document in ascending ``doc_id`` order over the files, each ending with
    ``end_id``. The files are ORC: integer run-length encoding, a row index every
    ``row_index_stride`` rows and a Bloom filter on ``doc_id``, so readers take stripes in
    parallel and skip those without the ids they ask for. ``tokenizer_path`` is a file of
    the tokenizers library that every executor can open.

    A null or empty text has the end id alone. Rows with the same ``doc_id`` stay separate,
    ordered by text; null ids come first. Other columns are not written. An empty table
    gives files without rows. ``path`` must not exist.
    """

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids = [x + np.uint32(end_id).tobytes() for x in encoder(tokenizer_path).encode(batch.column("text").to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column("doc_id"), pa.array(start + ends - sizes),
                 pa.array(sizes), pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), flat)],
                names=["part", "doc_id", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.mode("errorifexists")
     .option("orc.stripe.size", stripe_bytes).option("orc.row.index.stride", row_index_stride)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01)
     .option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of the documents below ``path``.

    ``start`` is the number of ids of all documents before this one. A filter on
    ``doc_id`` reaches the files' statistics and Bloom filters.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row of 16 bytes for each written file: small enough to broadcast for any table.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def token_digests(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ``ids_crc32``: the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = np.ascontiguousarray(ids.values.to_numpy(), "<i4"), ids.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
