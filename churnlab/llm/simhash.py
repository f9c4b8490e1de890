"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import golay
from churnlab.llm.common import connected_components, id_and_text, small_batches, spread_groups, star_edges
from churnlab.session import materialize

#: Bits of the three segments of a fingerprint; each fits a Golay word.
SEGMENTS = (22, 21, 21)
#: Fingerprints that share a key and meet in one task; larger groups are spread over several.
GROUP = 20_000
#: Pairs that a task compares at once.
PAIRS = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: XXH64 (seed 42) of each run of ``shingle_words`` words, A-Z in
    lower case; a bit is set if over half of the hashes have it. Zero without words."""
    import xxhash

    words = text.lower().split()  # bytes: ASCII letters and blanks alone
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    counts = np.zeros(64, np.int64)
    last = ends[min(shingle_words, len(words)) - 1:]
    for i in range(0, n, 100_000):
        part = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[i:i + 100_000].tolist(), last[i:i + 100_000].tolist())], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""

    def apply(batches):
        for batch in small_batches(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(apply, "doc_id long, fingerprint long")


def golay_keys(prints: DataFrame) -> DataFrame:
    """Keys (key, item: the fingerprint, asks) under which fingerprints at most four bits apart meet.

    Four errors over three segments leave either two segments with at most one error each,
    or one segment without any. So each pair of segments gives a key of two codeword
    indices: a fingerprint is stored under its nearest codewords and asks under all nearby
    ones. Each single segment, taken exactly, gives one more.
    """
    n = len(SEGMENTS)

    def apply(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                own = batch.column("fingerprint").slice(at, 10_000).to_numpy()
                bits, segments = own.view(np.uint64), []
                for width in SEGMENTS:
                    segments.append((bits & np.uint64((1 << width) - 1)).astype(np.int64))
                    bits = bits >> np.uint64(width)
                near = [golay.nearest(s) for s in segments]
                about = [golay.nearby(s) for s in segments]
                keys, rows, asks = [], [], []
                for i in range(n):
                    for ask in (False, True):
                        keys.append(segments[i] << 8 | i)
                        rows.append(np.arange(len(own)))
                        asks.append(np.full(len(own), ask))
                    j = (i + 1) % n
                    keys.append((near[i] << 12 | near[j]) << 8 | n + i)
                    rows.append(np.arange(len(own)))
                    asks.append(np.zeros(len(own), bool))
                    (a, na), (b, nb) = about[i], about[j]
                    real = (np.arange(a.shape[1]) < na[:, None])[:, :, None] & (np.arange(b.shape[1]) < nb[:, None])[:, None, :]
                    keys.append(((a[:, :, None] << 12 | b[:, None, :]) << 8 | n + i)[real])
                    rows.append(np.nonzero(real)[0])
                    asks.append(np.ones(len(rows[-1]), bool))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(own[np.concatenate(rows)]), pa.array(np.concatenate(asks))],
                                                 names=["key", "item", "asks"])

    return prints.mapInArrow(apply, "key long, item long, asks boolean")


def near_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of the different fingerprints
    ``prints`` that differ in at most ``max_bits`` (four or fewer) bits.

    Fingerprints that share a key are compared with one another in the task that holds the
    key, which passes on one link per fingerprint and component instead of all pairs.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints at most four bits apart")
    dealt = spread_groups(golay_keys(prints), GROUP)

    def compare(batches):
        held_key, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            key, own, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "item", "asks"))
            if not len(key):
                continue
            held_key, held = np.concatenate([held_key, key[~asks]]), np.concatenate([held, own[~asks]])
            low = np.searchsorted(held_key, key[asks], "left")
            many, asking = np.searchsorted(held_key, key[asks], "right") - low, own[asks]
            cuts = np.cumsum(many) // PAIRS
            for part in np.split(np.arange(len(many)), np.flatnonzero(np.diff(cuts)) + 1) if len(many) else []:
                count = many[part]
                left = np.repeat(asking[part], count)
                at = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[part], count)
                right = held[at]
                near = (left != right) & (np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits)
                if near.any():
                    a, b = star_edges(left[near], right[near])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            last = held_key == key[-1]
            held_key, held = held_key[last], held[last]

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the own one included. Null,
    empty and blank texts have fingerprint zero and are linked like any others; texts with
    fewer than ``shingle_words`` words are one shingle. Rows with a null doc_id are kept and
    take part, but never name a component unless all of it is null. Repeated rows stay.
    Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_fingerprints(different.select("fingerprint"), max_bits))
    named = (different.join(found, different.fingerprint == found.node, "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``, the one with its name, with
    all columns. Of rows that share a doc_id one stays; rows with a null id stay only where a
    component has no other, and then one of them."""
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept._kept_id), "left_semi").dropDuplicates(["doc_id"])
