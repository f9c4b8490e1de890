"""Near-duplicate embedding vectors through inverted lists and product-quantised residuals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import connected_components, spread_groups, star_edges
from churnlab.session import materialize

#: Stored vectors of an inverted list that one task holds; longer lists are spread.
GROUP = 20_000


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _centres(x: np.ndarray, n: int, rng: np.random.Generator, turns: int = 12) -> np.ndarray:
    """Up to ``n`` centres of the rows of ``x`` by Lloyd's iterations."""
    centres = x[rng.choice(len(x), min(n, len(x)), replace=False)]
    for _ in range(turns):
        near = np.concatenate([_distances(x[i:i + 2000], centres).argmin(1) for i in range(0, len(x), 2000)])
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres of the inverted lists and one codebook per subspace of the residuals."""

    centres: np.ndarray  # lists x dimensions
    books: np.ndarray  # subspaces x codes x dimensions of a subspace

    @staticmethod
    def fit(sample: np.ndarray, lists: int, subspaces: int, seed: int = 0) -> VectorIndex:
        """``sample``: vectors of length one, with dimensions that ``subspaces`` divides."""
        rng = np.random.default_rng(seed)
        centres = _centres(sample, lists, rng)
        rest = sample - centres[_distances(sample, centres).argmin(1)]
        parts = rest.reshape(len(sample), subspaces, -1)
        return VectorIndex(centres, np.stack([_centres(parts[:, s], min(256, len(sample)), rng) for s in range(subspaces)]))

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each row's residual in its list, and the length that they miss it by."""
        parts = (x - self.centres[lists]).reshape(len(x), len(self.books), -1)
        codes = np.stack([_distances(parts[:, s], book).argmin(1) for s, book in enumerate(self.books)], 1)
        missed = parts - np.stack([book[codes[:, s]] for s, book in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.sqrt((missed ** 2).sum((1, 2)))

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each row, and (row, list) for every list within ``reach`` of it: as far
        as the row is from the plane halfway between the list's centre and its own."""
        far = _distances(x, self.centres)
        own = far.argmin(1)
        apart = np.sqrt(_distances(self.centres, self.centres))[own]
        plane = (far - far.min(1)[:, None]) / (2 * np.maximum(apart, 1e-12))
        plane[np.arange(len(x)), own] = 0
        return own, *np.nonzero(plane <= reach)

    def search(self, x: np.ndarray, cell: int, codes: np.ndarray, missed: np.ndarray, radius: float) -> np.ndarray:
        """Which stored vectors of list ``cell`` may lie within ``radius`` of each row: distances
        are summed from one table per subspace; what the codes miss is allowed for in full."""
        parts = (x - self.centres[cell]).reshape(len(x), len(self.books), -1)
        total = np.zeros((len(x), len(codes)), np.float32)
        for s, book in enumerate(self.books):
            total += _distances(parts[:, s], book).astype(np.float32)[:, codes[:, s]]
        return np.sqrt(total) <= radius + missed[None, :] + 1e-3


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, shorter ones filled up with zeros."""
    cuts, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(cuts)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(cuts[0], cuts[-1]) - np.repeat(cuts[:-1], sizes)] = values[cuts[0]:cuts[-1]]
    return out


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, sample_rows: int = 20_000,
                 subspaces: int = 8, reach: float = 0.35) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest vec_id
    that links reach, and ``kept`` marks the row with that id. Vectors that are null, empty,
    zero, or hold null or non-finite components have no links and name themselves. Shorter
    vectors count as filled up with zeros. Equal vectors are compared once and counted as
    often as they occur. Other columns are ignored.

    The index (about sqrt(n) lists, ``subspaces`` codes of 256 values) is fitted on at most
    ``sample_rows`` vectors, and every vector is stored and searched. A vector asks the lists
    whose border is within ``reach`` times the linking distance: an offset of that length
    points across a given border by more than a fraction of it only rarely, the more so the
    more dimensions there are. What is found is checked exactly; a smaller ``reach`` may miss
    links, never add any. Raise it to 1 for a search that misses none.
    """
    value = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
    length = F.aggregate(value, F.lit(0.0), lambda a, x: a + x * x)
    good = F.coalesce((length > 0) & (length < float("inf")), F.lit(False))
    different = materialize(rows.where(good & F.col("vec_id").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("item"), F.count("*").alias("n")), "vectors")
    total, width = different.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    width = -(-width // subspaces) * subspaces
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    schema = "key long, item long, asks boolean, cell int, n long, codes binary, missed double, vector binary"

    picked = different.orderBy(F.xxhash64("item"), "item").limit(sample_rows).toArrow().column("embedding").combine_chunks()
    sample = _matrix(picked, width) if total else np.ones((1, width))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    index = VectorIndex.fit(sample, max(1, min(int(total ** 0.5), len(sample) // 40)), subspaces)

    def store(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            raw = _matrix(batch.column("embedding"), width)
            x = raw / np.linalg.norm(raw, axis=1)[:, None]
            own, row, cell = index.probes(x, reach * radius)
            codes, missed = index.encode(x, own)
            row, cell = np.concatenate([np.arange(len(x)), row]), np.concatenate([own, cell])
            asks = np.arange(len(row)) >= len(x)
            packed, coded = pa.array([v.tobytes() for v in raw]), [c.tobytes() for c in codes]
            yield pa.RecordBatch.from_arrays([
                pa.array(cell.astype(np.int64)), batch.column("item").take(row), pa.array(asks), pa.array(cell.astype(np.int32)),
                batch.column("n").take(row), pa.array(coded + [None] * int(asks.sum()), pa.binary()), pa.array(missed[row]), packed.take(row)],
                names=["key", "item", "asks", "cell", "n", "codes", "missed", "vector"])

    def compare(batches):
        held, at = None, None
        for batch in batches:
            key = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            item, n, asks, missed = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("item", "n", "asks", "missed"))
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                first = b - int(asks[a:b].sum())
                if key[a] != at:
                    held, at = None, key[a]
                if first > a:
                    raw = np.frombuffer(b"".join(batch.column("vector").slice(a, first - a).to_pylist())).reshape(-1, width)
                    new = (item[a:first], n[a:first], missed[a:first], raw, np.linalg.norm(raw, axis=1),
                           np.frombuffer(b"".join(batch.column("codes").slice(a, first - a).to_pylist()), np.uint8).reshape(-1, subspaces))
                    held = new if held is None else tuple(map(np.concatenate, zip(held, new)))
                if held is None:
                    continue
                ids, counts, miss, stored, norms, codes = held
                for i in range(first, b, 128):
                    mine = item[i:min(i + 128, b)]
                    raw = np.frombuffer(b"".join(batch.column("vector").slice(i, len(mine)).to_pylist())).reshape(-1, width)
                    norm = np.linalg.norm(raw, axis=1)
                    q, s = np.nonzero(index.search(raw / norm[:, None], batch.column("cell")[i].as_py(), codes, miss, radius))
                    links = np.concatenate([np.einsum("ij,ij->i", raw[q[k:k + 20_000]], stored[s[k:k + 20_000]]) for k in range(0, len(q), 20_000)] or [np.empty(0)])
                    good = (links / (norm[q] * norms[s]) >= min_cosine) & (mine[q] != ids[s])
                    q, s = q[good], s[good]
                    if len(q):
                        a_, b_ = star_edges(mine[q], ids[s])
                        links = np.bincount(q, counts[s], len(mine)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([mine, a_])), pa.array(np.concatenate([mine, b_])),
                                                          pa.array(np.concatenate([links, np.zeros(len(a_), np.int64)]))], names=["a", "b", "n"])

    dealt = spread_groups(different.mapInArrow(store, schema), GROUP)
    found = materialize(dealt.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    names = connected_components(found.where("a <> b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("links"))
    known = (different.join(links, "item", "left").join(names, F.col("item") == F.col("node"), "left")
             .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                     F.coalesce("component", "item").alias("component")))
    return (rows.join(known, good & F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("same")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
