"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's
positives, found by the threshold algorithm over sorted lists of the single dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import materialize

#: Rows whose sorted lists one task holds; every anchor visits every block.
BLOCK_ROWS = 4096
#: How deep the lists are read before the threshold is first looked at; doubled each time.
FIRST_DEPTH = 32

_HITS = "anchor long, slot int, row long, vec_id long, score long"


class Block:
    """Some rows (``vectors``: one per line, whole numbers) and, for each dimension, their order by it."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.labels, self.vectors = rows, ids, labels, vectors
        self.order = np.argsort(vectors, axis=0).T
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores ``low`` to ``high``: places and scores of the ``k`` allowed rows with the
        highest inner products with ``anchor``, ties by smaller id.

        Each list is read from the end where its products are largest. No unseen row scores above the
        sum of the products last read, so a window is done once that sum is strictly below its k-th score.
        """
        n, used = len(self.rows), np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        up = anchor[used] > 0
        score, seen = np.zeros(n), np.zeros(n, bool)
        found, depth, before, open_windows = np.empty(0, np.int64), min(FIRST_DEPTH, n), 0, range(len(low))
        while True:
            read = np.concatenate([self.order[used[up], n - depth:n - before].ravel(), self.order[used[~up], before:depth].ravel()])
            new = np.zeros(n, bool)
            new[read] = True
            new &= ~seen
            seen |= new
            new = np.flatnonzero(new & allowed)
            score[new] = self.vectors[new] @ anchor
            found = np.concatenate([found, new])
            threshold = np.where(up, self.values[used, n - depth], self.values[used, depth - 1]) @ anchor[used]
            scores, still = score[found], []
            for w in open_windows:
                inside = scores[(scores >= low[w]) & (scores <= high[w])]
                if threshold >= low[w] and not (len(inside) >= k and threshold < np.partition(inside, len(inside) - k)[len(inside) - k]):
                    still.append(w)
            open_windows = still
            if not still or depth == n:
                break
            before, depth = depth, min(2 * depth, n)
        out = []
        for a, b in zip(low, high):
            at = found[(scores >= a) & (scores <= b)]
            if len(at) > k:
                at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
            at = at[np.lexsort((self.rows[at], self.ids[at], -score[at]))][:k]
            out.append((at, score[at]))
        return out


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as lines of equal width; what a shorter one lacks is zero."""
    out, sizes = np.zeros((len(column), width)), np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search(stored: DataFrame, anchors: DataFrame, blocks: int, width: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each block for each score window (``slot``) of each anchor."""
    asking = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(True))
    held = stored.select("*", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                         *[F.lit(None).cast("array<long>").alias(c) for c in ("low", "high")])
    dealt = held.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks")

    def find(batches):
        parts, held_block, block = [], None, None
        for batch in batches:
            for cut in _runs(batch):
                number, asks = cut.column("block")[0].as_py(), cut.column("asks")[0].as_py()
                if number != held_block:
                    parts, held_block, block = [], number, None
                row, ids, labels = (cut.column(c).to_numpy() for c in ("row", "vec_id", "label"))
                own = _matrix(cut.column("vector"), width)
                if not asks:
                    parts.append((row, ids, labels, own))
                    continue
                if not parts:
                    continue
                block = block or Block(*(np.concatenate(x) for x in zip(*parts)))
                hits = []
                for i, (low, high) in enumerate(zip(cut.column("low").to_pylist(), cut.column("high").to_pylist())):
                    allowed = (block.labels == labels[i]) == same_label
                    allowed &= block.rows != row[i]
                    for slot, (at, score) in enumerate(block.best(own[i], allowed, np.array(low), np.array(high), k)):
                        hits.append((np.full(len(at), row[i]), np.full(len(at), slot, np.int32), block.rows[at], block.ids[at], score.astype(np.int64)))
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*hits)], names=["anchor", "slot", "row", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row"))
    return dealt.mapInArrow(find, _HITS).withColumn("place", place).where(F.col("place") <= k)


def _runs(batch: pa.RecordBatch):
    """The parts of a batch with one block, and rows of one kind."""
    key = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``anchors`` holds.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two rows.
    An anchor's positives are the ``positives`` best other rows of its label. For each, the best
    ``negatives`` rows of other labels follow whose scores are ``least_percent`` to ``most_percent``
    of the positive's. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; a positive without such rows has none.

    Rows with a null label or vector, or a null or non-finite component, take no part. A repeated row
    counts as often as it is there, as an anchor too. Null ids come last among ties. A shorter vector
    lacks nothing but zeros. Vectors whose products could exceed 53 bits are refused, as their scores
    would not be exact. Other columns are ignored.
    """
    last_id = (1 << 63) - 1  # stands for a null id
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
            .select(F.coalesce(F.col("vec_id").cast("long"), F.lit(last_id)).alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("embedding").cast("array<double>").alias("vector"), F.col("_anchor").alias("is_anchor"))
            .where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    # The number of a row is stored, so it stays the same whatever is computed again.
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "negative-vectors")
    n, width, largest = rows.agg(F.count("*"), F.max(F.size("vector")),
                                 F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    width = max(1, width or 0)
    if (largest or 0) ** 2 * width >= 2 ** 53:
        raise ValueError(f"components up to {largest:.0f} are too large for exact scores; lower the scale")
    blocks = max(1, -(-n // BLOCK_ROWS))
    stored, asking = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")
    every = [F.array(F.lit(x)).alias(c) for c, x in (("low", -(1 << 62)), ("high", 1 << 62))]
    near = materialize(_search(stored, asking.select("*", *every), blocks, width, positives, True), "positives")
    slots = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("found"))
    # 30 s' <= 100 s <= 90 s' for whole numbers s, s'.
    whole = lambda s, percent, up: (F.floor((s * percent + (99 if up else 0)).cast("decimal(38,0)") / 100)).cast("long")
    windows = (asking.join(slots, asking.row == slots.anchor)
               .withColumn("low", F.transform("found", lambda p: whole(p.score, least_percent, True)))
               .withColumn("high", F.transform("found", lambda p: whole(p.score, most_percent, False))).drop("found", "anchor"))
    hard = _search(stored, windows, blocks, width, negatives, False)
    near = near.select("anchor", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = asking.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    real = lambda c: F.nullif(F.col(c), F.lit(last_id)).alias(c)
    return (hard.join(near, ["anchor", "slot"]).join(names, "anchor")
            .select(real("anchor_id"), real("positive_id"), F.col("place").alias("rank"), real("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
