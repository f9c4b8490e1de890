"""Text quality by a small convolutional network over bytes, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text, small_batches

WIDTH, STRIDE, EMBEDDING, FILTERS = 12, 4, 6, 24
#: Filter positions of half a chunk; chunks overlap by half.
HALF = 64
#: Half chunks whose responses are computed at once.
BLOCK = 64


@dataclass
class ByteCNN:
    """Byte embeddings, filters over them, and weights that combine the pooled responses.

    A text is cut into overlapping chunks that cover all of it. Each filter's largest
    response in a chunk is taken; the largest and the mean over all chunks make the
    features of one logistic unit.
    """

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: np.ndarray

    @staticmethod
    def new(rng: np.random.Generator) -> ByteCNN:
        scale = (WIDTH * EMBEDDING) ** -0.5
        return ByteCNN(*(x.astype(np.float32) for x in (
            rng.normal(size=(256, EMBEDDING)), rng.normal(size=(WIDTH * EMBEDDING, FILTERS)) * scale * 1.5,
            np.zeros(FILTERS), rng.normal(size=2 * FILTERS) * 0.1, np.zeros(1))))

    def _windows(self, text: np.ndarray) -> np.ndarray:
        """Embedded bytes below each filter position, as a view."""
        flat = self.embed[text].reshape(-1)
        n = (len(text) - WIDTH) // STRIDE + 1
        return np.lib.stride_tricks.as_strided(flat, (n, WIDTH * EMBEDDING), (STRIDE * EMBEDDING * 4, 4), writeable=False)

    def pooled(self, text: bytes, positions: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest response of each filter in each half chunk, and where it is."""
        raw = np.frombuffer(text, np.uint8)
        per = HALF * STRIDE
        halves = max(1, -(-(len(raw) - WIDTH + STRIDE) // per))
        raw = np.concatenate([raw, np.zeros(halves * per + WIDTH - STRIDE - len(raw), np.uint8)]) if len(raw) < halves * per + WIDTH - STRIDE else raw
        tops, places = [], []
        for i in range(0, halves, BLOCK):
            n = min(BLOCK, halves - i)
            part = raw[i * per:(i + n) * per + WIDTH - STRIDE]
            found = (np.ascontiguousarray(self._windows(part)[: n * HALF]) @ self.filters).reshape(n, HALF, FILTERS)
            if positions:
                at = found.argmax(1)
                places.append(at + (np.arange(i, i + n) * HALF)[:, None])
                tops.append(np.take_along_axis(found, at[:, None], 1)[:, 0])
            else:
                tops.append(found.max(1))
        return np.maximum(np.concatenate(tops) + self.bias, 0), np.concatenate(places) if positions else None

    @staticmethod
    def chunks(halves: np.ndarray) -> np.ndarray:
        return halves if len(halves) == 1 else np.maximum(halves[:-1], halves[1:])

    def score(self, text: bytes) -> float:
        chunks = self.chunks(self.pooled(text)[0])
        return float(1 / (1 + np.exp(-(np.concatenate([chunks.max(0), chunks.mean(0)]) @ self.out + self.base[0]))))

    def _gradient(self, text: bytes, label: float, into: list[np.ndarray]) -> float:
        """Add the gradient of the log loss to ``into``; only the largest responses have one."""
        halves, places = self.pooled(text, positions=True)
        chunks = self.chunks(halves)
        pick = np.arange(len(chunks))[:, None] + (halves[1:] > halves[:-1] if len(halves) > 1 else np.zeros((1, FILTERS), int))
        top = chunks.argmax(0)
        features = np.concatenate([chunks.max(0), chunks.mean(0)])
        p = 1 / (1 + np.exp(-(features @ self.out + self.base[0])))
        delta = p - label
        into[3] += delta * features
        into[4] += delta
        each = np.full(chunks.shape, 1 / len(chunks), np.float32) * (delta * self.out[FILTERS:])
        each[top, np.arange(FILTERS)] += delta * self.out[:FILTERS]
        each[chunks <= 0] = 0
        at = np.take_along_axis(places, pick, 0)
        into[2] += each.sum(0)
        raw = np.frombuffer(text + bytes(HALF * STRIDE * 2 + WIDTH), np.uint8)
        seen = raw[(at * STRIDE)[:, :, None] + np.arange(WIDTH)]  # chunks x filters x width
        into[1] += np.einsum("cf,cfk->kf", each, self.embed[seen].reshape(*at.shape, -1))
        back = each[:, :, None, None] * self.filters.T.reshape(1, FILTERS, WIDTH, EMBEDDING)
        for e in range(EMBEDDING):
            into[0][:, e] += np.bincount(seen.ravel(), back[..., e].ravel(), 256)
        return -np.log(max(1e-12, p if label else 1 - p))

    def train(self, texts: list[bytes], labels: np.ndarray, rng: np.random.Generator, epochs: int, rate: float = 0.01, batch: int = 16) -> None:
        """Adam on the mean log loss."""
        own = [self.embed, self.filters, self.bias, self.out, self.base]
        first, second, step = [np.zeros_like(x) for x in own], [np.zeros_like(x) for x in own], 0
        steps = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                grads = [np.zeros(x.shape) for x in own]
                part = order[i:i + batch]
                for k in part:
                    self._gradient(texts[k], labels[k], grads)
                step += 1
                for x, g, m, v in zip(own, grads, first, second):
                    g = g / len(part)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    x -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5,
                sample_rows: int = 2_000, most_bytes: int = 100_000, epochs: int = 6, seed: int = 0) -> ByteCNN:
    """Train on labelled documents outside the held-out fold (see ``held_out``).

    At most ``sample_rows`` labels are picked by a hash of their id, null ones left out; those
    of their texts that have up to ``most_bytes`` UTF-8 bytes come to the driver. Without any
    row the network is as it began, and its scores say nothing.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    order = (F.xxhash64("doc_id"), "doc_id", "y")
    picked = known.where(~held_out(F.col("doc_id"), folds)).orderBy(*order).limit(sample_rows)
    rows = (id_and_text(docs).join(F.broadcast(picked), "doc_id")  # sample_rows small rows, so no text is shuffled
            .where(F.octet_length("text") <= most_bytes)
            .orderBy(*order).limit(sample_rows).select("text", "y").toArrow())
    rng = np.random.default_rng(seed)
    net = ByteCNN.new(rng)
    if rows.num_rows:
        net.train([t.encode("utf-8", "surrogatepass") for t in rows.column("text").to_pylist()], rows.column("y").to_numpy().astype(np.float32), rng, epochs)
    return net


def held_out(doc_id, folds: int = 5):
    """Whether the CRC-32 of the id's digits is divisible by ``folds``; a null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(docs: DataFrame, net: ByteCNN) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row of ``docs``, from its whole text.

    A null text is empty, and empty texts get the score of padding alone. Repeated rows and
    ids stay; other columns are ignored.
    """

    def apply(batches):
        for batch in small_batches(batches):
            scores = [net.score(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(apply, "doc_id long, score double")


def keep_quality(docs: DataFrame, net: ByteCNN, least: float) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns and no shuffle."""

    def apply(batches):
        for batch in small_batches(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([net.score(t or b"") >= least for t in texts], pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)
