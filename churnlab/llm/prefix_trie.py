"""The trie of conversation prefixes: which turns conversations share from their start on, and what
a cache of shared prefixes saves.

Conversations are split into ranges of their turn-id sequences. Each range is a padded matrix whose
sorted lines give all nodes of the trie at once; nodes that reach over the edge of a range are joined.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import materialize

#: Turns of different conversations in one range.
RANGE_TURNS = 400_000
#: Columns of a matrix that are sorted at once; only longer conversations go on to the next ones.
MATRIX_TURNS = 64
#: Ids of equal conversations in one row.
ID_RANGE = 4096
#: Parts into which the children of one node are split where they look up their parent.
SALTS = 16

_TURNS = "array<struct<a:bigint,b:bigint,chars:int>>"
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
_NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and its ``turns`` in order, from rows (conv_id, turn, role, text).

    A turn is a 128-bit id of its role and text, and the text's length in code points; the texts
    stay behind. A null turn number comes first, a null role or text is empty. Turns with the same
    number have a fixed but arbitrary order. Rows with a null conv_id belong to no conversation.
    A conversation's ids, 20 bytes a turn, must fit one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("text"), role).alias("b"),
                    F.char_length(text).alias("chars"))
    return (conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.chars.alias("chars"))).alias("turns")))


def _equal_start(x: Column, y: Column) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def _different_sequences(sequences: DataFrame, parts: int) -> DataFrame:
    """Each different sequence once, in ranges (``part``): its number of conversations, the smallest id,
    and the SHA-256 of all ids in ascending order.

    Ids of equal conversations are first put together in stretches of at most ID_RANGE, which
    pass through the hash one by one, so no group of copies is ever held.
    """
    # Hashes stand for the sequence, which is carried along.
    alike = [F.xxhash64("turns").alias("h"), F.xxhash64(F.reverse("turns"), F.size("turns")).alias("g")]
    stretch = F.floor(F.col("conv_id") / ID_RANGE).alias("stretch")
    rows = (sequences.groupBy(*alike, stretch).agg(F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                                                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
            .repartitionByRange(parts, "turns").sortWithinPartitions("turns", "stretch").select("h", "g", "turns", "conv_id", "n", "ids"))

    def joined(batches):
        part, open_row = TaskContext.get().partitionId(), None
        for batch in batches:
            ids, (h, g, first, n) = batch.column("ids"), (batch.column(c).to_pylist() for c in ("h", "g", "conv_id", "n"))
            out = []
            for i in range(batch.num_rows):
                text = ids[i].as_py().encode()
                if open_row and open_row[0] == (h[i], g[i]):
                    open_row[4].update(b"," + text)
                    open_row[3] += n[i]
                    open_row[2] = min(open_row[2], first[i])
                    continue
                if open_row:
                    out.append(open_row)
                open_row = [(h[i], g[i]), batch.column("turns").slice(i, 1), first[i], n[i], hashlib.sha256(text)]
            if out:
                yield _sequence_rows(out, part)
        if open_row:
            yield _sequence_rows([open_row], part)

    return rows.mapInArrow(joined, f"part int, turns {_TURNS}, conv_id long, n long, ends string")


def _sequence_rows(rows: list, part: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(rows), pa.int32()), pa.concat_arrays([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.int64()),
         pa.array([r[3] for r in rows], pa.int64()), pa.array([r[4].hexdigest() for r in rows])], names=["part", "turns", "conv_id", "n", "ends"])


def _sorted_blocks(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int):
    """Sort sequences of turn ids (shorter ones first) by padded matrices of ``width`` turns at a time.

    Yields for each matrix its first column, the lines that reach it in order, and ``changed``: for
    each line and column, whether the sequence up to there differs from the line before.
    """
    lines, group, first = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    while len(lines):
        place = np.arange(first, first + width)
        inside = place < sizes[lines, None]
        matrix = np.where(inside, ids[np.minimum(starts[lines, None] + place, max(0, len(ids) - 1))] if len(ids) else -1, -1)
        order = np.lexsort((*matrix.T[::-1], group))
        lines, matrix, group = lines[order], matrix[order], group[order]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = np.logical_or.accumulate((matrix[1:] != matrix[:-1]) | (group[1:] != group[:-1])[:, None], axis=1)
        yield first, lines, matrix, changed
        group = np.cumsum(changed[:, -1])
        more = sizes[lines] > first + width
        lines, group, first = lines[more], group[more], first + width


def _range_nodes(table: pa.Table, width: int) -> pa.Table:
    """The nodes of one range. Sums over its lines alone; ``key`` marks nodes that other ranges have too."""
    turns = pa.concat_arrays(table.column("turns").chunks)
    starts, sizes = turns.offsets.to_numpy()[:-1].astype(np.int64), np.diff(turns.offsets.to_numpy()).astype(np.int64)
    a, b, chars = (turns.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    conv, n = (table.column(c).to_numpy() for c in ("conv_id", "n"))
    ends = np.array(table.column("ends").to_pylist(), object)
    before, after = table.column("before")[0].as_py(), table.column("after")[0].as_py()
    # Turn ids in the order of their two halves.
    order = np.lexsort((b, a))
    new = np.r_[False, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])][: len(a)]
    ids = np.empty(len(a), np.int64)
    ids[order] = np.cumsum(new)
    total = np.r_[0, np.cumsum(chars, dtype=np.int64)]  # code points before each turn
    upto = lambda lines, depth: total[starts[lines] + depth] - total[starts[lines]]

    # First the order of all lines and how many turns each shares with the one before.
    rank, shared = np.zeros(len(conv), np.int64), np.zeros(len(conv), np.int64)
    position = np.arange(len(conv))
    for first, lines, matrix, changed in _sorted_blocks(ids, starts, sizes, width):
        position = np.sort(rank[lines]) if first else position
        rank[lines] = position
        shared[lines] = np.where(shared[lines] >= first, first + np.where(changed.any(1), changed.argmax(1), width), shared[lines])
    line = np.argsort(rank)
    shared = np.minimum(shared, sizes)
    shared[line[0]] = before
    follows = np.r_[shared[line[1:]], after]
    leaf = np.empty(len(line), np.int64)
    leaf[line] = follows < sizes[line]
    whole, common = upto(np.arange(len(conv)), sizes), upto(np.arange(len(conv)), np.maximum(shared, 0))
    saved = n * whole - whole + common
    # The prefixes that the first and the last line share with other ranges.
    edges = [(0, 0, _prefix_keys(a, b, starts[line[0]], before)), (-1, len(line) - 1, _prefix_keys(a, b, starts[line[-1]], after))]

    out = []
    up, up_key = np.full(len(conv), None, object), np.full(len(conv), None, object)  # of each line's last node

    def add(depth: int, lines: np.ndarray, cuts: np.ndarray, real: np.ndarray) -> None:
        """Nodes of one depth: each run of ``lines`` from a cut to the next is one if ``real``."""
        head, tail = lines[cuts], lines[np.r_[cuts[1:], len(lines)] - 1]
        convs, many = np.minimum.reduceat(conv[lines], cuts), np.add.reduceat(n[lines], cuts)
        at = upto(head, np.where(real, depth - 1, 0)) if depth else np.zeros(len(cuts), np.int64)
        # A node starts the turns below it once, whatever its first line shares with the line before.
        save = np.add.reduceat(saved[lines], cuts) - many * at + np.where(shared[head] < depth, at - common[head], 0)
        children = np.add.reduceat(((shared[lines] <= depth) & (sizes[lines] > depth)).astype(np.int64), cuts)
        keys = [None] * len(cuts)
        for i, edge, known in edges:
            if depth < len(known) and rank[(head, tail)[i][i]] == edge:
                keys[i] = known[depth]
        keys = np.array([*keys, None], object)[:-1]
        r = np.flatnonzero(real)
        exact = np.where(sizes[head] == depth, ends[head], _NO_IDS)
        out.append([x[r] for x in (convs, np.full(len(cuts), depth), up[head], many, children, np.add.reduceat(leaf[lines], cuts),
                                   save, exact, keys, up_key[head])])
        runs = np.diff(np.r_[cuts, len(lines)])
        up[lines], up_key[lines] = np.repeat(convs, runs), np.repeat(keys, runs)

    add(0, line, np.zeros(1, np.int64), np.ones(1, bool))
    for first, lines, matrix, changed in _sorted_blocks(ids, starts, sizes, width):
        for j in range(min(width, int(sizes[lines].max()) - first)):
            cuts = np.flatnonzero(changed[:, j])
            add(first + j + 1, lines, cuts, matrix[cuts, j] >= 0)
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names = [c.split() for c in _NODES.split(", ")]
    return pa.table({name: pa.array(np.concatenate(x), types[kind]) for (name, kind), x in zip(names, zip(*out))})


def _prefix_keys(a: np.ndarray, b: np.ndarray, start: int, reach: int) -> list[bytes]:
    """A 128-bit key of each of the first ``reach`` + 1 prefixes, the empty one included."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for i in range(start, start + reach + 1):
        keys.append(state.copy().digest())
        if i < start + reach:
            state.update(a[i].tobytes() + b[i].tobytes())
    return keys


def trie_nodes(sequences: DataFrame, range_turns: int = RANGE_TURNS, matrix_turns: int = MATRIX_TURNS) -> DataFrame:
    """One row for each different prefix of the ``turns`` of ``sequences`` (conv_id, turns; one row for each
    conversation, see ``turn_sequences``), the empty one included.

    conv_id is the smallest conversation that starts with the prefix, depth its number of turns and
    parent_conv_id the conv_id of the prefix without its last turn (null for the empty one). n_convs counts
    the conversations that start with it, n_children its longer prefixes by one turn, n_leaves the prefixes
    from here on that nothing continues. saved_tokens is what a cache saves from here on: for each
    prefix, the code points of its last text for every conversation but one. ends_sha256 identifies the
    conversations that end here, by their ids in ascending order, joined by commas.

    Conversations without turns count for the empty prefix alone. No conversations give no rows.
    """
    spark = sequences.sparkSession
    sequences = materialize(sequences.select("conv_id", "turns"), "conversations")
    turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // range_turns))
    ranges = materialize(_different_sequences(sequences, parts), "conversation-ranges")
    # Two sequences for each range; only two numbers of each range are kept.
    ends = ranges.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("part")
    shares = lambda x, y: F.coalesce(_equal_start(F.col(x), F.col(y)), F.lit(-1))
    edges = (ends.withColumn("last", F.lag("high").over(order)).withColumn("next", F.lead("low").over(order))
             .select("part", shares("last", "low").alias("before"), shares("high", "next").alias("after")))

    def nodes_of(rows: pa.Table) -> pa.Table:
        return _range_nodes(rows, matrix_turns)

    nodes = ranges.join(edges, "part").groupBy("part").applyInArrow(nodes_of, _NODES)
    nodes = materialize(nodes, "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    over = (nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), *sums,
        F.coalesce(F.max(F.nullif("ends_sha256", F.lit(_NO_IDS))), F.lit(_NO_IDS)).alias("ends_sha256"), F.first("parent_key").alias("parent_key")))
    over = materialize(over.select(nodes.columns), "trie-edges")
    waiting = nodes.where("key is null and parent_key is not null").union(over.where("parent_key is not null"))
    # The empty prefix may have most of the nodes as children.
    names = over.select(F.col("key").alias("of"), F.col("conv_id").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    own = F.pmod(F.xxhash64("conv_id", "depth"), F.lit(SALTS)).cast("int")
    named = waiting.withColumn("own", own).join(names, (F.col("parent_key") == F.col("of")) & (F.col("own") == F.col("salt")))
    columns = nodes.columns[:8]
    return (nodes.where("key is null and parent_key is null").select(columns)
            .union(over.where("parent_key is null").select(columns))
            .union(named.withColumn("parent_conv_id", F.col("found")).select(columns)))
