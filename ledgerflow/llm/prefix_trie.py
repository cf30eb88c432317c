"""Shared beginnings of conversations as a trie, from sorted turn sequences and their common prefix lengths."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.sources.tables import sized_broadcast

SLOT_TURNS = 500_000    # turns of the sorted sequences that one task holds
ID_BLOCK = 1_000        # neighbouring conversation ids written out together
KEY = 32                # characters that stand for a turn
NOTHING = hashlib.sha256().hexdigest()

NODE = ("depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, sequence string, open_key string, open_parent string")


def digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's comma-joined ids, from blocks of ids in order; a list is never held whole."""
    current, state = None, None
    for batch in batches:
        done = []
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
            if sequence != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = sequence, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.record_batch({"sequence": pa.array([d[0] for d in done], pa.string()), "ends": pa.array([d[1] for d in done], pa.string())})
    if state:
        yield pa.record_batch({"sequence": pa.array([current]), "ends": pa.array([state.hexdigest()])})


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: at level k, the minimum of the 2^k values from each position on."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def lowest(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minimum of each range, ends included, by two overlapping entries of the table."""
    level = np.frexp(right - left + 1)[1] - 1
    out = np.empty(len(left), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][left[at]], table[k][right[at] - (1 << k) + 1])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last sequence that share the first ``depth`` turns with sequence ``at``, each found by binary search.

    ``table`` holds the common prefix lengths: its value i belongs to the sequences i and i + 1.
    """
    left, right, n = at.copy(), at.copy(), len(table[0])
    for k in reversed(range(len(table))):
        step = 1 << k
        to = np.maximum(left - step, 0)
        left = np.where((left >= step) & (table[k][np.minimum(to, len(table[k]) - 1)] >= depth), to, left)
        to = np.minimum(right, len(table[k]) - 1)
        right = np.where((right + step <= n) & (table[k][to] >= depth), right + step, right)
    return left, right


def common_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of leading turns that each sequence shares with the next."""
    both = np.minimum(lengths[:-1], lengths[1:])
    firsts = np.cumsum(both) - both
    within = np.arange(both.sum()) - np.repeat(firsts, both)
    differ = np.flatnonzero(keys[np.repeat(starts[:-1], both) + within] != keys[np.repeat(starts[1:], both) + within])
    place = np.searchsorted(differ, firsts)
    found = np.append(differ, np.iinfo(np.int64).max)[place] - firsts
    return np.minimum(found, both)


def prefix_keys(path: str) -> list[str]:
    """A name for each beginning of a sequence, the empty one first."""
    state, names = hashlib.md5(), []
    for at in range(0, len(path) + 1, KEY):
        names.append(state.hexdigest())
        state.update(path[at:at + KEY].encode())
    return names


def slot_nodes(rows: pa.Table) -> pa.Table:
    """Trie nodes of one slot of the sorted sequences, with what the slot adds to each.

    The neighbouring slots' nearest sequences lie at the ends with no conversations of their own (``n`` = 0). Nodes that
    reach them carry an ``open_key``, as other slots hold more of them. What belongs to a node just once is counted where
    the first sequence with that node lies, so all figures but ids add up over slots.
    """
    rows = rows.sort_by([("path", "ascending"), ("n", "ascending")])
    paths, weight, first_id = rows["path"].to_pylist(), rows["n"].to_numpy(), rows["first_id"].to_numpy()
    lengths = np.array([len(p) // KEY for p in paths])
    starts = np.cumsum(lengths) - lengths
    keys = np.frombuffer("".join(paths).encode(), f"S{KEY}")
    chars = np.concatenate([[0], np.cumsum(rows["chars"].combine_chunks().flatten().to_numpy())]).astype(np.int64)
    real = weight > 0
    last = len(paths) - 1
    shared = common_turns(keys, starts, lengths) if last else np.zeros(0, np.int64)
    table = minima(shared) if last else []
    before, after = np.append(-1, shared), np.append(shared, -1)

    at = np.concatenate([np.arange(last + 1), np.arange(last)])
    depth = np.concatenate([lengths, shared])
    left, right = extents(table, at, depth) if last else (at, at)
    spans, one, of = np.unique(left * (last + 1) + right, return_index=True, return_inverse=True)
    left, right, deepest = left[one], right[one], depth[one]
    branches = np.bincount(of[last + 1:], real[1:], len(spans)).astype(np.int64)    # members that open a further child

    total = lambda values: np.concatenate([[0], np.cumsum(np.where(real, values, 0))])
    inside = lambda sums: sums[right + 1] - sums[left]
    whole = chars[starts + lengths] - chars[starts]
    own = total(whole - (chars[starts + np.maximum(before, 0)] - chars[starts]))
    members, leaves = inside(total(weight)), inside(total(after < lengths))
    spent, later = inside(total(weight * whole)), own[right + 1] - own[left + 1]
    ids = minima(first_id)
    smallest = lowest(ids, left, right)

    above = np.maximum(before[left], after[right])      # depth of the parent of the span's topmost node
    parent_left, parent_right = extents(table, left, above) if last else (left, right)
    parent_smallest = lowest(ids, parent_left, parent_right)
    reach = lambda a, b: np.where(~real[a], 1, np.where(~real[b], 2, 0))            # which neighbour a span holds

    keep = np.flatnonzero(members > 0)
    count = (deepest - above)[keep]
    span = np.repeat(keep, count)
    d = above[span] + 1 + np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
    bottom, top, starts_here = d == deepest[span], d == above[span] + 1, real[left[span]]
    member = np.where(starts_here, left[span], np.minimum(left[span] + 1, last))
    shared_chars = chars[starts[member] + np.maximum(d - 1, 0)] - chars[starts[member]]
    distinct = later[span] + np.where(starts_here, whole[left[span]] - shared_chars, 0)
    children = np.where(bottom, branches[span], 0) + (starts_here & (lengths[left[span]] > d))
    names = {1: prefix_keys(paths[0]), 2: prefix_keys(paths[-1])}
    side = reach(left, right)[span]
    parent_side = np.where(top, reach(parent_left, parent_right)[span], side)
    name = lambda sides, depths: pa.array([names[s][x] if s and x >= 0 else None for s, x in zip(sides.tolist(), depths.tolist())], pa.string())
    ended = np.flatnonzero(bottom & starts_here & (lengths[left[span]] == d))
    sequence = np.full(len(span), None, object)
    sequence[ended] = [hashlib.md5(paths[i].encode()).hexdigest() for i in left[span][ended]]
    return pa.table({
        "depth": pa.array(d), "conv_id": pa.array(smallest[span]),
        "parent_conv_id": pa.array(np.where(top, parent_smallest[span], smallest[span]), mask=d == 0),
        "n_convs": pa.array(members[span]), "n_children": pa.array(children.astype(np.int64)), "n_leaves": pa.array(leaves[span]),
        "saved_tokens": pa.array(spent[span] - members[span] * shared_chars - distinct),
        "sequence": pa.array(sequence, pa.string()), "open_key": name(side, d), "open_parent": name(parent_side, d - 1)})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns follow ``turn``, null first, equal ones in a
    fixed order. Null roles and texts count as empty. ``conversations`` may name further ids without a turn. Rows without
    a conversation id belong to no conversation; without any conversation there is no node.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the beginning one turn shorter. ``n_convs`` counts members,
    ``n_children`` next turns, ``n_leaves`` beginnings below (or here) that nobody continues. ``saved_tokens`` tells how many
    characters a shared cache of this part of the trie saves. ``ends_sha256`` hashes the ids of members that end here.

    Turns travel as hashes. Equal sequences become one row before they are sorted into slots, so copies cost nothing;
    one conversation's hashes must fit in a task. Within a slot, every common prefix finds its first and last member by
    range minima. Only nodes that reach into another slot are summed again.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    said = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", key.alias("key"), F.length(text).alias("chars")).alias("said")))
    if conversations is not None:
        missing = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        said = said.unionByName(missing, allowMissingColumns=True)
    talks = (said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
             .select("conv_id", F.array_join("said.key", "").alias("path"), F.col("said.chars").alias("chars")))
    talks = stored(talks.withColumn("sequence", F.md5("path")), "trie-conversations")

    blocks = (talks.groupBy("sequence", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = (blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
            .mapInArrow(digest_lists, "sequence string, ends string"))

    distinct = talks.groupBy("path").agg(F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("first_id"))
    amount = talks.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    slots = stored(distinct.repartitionByRange(amount // SLOT_TURNS + 1, "path").withColumn("slot", F.spark_partition_id()), "trie-slots")
    in_order = Window.orderBy("slot")
    edge = F.struct("path", "chars")
    edges = (slots.groupBy("slot").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
             .select("slot", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("near"))
             .select("slot", F.explode("near").alias("near")).where("near is not null")
             .select("near.path", "near.chars", F.lit(0).cast("bigint").alias("n"), F.lit((1 << 63) - 1).alias("first_id"), "slot"))
    nodes = stored(slots.unionByName(edges).groupBy("slot").applyInArrow(slot_nodes, NODE), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (nodes.where("open_key is not null").groupBy("depth", "open_key")
              .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("sequence").alias("sequence"), F.max("open_parent").alias("open_parent")))
    merged = stored(merged, "trie-open-nodes")
    parents = merged.select(F.col("open_key").alias("open_parent"), F.col("conv_id").alias("open_parent_id"))
    return (nodes.where("open_key is null").unionByName(merged, allowMissingColumns=True)
            .join(sized_broadcast(parents), "open_parent", "left").join(ends, "sequence", "left")
            .select("conv_id", "depth", F.coalesce("open_parent_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")))
