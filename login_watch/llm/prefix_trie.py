"""A trie of the openings that conversations share, for reusing computed prefixes.

Identical conversations are first collapsed into weighted sequences. Sequences that continue in longer
ones are dropped by an anti join, which leaves the trie's leaves. Every prefix of a weighted sequence
then adds its weight to the node that it names. No text is shuffled after the turns have been read: a
node is named by a digest that chains the turns up to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from login_watch.session import saved

IDS_AT_ONCE_BITS = 12


def paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, rest) from ``conversations`` (conv_id, messages of role and text).

    ``path`` names the nodes from the root, which is empty, to the conversation's end. ``rest`` holds,
    for each of them, the words in the texts from its last turn on.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = batch.column(1)
            turns = messages.flatten()
            roles, texts = (turns.field(i).cast(pa.binary()).to_pylist() for i in range(2))
            ends = np.cumsum([0, *(n or 0 for n in messages.value_lengths().to_pylist())])
            named, rests = [], []
            for start, end in zip(ends[:-1], ends[1:]):
                path, words = [b""], [0]
                for role, text in zip(roles[start:end], texts[start:end]):
                    role, text = role or b"", text or b""
                    turn = hashlib.sha256(b"%b%d:%b" % (path[-1], len(role), role))
                    turn.update(text)
                    path.append(turn.digest()[:16])
                    words.append(len(text.split()))
                named.append(path)
                rests.append(np.cumsum(words[::-1])[::-1])
            columns = [batch.column(0), pa.array(named, pa.list_(pa.binary())), pa.array(rests, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "rest"])

    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "messages")
    return known.mapInArrow(chain, "conv_id long, path array<binary>, rest array<long>")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``conversations`` (conv_id, messages), and where conversations end.

    A node is a distinct sequence of first turns (role, text); its members are the conversations that
    begin with it. Nodes have ``key``, ``parent`` (null for the root), ``depth``, ``conv_id`` (the
    smallest member), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_words``: summed over its
    subtree, the words of a node's last text for each member but one. The second table has (key,
    conv_id) for each conversation.

    Null messages are a conversation without turns, which belongs to the root; null roles and texts
    are empty. Repeated rows count each. Rows without conv_id are left out, as nothing can name them.
    Other columns are ignored; an empty table has no nodes. One conversation must fit a task's memory.
    """
    each = saved(paths(conversations), "conversation_paths")
    ends = each.select(F.element_at("path", -1).alias("key"), "conv_id")
    # Equal keys have equal paths, so any row's will do.
    sequences = saved(
        each.groupBy(F.element_at("path", -1).alias("key")).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("rest").alias("rest")
        ),
        "sequences",
    )
    continued = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("key"))
    leaves = sequences.join(continued, "key", "left_anti").select("key", F.lit(1).alias("leaf"))

    # Each node's words are to be taken off once: by the sequence with its smallest conv_id. From the
    # first such node on, that sequence has the smallest conv_id of all nodes on its path.
    first = F.min(F.struct("conv_id", "sequence")).alias("first")
    members = sequences.select("conv_id", F.col("key").alias("sequence"), F.posexplode("path").alias("depth", "node"))
    owners = members.groupBy("node", "depth").agg(first).groupBy(F.col("first.sequence").alias("key")).agg(F.min("depth").alias("owned_from"))

    def steps(key, depth):
        once = F.coalesce(F.get("rest", F.greatest(depth, F.coalesce("owned_from", F.size("path")))), F.lit(0))
        return F.struct(
            key.alias("key"),
            F.get("path", depth - 1).alias("parent"),
            depth.alias("depth"),
            (F.col("n_convs") * F.get("rest", depth) - once).alias("saved_words"),
        )

    prefixes = (
        sequences.join(leaves, "key", "left").join(owners, "key", "left")
        .select("conv_id", "n_convs", "leaf", F.inline(F.transform("path", steps)))
    )
    nodes = saved(
        prefixes.groupBy("key", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum("saved_words").alias("saved_words"),
        ),
        "trie_nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    return nodes.join(children, "key", "left").fillna(0, ["n_children"]), ends


def list_digests(ends: DataFrame) -> DataFrame:
    """(key, sha256) over each key's decimal conv_ids, ascending and joined by commas.

    Ids are joined in parallel, by ranges of ids; one task then reads a key's ranges in order, one
    at a time, so a key of any size needs little memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_key == key:
                    digest.update(b"," + ids)
                else:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = next_key, hashlib.sha256(ids)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "sha256"])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = ends.groupBy("key", F.shiftright("conv_id", IDS_AT_ONCE_BITS).alias("range")).agg(ids.cast("binary").alias("ids"))
    ordered = ranges.repartition("key").sortWithinPartitions("key", "range")
    return ordered.select("key", "ids").mapInArrow(digests, "key binary, sha256 string")


def describe_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conv_id, messages) with nodes named by conv_id and depth.

    ``parent_conv_id`` is the smallest member of the parent. ``ends_sha256`` digests the conversations
    that end at the node. See ``prefix_trie`` for the other columns and for odd input.
    """
    nodes, ends = prefix_trie(conversations)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(list_digests(ends), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_words").alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
