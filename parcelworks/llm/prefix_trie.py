"""The trie of conversation beginnings, aggregated by ROLLUP over turns in columns.

A conversation lies in rows of eight turn ids, one column per position. ROLLUP
over these columns aggregates every beginning of every conversation at once. A
longer conversation goes on in further rows, keyed by the node that the row
before ends in, so the depth of the trie has no limit and costs no extra step.

Sums over subtrees need no walk either. The smallest conversation of a node
stands for it; the nodes that one conversation stands for are the last ones on
its path. What they sum to is therefore a property of the conversation, and a
second ROLLUP adds it up over all members of a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.storage import stored

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
ROOT = "root"


def turn_id(role: Column, text: Column) -> Column:
    """32 digits that tell role and text, then 8 for the bytes of the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(told.cast("binary")), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def child(node: Column, turns: Column) -> Column:
    """The node that a string of turn ids leads to from ``node``."""
    return F.when(turns == "", node).otherwise(F.md5(F.concat(node, turns).cast("binary")))


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Conversations as rows of turn-id columns, each with the node before it; ``end`` is the node of the whole conversation."""
    ids = F.sort_array(F.collect_list(F.struct("turn", "role", turn_id(F.col("role"), F.col("text")).alias("id"))))
    whole = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ids["id"].alias("ids"))
    if conversations is not None:
        named = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
        whole = named.join(whole, "conv_id", "left").withColumn("ids", F.coalesce("ids", F.array().cast("array<string>")))
    part = lambda i: F.array_join(F.slice("ids", i * WIDTH + 1, WIDTH), "")
    later = F.filter(F.sequence(F.lit(0), F.floor(F.size("ids") / WIDTH).cast("int")), lambda i: (i + 1) * WIDTH < F.size("ids"))
    nodes = F.aggregate(later, F.array(F.lit(ROOT)), lambda done, i: F.array_append(done, child(F.element_at(done, -1), part(i))))
    whole = whole.withColumn("nodes", nodes)
    last = child(F.element_at("nodes", -1), part(F.size("nodes") - 1))
    rows = whole.select("conv_id", "ids", last.alias("end"), F.posexplode("nodes").alias("block", "node"))
    return rows.select("conv_id", "end", "block", "node", *(F.get("ids", F.col("block") * WIDTH + i).alias(t) for i, t in enumerate(TURNS)))


def rolled_up(rows: DataFrame, **sums: str) -> DataFrame:
    """The aggregates ``sums`` of every node over the conversations that begin with it."""
    wanted = ", ".join(f"{how} AS {name}" for name, how in sums.items())
    turns = ", ".join(TURNS)
    groups = rows.sparkSession.sql(
        f"SELECT block, node AS before, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {wanted} "
        f"FROM {{rows}} GROUP BY block, node, ROLLUP({turns})",
        rows=rows,
    )
    path = F.array_compact(F.array(*TURNS))
    # Past its end a conversation has no turns, and the node before a row was counted with the row before.
    nodes = groups.filter((F.size(path) == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    up_to = lambda n: child(F.col("before"), F.array_join(F.slice(path, 1, n), ""))
    return nodes.select(
        up_to(F.col("level")).alias("node"),
        F.when(F.col("level") > 0, up_to(F.col("level") - 1)).alias("parent"),
        (F.col("block").cast("long") * WIDTH + F.col("level")).alias("depth"),
        F.when(F.col("level") > 0, F.conv(F.right(F.element_at(path, -1), F.lit(8)), 16, 10).cast("long")).otherwise(0).alias("text_bytes"),
        *sums,
    )


def prefix_trie(rows: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``rows``, which come from :func:`turn_rows`.

    ``node`` names the beginning and ``parent`` the one that is a turn shorter.
    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` how many
    do, and ``parent_conv_id`` the parent's smallest. ``n_children`` counts the
    beginnings that are a turn longer, ``n_leaves`` those in the subtree that
    nothing continues, and ``saved_bytes`` what the texts in the subtree would
    take again if each conversation held its own copy.

    Turns are in order of their number, null first, then of role and text. A null
    role or text counts as empty; repeated rows are turns of their own. Rows
    without a conversation id are left out. Without any conversation the trie is
    empty. Other columns are left out.
    """
    nodes = stored(rolled_up(rows, conv_id="min(conv_id)", n_convs="count(*)"), "trie-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = (F.col("n_convs") - 1) * F.col("text_bytes")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("saved_above", F.coalesce(F.sum(saved).over(above), F.lit(0)))
    nodes = stored(nodes, "trie-nodes")
    stands_for = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = rolled_up(rows.join(stands_for, "conv_id", "left"), saved="sum(saved)", n_leaves="sum(leaves)").select("node", "saved", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved_bytes = F.coalesce("saved", F.lit(0)) - F.col("saved_above")
    return nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved_bytes.alias("saved_bytes")
    )


def id_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Per ``key``: ``ids_sha256``, the SHA-256 of its ids in ascending order, joined by commas.

    Ids are first joined to texts where they lie after a sort over all tasks, so
    the task that hashes a key with very many ids reads few rows, one at a time.
    """
    ordered = rows.select(F.col(key).alias("key"), F.col(id_column).alias("id")).repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("id").to_pylist()
            cuts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in cuts], pa.string()), batch.column("id").take(pa.array(cuts, pa.int64())), pa.array(texts, pa.string())], ["key", "id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if k == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = k, sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*done, strict=True)], ["key", "ids_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ids_sha256"])

    id_type = rows.schema[id_column].dataType.simpleString()
    texts = ordered.mapInArrow(joined, f"key string, id {id_type}, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "id").mapInArrow(hashed, "key string, ids_sha256 string").withColumnRenamed("key", key)
