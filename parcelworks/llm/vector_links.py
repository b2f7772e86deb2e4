"""Near-duplicate embeddings within each label: exact threshold pairs from cover trees.

Equal vectors of a label count as one with many copies. The others are dealt
into nodes of bounded size around a few pivots, each with its covering radius.
Pairs of nodes that the radii cannot rule out meet in one task, which builds a
cover tree over each and walks both together (``cover_tree``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.components import connected_components
from parcelworks.llm.cover_tree import CoverTree, close_pairs
from parcelworks.llm.storage import even_sample
from parcelworks.sources.tables import materialize

#: Vectors of a node at most, on average; pivots at most.
NODE, PIVOTS = 4096, 64


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of doubles, shorter ones padded with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out, flat = np.zeros((len(sizes), width)), vectors.flatten().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Per row: ``vec_id``, ``n_links`` (other rows with the same label and at least that cosine) and ``component_id``.

    The component is the smallest id reachable over links. A row links with
    nothing, and is its own component, if its label is null or its vector is
    null, empty, all zeros, or holds a null or non-finite component. Shorter
    vectors count as padded with zeros. Equal rows are links of each other.
    Other columns are left out.
    """
    rows = vectors.select(vectors[id_column].alias("vec_id"), vectors[label_column].alias("label"), vectors[vector_column].cast("array<double>").alias("vector"))
    fit = F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    fit = F.coalesce(fit, F.lit(False))
    # Two 64-bit hashes name a distinct vector of a label.
    rows = rows.withColumns({"key": F.when(fit, F.xxhash64("label", "vector")), "key2": F.when(fit, F.xxhash64("vector", "label"))})
    distinct = rows.filter("key IS NOT NULL").groupBy("key", "key2")
    distinct = materialize(distinct.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))
    # Ids may be null or repeat; a number of its own tells distinct vectors apart.
    distinct = distinct.withColumn("node_key", F.xxhash64("key", "key2"))

    sizes = distinct.groupBy("label").agg(F.count("*").alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = even_sample(distinct, [], "node_key", min(PIVOTS, max(1, largest // NODE)))
    pivots = distinct.join(F.broadcast(chosen), "node_key").orderBy("node_key").select("vector").toArrow()
    centres = units(matrix(pivots.column("vector"), width)) if len(pivots) else np.zeros((1, width))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = units(matrix(batch.column("vector"), width)) @ centres.T
            columns = [batch.column("node_key"), batch.column("copies"), batch.column("label"), batch.column("vector")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cosines.argmax(axis=1).astype(np.int32)), pa.array(cosines.max(axis=1))], ["node_key", "copies", "label", "vector", "pivot", "cosine"])

    label = distinct.schema["label"].dataType.simpleString()
    placed = materialize(distinct.select("node_key", "copies", "label", "vector").mapInArrow(nearest, f"node_key long, copies long, label {label}, vector array<double>, pivot int, cosine double"))
    cells = placed.groupBy("label", "pivot").agg(F.count("*").alias("n"), F.min("cosine").alias("cosine"))
    parts = (F.col("n") / NODE).cast("int") + 1
    cells = materialize(cells.select("label", "pivot", parts.alias("parts"), F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("cosine"))).alias("radius")))
    node = F.xxhash64("label", "pivot", "part")

    def packed(table: pa.Table) -> pa.Table:
        points = units(matrix(table.column("vector"), width))
        blobs = [x.tobytes() for x in (table.column("node_key").to_numpy(), table.column("copies").to_numpy(), points)]
        return pa.table({"node": table.column("node")[:1], **{k: pa.array([v], pa.binary()) for k, v in zip(("keys", "copies", "points"), blobs, strict=True)}})

    dealt = placed.join(cells.select("label", "pivot", "parts"), ["label", "pivot"])
    dealt = dealt.withColumn("part", F.pmod("node_key", "parts").cast("int")).select(node.alias("node"), "node_key", "copies", "vector")
    nodes = materialize(dealt.groupBy("node").applyInArrow(packed, "node long, keys binary, copies binary, points binary"))

    # Pairs of nodes of a label that the covering radii leave over.
    numbered = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("label", "pivot", "radius", node.alias("node"))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    between = distinct.sparkSession.createDataFrame([(i, j, float(x)) for i, row in enumerate(apart) for j, x in enumerate(row)], "pivot int, other_pivot int, apart double")
    other = numbered.select("label", F.col("pivot").alias("other_pivot"), F.col("radius").alias("other_radius"), F.col("node").alias("other"))
    reach = F.col("radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * least_cosine)) + 1e-7
    pairs = numbered.join(other, "label").filter("node <= other").join(F.broadcast(between), ["pivot", "other_pivot"]).filter(F.col("apart") <= reach)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [(np.frombuffer(row[f"keys{s}"], np.int64), np.frombuffer(row[f"copies{s}"], np.int64)) for s in ("", "2")]
                trees = [CoverTree(np.frombuffer(row[f"points{s}"]).reshape(-1, width)) for s in (("", "2") if row["node"] != row["other"] else ("",))]
                (keys, copies), (keys2, copies2) = sides
                sums, sums2, links = close_pairs(trees[0], trees[-1], copies, copies2, least_cosine)
                ids = np.concatenate([keys, keys2])
                # Within one node every vector also met itself, and every pair came twice.
                counts = [(keys, sums - copies)] if len(trees) == 1 else [(keys, sums), (keys2, sums2)]
                for key, n in counts:
                    some = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(n[some])], ["a", "b", "n"])
                ends = ids[links].reshape(-1, 2)
                ends = ends[ends[:, 0] != ends[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1]), pa.nulls(len(ends), pa.int64())], ["a", "b", "n"])

    twin = nodes.select(F.col("node").alias("other"), F.col("keys").alias("keys2"), F.col("copies").alias("copies2"), F.col("points").alias("points2"))
    met = pairs.select("node", "other").join(nodes, "node").join(twin, "other").mapInArrow(compared, "a long, b long, n long")
    met = materialize(met)

    roots = connected_components(met.filter("b IS NOT NULL").select("a", "b"))
    counts = met.filter("n IS NOT NULL").groupBy(F.col("a").alias("node_key")).agg(F.sum("n").alias("n"))
    known = distinct.select("key", "key2", "node_key", "first_id", "copies").join(counts, "node_key", "left")
    known = known.join(roots.withColumnRenamed("node", "node_key"), "node_key", "left").withColumn("root", F.coalesce("root", "node_key"))
    least = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(least, "root").select("key", "key2", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("vec_id", "key", "key2").join(known, ["key", "key2"], "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
