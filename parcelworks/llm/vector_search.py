"""Exact top-k search by inner product, coarse to fine over segment statistics.

Vectors are cut into segments. From the means and deviations of the segments
alone follows how large an inner product can be at most, which is how small a
distance can be at least. Few long segments rule out most candidates, more and
shorter ones most of the rest; exact products are computed for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.vector_links import matrix, usable
from parcelworks.sources.tables import materialize

#: Queries sent to all tasks at a time, and candidates compared at a time.
QUERIES, CANDIDATES = 8192, 1024
SEGMENTS = (4, 16)


def quantised(rows: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(rows * scale)


def statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length; the product of two such rows bounds their inner product."""
    width = -(-rows.shape[1] // segments)
    parts = np.pad(rows, ((0, 0), (0, width * segments - rows.shape[1]))).reshape(len(rows), segments, width)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(width)


class Best:
    """The ``k`` highest scores of every query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.levels = [statistics(rows, n) for n in SEGMENTS]
        self.least = np.full(len(ids), -np.inf)
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def offer(self, ids: np.ndarray, rows: np.ndarray) -> None:
        queries, candidates = np.arange(len(self.ids)), np.arange(len(ids))
        for segments, own in zip(SEGMENTS, self.levels, strict=True):
            bound = own[queries] @ statistics(rows[candidates], segments).T
            alive = bound * (1 + 1e-9) + 1e-6 >= self.least[queries, None]
            queries, candidates = queries[alive.any(axis=1)], candidates[alive.any(axis=0)]
            if not len(queries):
                return
        scores = self.rows[queries] @ rows[candidates].T
        scores[self.ids[queries, None] == ids[candidates]] = -np.inf
        if len(candidates) > self.k:
            self.least[queries] = np.maximum(self.least[queries], np.partition(scores, -self.k, axis=1)[:, -self.k])
        q, c = np.nonzero((scores >= self.least[queries, None]) & (scores > -np.inf))
        query = np.concatenate([self.query, queries[q]])
        found, score = np.concatenate([self.found, ids[candidates[c]]]), np.concatenate([self.score, scores[q, c]])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.least[query[full]] = score[full]
        self.query, self.found, self.score = query[rank < self.k], found[rank < self.k], score[rank < self.k]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` rows that score highest for each query.

    Components become ``floor(scale * x)``; the score is their inner product.
    Both tables have the same columns. A candidate with the query's own id is
    no result; ties go to the smaller id. Rows with a null id or vector, or with
    a null or non-finite component, take no part. Shorter vectors count as
    padded with zeros. Queries go to all tasks in blocks of bounded size.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_column].cast("long").alias("id"), df[vector_column].cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))

    candidates, asked = prepared(vectors), prepared(queries)
    spark = vectors.sparkSession
    width = candidates.select("vector").union(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = asked.count() // QUERIES + 1
    asked = materialize(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))

    def block_results(block: int) -> DataFrame:
        rows = asked.filter(F.col("block") == block).dropDuplicates(["id"]).orderBy("id").toArrow()
        sent = spark.sparkContext.broadcast((rows.column("id").to_numpy(), quantised(matrix(rows.column("vector"), width), scale) if len(rows) else np.zeros((0, width))))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(*sent.value, k)
            for batch in batches:
                for at in range(0, len(batch), CANDIDATES):
                    part = batch.slice(at, CANDIDATES)
                    best.offer(part.column("id").to_numpy(), quantised(matrix(part.column("vector"), width), scale))
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[best.query]), pa.array(best.found), pa.array(best.score.astype(np.int64))], ["query_id", "vec_id", "score"])

        return candidates.mapInArrow(scan, "query_id long, vec_id long, score long")

    found = block_results(0)
    for block in range(1, blocks):
        found = found.union(block_results(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
