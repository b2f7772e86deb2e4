"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

A fingerprint has one bit for each bit position of its text's shingle hashes:
the majority. Texts whose fingerprints differ in few bits are near duplicates.
To find them, every distinct fingerprint is sent to all its variants within
half the allowed distance: two fingerprints that are close enough have a
variant in common. For an odd distance one bit would be left over, so the
fingerprint is cut into blocks and each variant leaves one block out; some
block holds a bit in which the two differ, and without it the even case is
left. Fingerprints that meet on a variant are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from parcelworks.llm.components import connected_components
from parcelworks.sources.tables import materialize

BITS, BLOCKS = 64, 4
SHINGLES_AT_A_TIME = 1 << 16
#: Variants that one task sorts together, on average.
VARIANTS_PER_GROUP = 1 << 21


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Majority bits of the XXH64 of all runs of ``shingle_words`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_A_TIME):
        spans = zip(starts[at : at + SHINGLES_AT_A_TIME].tolist(), ends[at : at + SHINGLES_AT_A_TIME].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in range(0, len(bits), 255):  # sums of 255 bits fit into a byte
            ones += np.add.reduce(bits[part : part + 255], axis=0, dtype=np.uint8)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id and ``fingerprint``, 64 bits as a signed long. A null text counts as empty."""
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words, seed) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, T.StructType([rows.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def ball(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks and bit changes of all variants: variant ``i`` of ``x`` is ``x & masks[i] ^ changes[i]``."""
    everything = 2**BITS - 1
    width = BITS // BLOCKS
    kept = [everything ^ (2**width - 1) << width * k for k in range(BLOCKS)] if max_distance % 2 else [everything]
    masks, changes = [], []
    for mask in kept:
        bits = [1 << i for i in range(BITS) if mask >> i & 1]
        for n in range(max_distance // 2 + 1):
            for chosen in combinations(bits, n):
                masks.append(mask)
                changes.append(sum(chosen))
    return np.array(masks, np.uint64), np.array(changes, np.uint64)


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close fingerprints connect, at most one per fingerprint."""
    links, rest, reached = [], prints, []
    while len(rest):
        at = reached.pop() if reached else None
        if at is None:
            at, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ at) <= max_distance
        if near.any():
            links += [(at, x) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def meeting(prints: np.ndarray, variants: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs of fingerprints that share a variant and are close enough, one row each."""
    order = np.argsort(variants)
    prints, variants = prints[order], variants[order]
    first = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    sizes = np.diff(np.append(first, len(variants)))
    pairs = first[sizes == 2]
    a, b = prints[pairs], prints[pairs + 1]
    close = np.bitwise_count(a ^ b) <= max_distance
    found = [np.stack([a[close], b[close]], axis=1)]
    for at, size in zip(first[sizes > 2], sizes[sizes > 2], strict=True):
        links = spanning_links(np.unique(prints[at : at + size]), max_distance)
        found.append(np.array(links, np.uint64).reshape(-1, 2))
    links = np.concatenate(found)
    return np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def close_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``max_distance`` bits.

    A row of the shuffle carries many variants as two byte strings: the
    fingerprints, and which of their variants is meant. Groups are as many as
    keep each at a fixed mean size, and a variant's own group is bounded by the
    number of fingerprints that have it.
    """
    masks, changes = ball(max_distance)
    spark = distinct.sparkSession
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), distinct.count() * len(masks) // VARIANTS_PER_GROUP + 1)
    code = np.uint8 if len(masks) <= 256 else np.uint32

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for at in range(0, len(prints), max(1, VARIANTS_PER_GROUP // len(masks))):
                part = prints[at : at + max(1, VARIANTS_PER_GROUP // len(masks))]
                variants = part[:, None] & masks ^ changes
                group = ((variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)).astype(np.int32).ravel()
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                owner, kind = part[order // len(masks)], (order % len(masks)).astype(code)
                full = np.flatnonzero(np.diff(cuts))
                columns = [pa.array([x[cuts[g] : cuts[g + 1]].tobytes() for g in full], pa.binary()) for x in (owner, kind)]
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *columns], ["group", "prints", "kinds"])

    def compared(table: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint64)
        kinds = np.frombuffer(b"".join(table.column("kinds").to_pylist()), code)
        links = meeting(prints, prints & masks[kinds] ^ changes[kinds], max_distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    sent = distinct.mapInArrow(scattered, "group int, prints binary, kinds binary")
    return sent.groupBy("group").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``fingerprint`` and ``component_id``, the smallest id among its near duplicates.

    Near duplicates are joined over chains. Texts without words have
    fingerprint 0 and are linked like any others, as are equal texts, which are
    one fingerprint throughout the search. Rows whose ids are all null form a
    component without an id. Other columns are left out.
    """
    rows = materialize(fingerprints(docs, shingle_words, seed, id_column, text_column))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
