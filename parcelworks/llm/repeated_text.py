"""Removal of text that repeats an earlier passage, by suffixes sorted bucket by bucket.

Two suffixes repeat a passage if their first ``length`` bytes are equal. To find
all such suffixes without sorting every one of them, a sample is ranked first:
the suffixes at the places of a difference cover. Whatever two places are
compared, some step below the cover's period leads from both into the sample.
So a suffix can only have a long tie if a cover suffix within one period of it
ties with another; all others are settled. The rest is dealt into buckets by the
fingerprint of its leading bytes, and each bucket is sorted on its own.

Texts lie in blocks of a few megabytes. A block sends each fingerprint once and
is answered with one bit, so a passage in very many texts costs one entry per
block. Passages that blocks share as a whole are matched by their digest before.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.words import utf8, word_hashes

#: A perfect difference cover: every difference modulo the period is that of two members.
PERIOD, COVER = 31, [1, 5, 11, 24, 25, 27]
#: Cover suffixes that one task sorts together, on average.
SAMPLE_PER_BUCKET = 1 << 22
#: A text is cut into chunks after about one of so many places, which its bytes alone decide.
CHUNK_BITS = 7
NONE = np.zeros(0, np.int64)


class Block:
    """Texts of one block in order of id, and what is sent about them."""

    def __init__(self, table: pa.Table, length: int, bucket_bits: int):
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((table.column("text_hash").to_numpy(), ids))
        self.table, self.ids, self.length, self.bucket_bits = table.take(order), ids[order], length, bucket_bits
        data, bounds = utf8(self.table.column("text"))
        self.data, self.bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]

    def starts(self, width: int) -> np.ndarray:
        """Whether ``width`` bytes of one text start at each place."""
        whole = np.zeros(len(self.data) + 1, np.int32)
        long = np.diff(self.bounds) >= width
        np.add.at(whole, self.bounds[:-1][long], 1)
        np.add.at(whole, self.bounds[1:][long] - width + 1, -1)
        return np.cumsum(whole[:-1]) > 0

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Id of the text at each place."""
        return self.ids[np.searchsorted(self.bounds, places, "right") - 1]

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the cover sample and fingerprints of what follows there."""
        width = self.length - PERIOD + 1
        member = np.zeros(PERIOD, bool)
        member[COVER] = True
        places = np.flatnonzero(np.resize(member, len(self.data)) & self.starts(width)) if len(self.data) else NONE
        return places, word_hashes(self.data, places, places + width, fold=False)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and digest of every chunk together with the passages that run out of it."""
        cuts = NONE
        if len(self.data) >= 8:
            near = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.data, 8)).view("<u8").ravel()
            cuts = np.flatnonzero(near * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CHUNK_BITS) == 0) + 8
        cuts = np.unique(np.concatenate([self.bounds, cuts]))
        first = cuts[:-1]
        last = np.minimum(cuts[1:] + self.length - 1, self.bounds[np.searchsorted(self.bounds, first, "right")])
        long = last - first >= self.length
        first, last, view = first[long], last[long], memoryview(self.data)
        digests = b"".join(blake2b(view[a:b], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist(), strict=True))
        return first, last, np.frombuffer(digests, np.uint64)

    def dealt(self, keys: np.ndarray, by_place: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys by bucket, the first place of each, which one each place has, and where buckets begin.

        The leading bits of a key are its bucket. In a bucket, keys are in order of
        place, so that neighbours come from one text and their ids compress well,
        or else in ascending order.
        """
        found, at, which = np.unique(keys, return_index=True, return_inverse=True)
        bucket = found >> np.uint64(64 - self.bucket_bits)
        cuts = np.searchsorted(bucket, np.arange((1 << self.bucket_bits) + 1, dtype=np.uint64))
        if not by_place:
            return found, at, which, cuts
        order = np.argsort(bucket << np.uint64(32) | at.astype(np.uint64))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return found[order], at[order], rank[which], cuts

    def later(self, keys: np.ndarray, answers: pa.Table, column: str) -> np.ndarray:
        """Whether the key of each place also stands earlier, here or in another block."""
        _, at, which, cuts = self.dealt(keys)
        return unpacked(answers, column, cuts)[which] | (at[which] != np.arange(len(which)))


def packed_runs(ids: np.ndarray) -> bytes:
    """Ids as runs: the id and length of each, as long as neighbours are equal."""
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else NONE
    return np.stack([ids[first], np.diff(np.append(first, len(ids)))]).tobytes()


def unpacked_runs(runs: bytes) -> np.ndarray:
    return np.repeat(*np.frombuffer(runs, np.int64).reshape(2, -1))


def unpacked(answers: pa.Table, column: str, cuts: np.ndarray) -> np.ndarray:
    """The answered bits of a block, in order of its keys."""
    bits = np.zeros(cuts[-1], bool)
    for bucket, packed in zip(answers.column("bucket").to_pylist(), answers.column(column).to_pylist(), strict=True):
        if packed:
            size = int(cuts[bucket + 1] - cuts[bucket])
            bits[cuts[bucket] : cuts[bucket + 1]] = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
    return bits


def repeated_in_block(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """What the first answers settle: starts that repeat a chunk, and the starts still to be sorted."""
    repeats = np.zeros(len(block.data) + 1, np.int32)
    first, last, digests = block.chunks()
    if len(first):
        later = block.later(digests, answers, "seen")
        np.add.at(repeats, first[later], 1)
        np.add.at(repeats, last[later] - block.length + 1, -1)
    repeats = np.cumsum(repeats[:-1]) > 0
    places, hashes = block.cover()
    near = np.zeros(len(block.data) + 1, np.int32)
    if len(places):
        _, _, which, cuts = block.dealt(hashes, by_place=False)
        tied = places[((np.bincount(which) > 1) | unpacked(answers, "tied", cuts))[which]]
        np.add.at(near, np.maximum(tied - PERIOD + 1, 0), 1)
        np.add.at(near, tied + 1, -1)
    return repeats, np.flatnonzero((np.cumsum(near[:-1]) > 0) & ~repeats & block.starts(block.length))


def first_seen(table: pa.Table, keys: str) -> list[bytes]:
    """Per row of a bucket, packed bits: whether a text earlier in order has the key, too."""
    blobs, ids = table.column(keys).to_pylist(), table.column("ids").to_pylist()
    parts = [np.frombuffer(b, np.uint64) for b in blobs]
    sizes = [len(p) for p in parts]
    key, owner = np.concatenate(parts), np.concatenate([unpacked_runs(b) for b in ids])
    block = np.repeat(table.column("block").to_numpy(), sizes)
    order = np.lexsort((block, owner, key))
    seen = np.zeros(len(key), bool)
    seen[order[1:]] = key[order[1:]] == key[order[:-1]]
    return [np.packbits(p).tobytes() for p in np.split(seen, np.cumsum(sizes)[:-1])]


def tied(table: pa.Table) -> list[bytes]:
    """Per row of a bucket, packed bits: whether another entry has the same tag."""
    parts = [np.frombuffer(b, np.uint8).reshape(4, -1).T for b in table.column("tags").to_pylist()]
    tags = np.ascontiguousarray(np.concatenate(parts)).view(">u4").ravel().astype(np.uint32)
    order = np.argsort(tags, kind="stable")
    same = tags[order[1:]] == tags[order[:-1]]
    found = np.zeros(len(tags), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return [np.packbits(p).tobytes() for p in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, the ``spans`` removed (start and end in bytes) and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Strings are judged on the texts as given and never run across documents.
    Ids are whole numbers; null comes first, and of rows that share an id the
    order is fixed by their texts, so of equal rows one keeps its text. A null
    text is empty. Other columns are left out. Strings and chunks are compared
    by 64-bit fingerprints: among n of them, the odds that any two are confused
    are n * n / 2**65.
    """
    if length < PERIOD + 16:
        raise ValueError(f"passages must have at least {PERIOD + 16} bytes")
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, width = size // block_bytes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(1, max(width, size * len(COVER) // PERIOD // SAMPLE_PER_BUCKET).bit_length())
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    texts = hashed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks)))

    def sampled(table: pa.Table) -> pa.Table:
        block = Block(table, length, bucket_bits)
        keys, _, _, cuts = block.dealt(block.cover()[1], by_place=False)
        # Of a key, the 32 bits after those of its bucket tell enough: a chance tie is settled later.
        tags = (keys << np.uint64(bucket_bits) >> np.uint64(32)).astype(">u4")
        first, _, digests = block.chunks()
        chunks, at, _, chunk_cuts = block.dealt(digests)
        ids = block.owners(first[at])
        used = np.flatnonzero((np.diff(cuts) > 0) | (np.diff(chunk_cuts) > 0))
        blobs = [
            # Ascending tags compress well when their leading bytes lie together.
            pa.array([tags[cuts[b] : cuts[b + 1]].view(np.uint8).reshape(-1, 4).T.tobytes() for b in used], pa.binary()),
            pa.array([chunks[chunk_cuts[b] : chunk_cuts[b + 1]].tobytes() for b in used], pa.binary()),
            pa.array([packed_runs(ids[chunk_cuts[b] : chunk_cuts[b + 1]]) for b in used], pa.binary()),
        ]
        number = pa.array(np.full(len(used), table.column("block")[0].as_py()))
        return pa.table([pa.array(used), number, *blobs], ["bucket", "block", "tags", "chunks", "ids"])

    def ranked(table: pa.Table) -> pa.Table:
        seen = first_seen(table, "chunks")
        return table.select(["block", "bucket"]).append_column("tied", pa.array(tied(table), pa.binary())).append_column("seen", pa.array(seen, pa.binary()))

    def unsettled(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, length, bucket_bits)
        _, places = repeated_in_block(block, answers)
        keys, at, _, cuts = block.dealt(word_hashes(block.data, places, places + length, fold=False))
        ids = block.owners(places[at])
        used = np.flatnonzero(np.diff(cuts))
        blobs = [pa.array([of(x[cuts[b] : cuts[b + 1]]) for b in used], pa.binary()) for of, x in ((np.ndarray.tobytes, keys), (packed_runs, ids))]
        return pa.table([pa.array(used), pa.array(np.full(len(used), table.column("block")[0].as_py())), *blobs], ["bucket", "block", "keys", "ids"])

    def sorted_bucket(table: pa.Table) -> pa.Table:
        return table.select(["block", "bucket"]).append_column("repeated", pa.array(first_seen(table, "keys"), pa.binary()))

    def cleaned(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, length, bucket_bits)
        repeats, places = repeated_in_block(block, answers)
        if len(places):
            hashes = word_hashes(block.data, places, places + length, fold=False)
            repeats[places[block.later(hashes, answers, "repeated")]] = True
        return block_result(block, repeats)

    # The texts are dealt out once: Spark reuses that exchange in all three places.
    by_block = texts.groupBy("block")
    sample = by_block.applyInArrow(sampled, "bucket long, block long, tags binary, chunks binary, ids binary")
    ranks = sample.groupBy("bucket").applyInArrow(ranked, "block long, bucket long, tied binary, seen binary")
    rest = by_block.cogroup(ranks.groupBy("block")).applyInArrow(unsettled, "bucket long, block long, keys binary, ids binary")
    found = rest.groupBy("bucket").applyInArrow(sorted_bucket, "block long, bucket long, repeated binary")
    answers = ranks.unionByName(found, allowMissingColumns=True)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cleaned, schema)


def block_result(block: Block, repeats: np.ndarray) -> pa.Table:
    """Spans and kept bytes of every text, from the starts of repeated passages."""
    n, bounds = len(block.data), block.bounds
    last = np.maximum.accumulate(np.where(repeats, np.arange(n), -block.length)) if n else NONE
    gone = np.arange(n) - last < block.length
    begins, ends = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    ends[:-1] &= ~gone[1:]
    inner = bounds[(bounds > 0) & (bounds < n)]
    begins[inner] = gone[inner]
    ends[inner - 1] = gone[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    cuts = np.searchsorted(first, bounds)
    base = np.repeat(bounds[:-1], np.diff(cuts))
    spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
    bytes_kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(block.data[~gone])])
    columns = [block.table.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), bytes_kept.cast(pa.binary())]
    return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])
