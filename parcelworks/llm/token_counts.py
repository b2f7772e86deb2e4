"""Token counts from a cache keyed by content and tokenizer digests.

A text is looked up by the digest of its normalised content and of the
tokenizer's file. Only texts that the cache lacks are encoded, each distinct
one once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelworks.llm.words import WHITE_SPACE, slices, utf8, word_bounds, word_hashes
from parcelworks.sources.tables import materialize, path_exists

#: Encodings are far larger than their words.
ENCODED_AT_A_TIME = 5000
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def single_spaces(text: Column) -> Column:
    """Runs of ASCII white space as one blank: content that is equal to tokenizers which drop white space."""
    return F.regexp_replace(text, r"[ \t\n\r\x0B\f]+", " ")


def load(tokenizer: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread: tasks already fill the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_str(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class SplitCounter:
    """Tokens per text for a tokenizer that drops white space: words met before are looked up, the others encoded.

    The table has a fixed number of places; a new word takes the place of an old one.
    """

    def __init__(self, tokenizer: str, bits: int = 21):
        self.tokenizer = load(tokenizer)
        self.shift = np.uint64(64 - bits)
        self.words, self.sizes = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        data, bounds = utf8(texts)
        starts, ends, words = word_bounds(data, bounds, WHITE_SPACE)
        hashes = word_hashes(data, starts, ends, fold=False)
        places = hashes >> self.shift
        sizes = self.sizes[places].astype(np.int64)
        missing = np.flatnonzero(self.words[places] != hashes)
        fresh, first, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
        found = np.zeros(len(fresh), np.int64)
        for i in range(0, len(fresh), ENCODED_AT_A_TIME):
            some = missing[first[i : i + ENCODED_AT_A_TIME]]
            spelled = [data[a:b].tobytes().decode() for a, b in zip(starts[some], ends[some], strict=True)]
            encoded = self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
            found[i : i + ENCODED_AT_A_TIME] = list(map(len, encoded))
        sizes[missing] = found[same]
        self.words[fresh >> self.shift], self.sizes[fresh >> self.shift] = fresh, found
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *words])])


class WholeCounter:
    """Tokens per text for any tokenizer: each text is encoded whole."""

    def __init__(self, tokenizer: str):
        self.tokenizer = load(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return np.fromiter(map(len, encoded), np.int64, len(texts))


@lru_cache(maxsize=1)
def counter(tokenizer: str, drops_white_space: bool) -> SplitCounter | WholeCounter:
    """One counter for all tasks of a Python worker."""
    return SplitCounter(tokenizer) if drops_white_space else WholeCounter(tokenizer)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    drops_white_space: bool = False,
    slice_bytes: int = 1 << 20,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per row: its id, ``n_bytes`` of UTF-8 and ``n_tokens``, without special tokens added to the text.

    ``cache_path`` holds the counts of earlier runs; it may not exist yet.
    ``drops_white_space`` says that the tokenizer splits at white space and
    drops it; then texts that differ only in the kind and length of white space
    share a count. ``normalise`` names another normal form under which equal
    content has equal counts. A null text counts as empty. Repeated rows, null
    ids and repeated ids are kept as they are; other columns are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    source = spark.sparkContext.broadcast(tokenizer)
    normalise = normalise or (single_spaces if drops_white_space else lambda text: text)

    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("doc_id"), text.alias("text"), F.xxhash64(docs[id_column], text).alias("row_hash"))
    digest = F.unhex(F.sha2(normalise(F.col("text")).cast("binary"), 256))
    keyed = materialize(rows.select("doc_id", "row_hash", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("digest")))

    wanted = keyed.groupBy("digest").agg(F.min("row_hash").alias("row_hash"))
    if path_exists(spark, cache_path):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
        wanted = wanted.join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = counter(source.value, drops_white_space)
        for batch in slices(batches, "text", slice_bytes):
            counts = texts.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # One row stands for each distinct content; only its text is encoded.
    misses = rows.select("row_hash", "text").join(wanted.hint("shuffle_hash"), "row_hash").select("digest", "text")
    counted = misses.mapInArrow(encode, "digest binary, n_tokens long").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache_path)

    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
    # Two runs that met the same new text at once both stored its count.
    cache = cache.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(cache, "digest").select("doc_id", "n_bytes", "n_tokens")
