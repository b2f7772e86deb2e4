"""Named jobs that apply the corpus operators to whole tables with production settings.

Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm import language, language_model, mixing, pieces, repeated_text, sharding, simhash, token_counts, toxicity, vector_links, vector_search
from parcelworks.llm.storage import fold, fresh_folder
from parcelworks.sources.tables import read_parquet_table

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens.

    Starts with an empty cache of its own, so every distinct text is encoded.
    """
    docs = read_parquet_table(spark, data_dir, "documents")
    cache = fresh_folder(docs, "token-count-cache")
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), cache, drops_white_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_parquet_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.learn_languages(docs, ~held_out)
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of every document, and digests of its ids and of the text decoded from them."""
    docs = read_parquet_table(spark, data_dir, "documents")
    encoded = pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates (3 words, 3 bits)."""
    docs = read_parquet_table(spark, data_dir, "documents")
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def words_of(text: Column) -> Column:
    """Words of a text, as a measure of its tokens that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def topic_of(text: Column) -> Column:
    """What a text is about, as far as its form tells: tables, contacts, licences or prose."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("@"), "contact")
        .when(text.contains("License") | text.contains("Copyright"), "licence")
        .otherwise("prose")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled so that rare sources, languages and topics gain a little weight."""
    docs = read_parquet_table(spark, data_dir, "documents")
    topic = topic_of(F.coalesce("text", F.lit("")))
    chosen = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}, words_of(F.col("text")))
    return chosen.select("doc_id", "source", "lang", topic.alias("topic"), words_of(F.col("text")).cast("long").alias("n_words"), "sampling_rate")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    docs = read_parquet_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = sharding.assign_shards(facts, 24, F.col("size"), F.col("text_hash"), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read_parquet_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_parquet_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding with others of its label (cosine from 0.98), and which one of a component is kept."""
    found = vector_links.linked_vectors(read_parquet_table(spark, data_dir, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings that score highest for every twentieth embedding."""
    vectors = read_parquet_table(spark, data_dir, "embeddings")
    return vector_search.search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by word shares and by a neural model; a seventh is held out from learning."""
    docs = read_parquet_table(spark, data_dir, "documents")
    return language_model.score_texts(docs, fold(F.col("doc_id"), 7) == 2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes that an earlier one holds are gone."""
    cleaned = repeated_text.without_repeats(read_parquet_table(spark, data_dir, "documents"), length=100)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
