"""A training corpus from raw documents, in stages that each read what the one before has written.

Toxic documents go first, then texts without a language; one document of each
group of near duplicates stays; the mix gives rare sources, languages and
topics a little more weight; last, the texts are encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm import jobs, language, mixing, pieces, simhash, toxicity
from parcelworks.llm.storage import stored
from parcelworks.sources.tables import read_parquet_table


def with_row(docs: DataFrame) -> DataFrame:
    """Whole rows beside their text, so that an operator carries them through in place of an id."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the table of labels, scores below a half."""
    model = toxicity.learn_toxicity(docs, read_parquet_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(with_row(docs), model, id_column="row")
    return scored.filter("score < 0.5").select("doc_id.*")


def name_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, which replaces the stated one; texts without a letter go."""
    model = language.learn_languages(docs, F.lit(True))
    found = language.identify_languages(with_row(docs), model, id_column="row")
    if model is not None:  # else nothing is known to reject by
        found = found.filter(F.col("lang_pred") != language.UNDETERMINED)
    named = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred")).otherwise(F.col("doc_id.lang"))
    return found.select(*((named if c == "lang" else F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in at most three bits: that with the smallest id."""
    # Ids may be null or repeat; with a hash of the row they tell all but equal rows apart.
    keyed = docs.select(F.struct("doc_id", F.xxhash64(F.struct("*")).alias("hash")).alias("key"), "text", F.struct("*").alias("row"))
    found = simhash.near_duplicates(keyed, shingle_words=3, max_distance=3, id_column="key")
    kept = found.select(F.xxhash64("component_id").alias("place"), F.col("component_id").alias("kept")).distinct()
    rows = keyed.select(F.xxhash64("key").alias("place"), "key", "row")
    same = (rows["place"] == kept["place"]) & rows["key"].eqNullSafe(kept["kept"])
    # Of equal rows one stays; they already lie together after the join.
    return rows.join(kept, same).groupBy(rows["place"], "key").agg(F.first("row").alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which rare sources, languages and topics have a little more weight."""
    topic = jobs.topic_of(F.coalesce("text", F.lit("")))
    mixed = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    return mixing.mix(docs, mixed, jobs.words_of(F.col("text"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    rows = docs.select(F.struct("doc_id", "source", "lang", F.xxhash64("text").alias("hash")).alias("row"), "text")
    found = pieces.encode_pieces(rows, jobs.tokenizer_file("piece_bpe_32k.model"), id_column="row")
    decodes = F.xxhash64("decoded") == F.col("doc_id.hash")
    return found.select("doc_id.doc_id", "doc_id.source", "doc_id.lang", F.size("ids").alias("n_tokens"), "ids", decodes.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", name_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; what each returns is written and read again."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
