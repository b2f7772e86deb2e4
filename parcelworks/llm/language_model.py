"""Language-model scores of whole texts: word counts of all training texts, and a neural model of word classes.

The base score takes every word by its smoothed share of the training words.
The model's score first asks a log-bilinear network (``log_bilinear``) for the
word's class after the two classes before it. Frequent words are classes of
their own; all others fall into classes by their ending, within which a word
has its smoothed share.

Counts of frequent words go to every task. All other words meet their counts in
a shuffle: a row carries the rare words of a block of texts that fall into one
range of hashes, and comes back as one sum per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.log_bilinear import ClassModel, contrast, new_weights, normalised
from parcelworks.llm.storage import stored
from parcelworks.llm.words import WHITE_SPACE, KnownWords, slices, utf8, word_bounds, word_hashes

#: Words with counts in every task; of these, so many are classes of their own.
FREQUENT, OWN_CLASS = 1 << 15, 703
ENDING_BITS = 6
ENDINGS = 1 << ENDING_BITS
CLASSES = 1 + OWN_CLASS + ENDINGS
BLOCK_BYTES, GROUP_BYTES = 4 << 20, 32 << 20
#: Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 1 << 20
#: Class triples that are trained on together, rounds of training, and the size of the first steps.
PART_TRIPLES, ROUNDS, RATE = 1 << 19, 4, 0.01


def read_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, its first bits given by the word's last two bytes, and the number of words of each text."""
    data, bounds = utf8(batch.column("text"))
    starts, ends, sizes = word_bounds(data, bounds, WHITE_SPACE)
    endings = word_hashes(data, np.maximum(starts, ends - 2), ends) if len(starts) else np.zeros(0, np.uint64)
    first = endings >> np.uint64(64 - ENDING_BITS) << np.uint64(64 - ENDING_BITS)
    return word_hashes(data, starts, ends) >> np.uint64(ENDING_BITS) | first, sizes


def spread(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their even last bits first, as tables and groups need them."""
    return hashes * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words, how often training texts hold each (the end of a text comes first), and the class model."""

    frequent: KnownWords
    counts: np.ndarray
    model: ClassModel | None

    def classes(self, hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return np.where((numbers > 0) & (numbers <= OWN_CLASS), numbers, 1 + OWN_CLASS + (hashes >> np.uint64(64 - ENDING_BITS)).astype(np.int64))

    def contexts(self, hashes: np.ndarray, numbers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word and end of text: the class two before, the class before, and its own. Nothing before a text counts."""
        classes = np.zeros(len(hashes) + len(sizes) + 2, np.int64)
        classes[2 + np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)] = self.classes(hashes, numbers)
        last = classes[1:-1]
        return np.where(last == 0, 0, classes[:-2]), last, classes[2:]


def distinct_keys(batches: Iterator[pa.RecordBatch], keys: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct 64-bit ``keys`` of the words of texts and how often each occurs; many are passed on before all are read."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        distinct, number = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        n = np.bincount(number, np.concatenate([n for _, n in found]), len(distinct)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["key", "n"])

    found, held = [], 0
    for batch in slices(batches, "text", BLOCK_BYTES):
        found.append(np.unique(keys(batch), return_counts=True))
        held += len(found[-1][0])
        if held > HELD_WORDS:
            yield merged(found)
            found, held = [], 0
    if found:
        yield merged(found)


def count_words(rows: DataFrame) -> tuple[KnownWords, np.ndarray]:
    """The most frequent words of all ``rows``, and how often these hold each; the count at 0 stays free."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return distinct_keys(batches, lambda batch: read_words(batch)[0])

    counted = rows.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    frequent = KnownWords(spread(top.column("key").to_numpy().view(np.uint64)))
    counts, kept = np.zeros(FREQUENT + 1, np.int64), frequent.numbers[frequent.numbers > 0]
    counts[kept] = top.column("n").to_numpy()[kept - 1]
    return frequent, counts


def count_classes(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often (``n``) each triple of classes stands in all ``rows``: two before a word, right before it, its own.

    ``key`` has the three as digits to the base ``CLASSES``, so however much text there is, the triples are bounded.
    """
    known = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def triples(batch: pa.RecordBatch) -> np.ndarray:
        hashes, sizes = read_words(batch)
        before, last, word = known.value.contexts(hashes, known.value.frequent(spread(hashes)), sizes)
        return (before * CLASSES + last) * CLASSES + word

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return distinct_keys(batches, triples)

    return rows.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def train(met: DataFrame, share: np.ndarray, words: int) -> ClassModel:
    """The class model after noise-contrastive steps over all counted triples ``met``.

    The triples are dealt into parts by their context. In each round every task
    improves the weights on its parts, and the means of all parts go on.
    """
    parts = met.count() // PART_TRIPLES + 1

    def packed(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("key").to_numpy())
        cells, n = (table.column(c).to_numpy()[order] for c in ("key", "n"))
        return pa.table({"part": table.column("part")[:1], "cells": [cells.astype(np.uint32).tobytes()], "counts": [n.tobytes()]})

    context = F.floor(F.col("key") / CLASSES)
    dealt = met.withColumn("part", F.pmod(F.xxhash64(context), F.lit(parts))).repartition(4 * parts, "part")
    dealt = stored(dealt.groupBy("part").applyInArrow(packed, "part long, cells binary, counts binary"), "class-triples")
    weights = new_weights(share)
    for step in range(ROUNDS):

        def improve(batches: Iterator[pa.RecordBatch], w: dict = weights, step: int = step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for x in batch.to_pylist():
                    cells, counts = np.frombuffer(x["cells"], np.uint32), np.frombuffer(x["counts"], np.int64)
                    better = contrast(w, cells, counts, share, words, RATE * (1 - step / ROUNDS), [step, x["part"]])
                    flat = np.concatenate([v.ravel() for v in better.values()]).astype(np.float32)
                    yield pa.RecordBatch.from_pydict({"part": [x["part"]], "words": [int(counts.sum())], "weights": [flat.tobytes()]})

        mean = 0.0
        for x in dealt.mapInArrow(improve, "part long, words long, weights binary").toArrow().sort_by("part").to_pylist():
            mean = mean + np.frombuffer(x["weights"], np.float32) * (x["words"] / words)
        cuts = np.cumsum([v.size for v in weights.values()])[:-1]
        weights = {k: v.reshape(weights[k].shape).astype(np.float32) for k, v in zip(weights, np.split(mean, cuts), strict=True)}
    return normalised({k: v.astype(float) for k, v in weights.items()})


def learn(rows: DataFrame) -> Vocabulary:
    """Frequent words, their counts and the class model, from every word of all ``rows``."""
    frequent, counts = count_words(rows)
    met = stored(count_classes(rows, Vocabulary(frequent, counts, None)), "class-counts")
    of_class = np.zeros(CLASSES, np.int64)
    for x in met.groupBy((F.col("key") % CLASSES).alias("word")).agg(F.sum("n").alias("n")).collect():
        of_class[x.word] = x.n
    counts[0], words = of_class[0], int(of_class.sum())
    share = (of_class + 0.1) / (words + 0.1 * CLASSES)
    return Vocabulary(frequent, counts, train(met, share, words) if counts[0] else None)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10).

    Tokens are the words between ASCII white space, A-Z as a-z, and one end per
    text; a null text has only its end. Counts and the class model cover every
    word of all rows where ``held_out`` is false. Without training texts both
    scores are the base score. Repeated rows and null ids are kept; other
    columns are left out.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"), held_out.alias("held_out"))
    spark, kind = rows.sparkSession, rows.schema["doc_id"].dataType.simpleString()
    learned = learn(rows.filter("NOT held_out"))
    frequent, counts, model = learned.frequent, learned.counts, learned.model
    vocabulary = spark.sparkContext.broadcast(learned)
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // GROUP_BYTES + 1)
    columns = ["part", "block", "words", "trained", "uses", "texts", "doc_id", "held_out", "facts", "endings"]
    empty = dict.fromkeys(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = vocabulary.value, TaskContext.get().partitionId() << 32
        logs = np.log10(known.counts + 1)
        for batch in slices(batches, "text", BLOCK_BYTES):
            hashes, sizes = read_words(batch)
            numbers, owner = known.frequent(spread(hashes)), np.repeat(np.arange(len(sizes)), sizes)
            ends = np.cumsum(sizes + 1) - 1
            before, last, word = known.contexts(hashes, numbers, sizes)
            neural = np.zeros(len(last)) if known.model is None else known.model.log_probabilities(word, before, last) / np.log(10)
            sums = lambda x: np.bincount(owner, x, len(sizes))
            own, common = (numbers > 0) & (numbers <= OWN_CLASS), numbers > 0
            facts = np.stack([
                sizes + 1.0,
                sums(common & (known.counts[numbers] > 0)) + (known.counts[0] > 0),
                sums(logs[numbers] * common) + logs[0],
                np.add.reduceat(neural, ends - sizes),
                sums(logs[numbers] * own) + logs[0],
            ], axis=1)
            ending = (hashes >> np.uint64(64 - ENDING_BITS)).astype(np.int64)
            endings = np.bincount((owner * ENDINGS + ending)[~own], minlength=len(sizes) * ENDINGS).astype(np.uint32).reshape(-1, ENDINGS)
            texts = {
                "part": pa.array(((block + np.arange(len(sizes))) % groups).astype(np.int32)),
                "block": pa.array(np.full(len(sizes), block)),
                "texts": pa.array([np.uint32(i).tobytes() for i in range(len(sizes))], pa.binary()),
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "facts": pa.array([x.tobytes() for x in facts], pa.binary()),
                "endings": pa.array([x.tobytes() for x in endings], pa.binary()),
            }
            rare, rare_owner = hashes[~common], owner[~common].astype(np.uint32)
            order = np.argsort(rare, kind="stable")
            rare, rare_owner = rare[order], rare_owner[order]
            first = np.flatnonzero(np.concatenate([[True], rare[1:] != rare[:-1]])) if len(rare) else np.zeros(0, np.int64)
            uses = np.diff(np.append(first, len(rare))).astype(np.uint32)
            training = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            trained = np.add.reduceat(training[rare_owner], first, dtype=np.uint32) if len(first) else uses
            part = ((spread(rare[first]) >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            use_order = np.argsort(np.repeat(part, uses), kind="stable")
            cuts, use_part = np.searchsorted(part[by_part], np.arange(groups + 1)), np.repeat(part, uses)[use_order]
            use_cuts, full = np.searchsorted(use_part, np.arange(groups + 1)), np.unique(part)
            cut = lambda x, at: pa.array([x[at[g] : at[g + 1]].tobytes() for g in full], pa.binary())
            words = {
                "part": pa.array(full.astype(np.int32)),
                "block": pa.array(np.full(len(full), block)),
                "words": cut(rare[first][by_part], cuts),
                "trained": cut(trained[by_part], cuts),
                "uses": cut(uses[by_part], cuts),
                "texts": cut(rare_owner[use_order], use_cuts),
            }
            for some, n in ((texts, len(sizes)), (words, len(full))):
                yield pa.RecordBatch.from_arrays([some.get(c, pa.nulls(n, types[c])) for c in columns], columns)
            block += 1

    types = {"part": pa.int32(), "block": pa.int64(), "held_out": pa.bool_(), "doc_id": None} | {c: pa.binary() for c in ("words", "trained", "uses", "texts", "facts", "endings")}
    types["doc_id"] = pa.Table.from_batches([], rows.select("doc_id").limit(0).toArrow().schema).schema.field("doc_id").type
    sent = rows.mapInArrow(read, f"part int, block long, words binary, trained binary, uses binary, texts binary, doc_id {kind}, held_out boolean, facts binary, endings binary")

    def counted(table: pa.Table) -> pa.Table:
        """Sums per text of a group's rare words, and totals over the group; rows of texts pass."""
        whole = table.filter(pa.compute.is_valid(table.column("facts")))
        lists = table.filter(pa.compute.is_valid(table.column("words"))).to_pylist()
        words = np.frombuffer(b"".join(x["words"] for x in lists), np.uint64)
        trained = np.frombuffer(b"".join(x["trained"] for x in lists), np.uint32)
        distinct, number = np.unique(words, return_inverse=True)
        counts = np.bincount(number, trained, len(distinct))
        logs, seen, at, out = np.log10(counts + 1), counts > 0, 0, []
        for x in lists:
            uses = np.frombuffer(x["uses"], np.uint32)
            used = np.repeat(number[at : at + len(uses)], uses)
            at += len(uses)
            texts, owner = np.unique(np.frombuffer(x["texts"], np.uint32), return_inverse=True)
            sums = np.stack([np.bincount(owner, seen[used]), np.bincount(owner, logs[used])], axis=1)
            out.append({"block": x["block"], "texts": texts.tobytes(), "sums": sums.tobytes()})
        ending = (distinct[seen] >> np.uint64(64 - ENDING_BITS)).astype(np.int64)
        totals = np.concatenate([[counts.sum(), seen.sum()], np.bincount(ending, counts[seen] + 1, ENDINGS)])
        out.append({"block": None, "texts": None, "sums": totals.tobytes()})
        found = pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary())]))
        for c in ("doc_id", "held_out", "facts", "endings"):
            found = found.append_column(c, pa.nulls(len(found), types[c]))
        whole = whole.select(["block", "texts"]).append_column("sums", pa.nulls(len(whole), pa.binary())).append_column("doc_id", whole.column("doc_id")).append_column("held_out", whole.column("held_out")).append_column("facts", whole.column("facts")).append_column("endings", whole.column("endings"))
        return pa.concat_tables([found, whole.cast(found.schema)])

    met = stored(sent.groupBy("part").applyInArrow(counted, f"block long, texts binary, sums binary, doc_id {kind}, held_out boolean, facts binary, endings binary"), "word-counts")
    totals = np.zeros(2 + ENDINGS)
    add = lambda i: F.sum(F.col("totals")[i]).alias(f"t{i}")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(2 + ENDINGS)
        for batch in batches:
            for x in batch.column("sums"):
                held += np.frombuffer(x.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([held.tolist()])], ["totals"])

    sums = met.filter("block IS NULL").select("sums").mapInArrow(unpacked, "totals array<double>").agg(*(add(i) for i in range(len(totals)))).first()
    totals += [x or 0 for x in sums]
    frequent_hashes = np.zeros(FREQUENT + 1, np.uint64)
    frequent_hashes[frequent.numbers[frequent.numbers > 0]] = frequent.keys[frequent.numbers > 0] * np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    shared = np.flatnonzero(counts[OWN_CLASS + 1 :]) + OWN_CLASS + 1
    per_ending = 1 + totals[2:] + np.bincount((frequent_hashes[shared] >> np.uint64(64 - ENDING_BITS)).astype(np.int64), counts[shared] + 1, ENDINGS)
    n_train, n_types = int(totals[0] + counts.sum()), int(totals[1] + (counts > 0).sum())

    def finished(table: pa.Table) -> pa.Table:
        """Scores of a block's texts from their own facts and the sums of their rare words."""
        whole = table.filter(pa.compute.is_valid(table.column("facts")))
        place = np.frombuffer(b"".join(whole.column("texts").to_pylist()), np.uint32)
        rare = np.zeros((int(place.max(initial=0)) + 1, 2))
        for x in table.filter(pa.compute.is_valid(table.column("sums"))).select(["texts", "sums"]).to_pylist():
            rare[np.frombuffer(x["texts"], np.uint32)] += np.frombuffer(x["sums"]).reshape(-1, 2)
        facts = np.frombuffer(b"".join(whole.column("facts").to_pylist())).reshape(-1, 5)
        endings = np.frombuffer(b"".join(whole.column("endings").to_pylist()), np.uint32).reshape(-1, ENDINGS)
        logs = facts[:, 2] + rare[place, 1]
        base = logs - facts[:, 0] * np.log10(n_train + n_types + 1)
        score = base if model is None else facts[:, 3] + logs - facts[:, 4] - endings @ np.log10(per_ending)
        known = facts[:, 1] + rare[place, 0]
        return pa.table({
            "doc_id": whole.column("doc_id"),
            "held_out": whole.column("held_out"),
            "n_tokens": facts[:, 0].astype(np.int64),
            "n_known": known.astype(np.int64),
            "train_tokens": np.full(len(facts), n_train),
            "base_score": base,
            "score": score,
        })

    result = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return met.filter("block IS NOT NULL").groupBy("block").applyInArrow(finished, result)
