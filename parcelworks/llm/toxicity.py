"""Toxicity scores: a recurrent network reads every text in overlapping windows.

The network (``gru``) sees each word as itself and through all its character
n-grams, so compounds and changed spellings resemble the words they hold. A text's score is that of its most toxic window, so a few lines in
a long text count in full. Labels mark whole texts, not windows: training takes
the most toxic window of each text, found among all its windows, first by how
often toxic texts hold its features, then by the network itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm import gru
from parcelworks.llm.storage import even_sample, stored
from parcelworks.llm.words import PUNCTUATION, KnownWords, from_text, slices, utf8, word_bounds, word_hashes

WINDOW, STRIDE = 64, 32
#: Text whose features are held at a time; they may take over a hundred times its size.
BYTES_AT_A_TIME = 1 << 18
#: Lengths of the character n-grams of a word.
NGRAMS = range(3, 6)
#: Tell n-grams inside a word, at its start and at its end from each other and from whole words.
KINDS = np.random.default_rng(20240301).integers(1, 2**63, 3, dtype=np.uint64)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of all words, and where those of each word begin: the word, then all its character n-grams.

    The start and the end of a word count as characters of its n-grams.
    """
    sizes = ends - starts + 1
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner = np.repeat(np.arange(len(starts)), sizes)
    # Edges of characters: every byte that does not continue one, and the end of the word.
    edge = (places == starts[owner]) | (places == ends[owner])
    edge[~edge] = data[places[~edge]] & 0xC0 != 0x80
    places, owner = places[edge], owner[edge]
    hashes, owners = [word_hashes(data, starts, ends)], [np.arange(len(starts))]
    for n in range(NGRAMS[0] - 1, NGRAMS[-1] + 1):
        same = np.flatnonzero(owner[n:] == owner[:-n])
        spans, own = word_hashes(data, places[same], places[same + n]), owner[same]
        first, last = places[same] == starts[own], places[same + n] == ends[own]
        for kind, (chosen, size) in enumerate(((np.ones(len(same), bool), n), (first, n + 1), (last, n + 1))):
            if size in NGRAMS:
                hashes.append(spans[chosen] ^ KINDS[kind])
                owners.append(own[chosen])
    owner = np.concatenate(owners)
    counts = np.bincount(owner, minlength=len(starts))
    return np.concatenate(hashes)[np.argsort(owner, kind="stable")], np.cumsum(counts) - counts


@dataclass(frozen=True)
class Texts:
    """Texts as numbers of their distinct words, whose features begin at ``firsts``; the last word is padding without any."""

    features: np.ndarray
    firsts: np.ndarray
    words: np.ndarray
    sizes: np.ndarray


def read_texts(column: pa.Array) -> Texts:
    data, bounds = utf8(column)
    starts, ends, sizes = word_bounds(data, bounds, PUNCTUATION)
    _, chosen, words = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(chosen)
    features, firsts = word_features(data, starts[chosen[order]], ends[chosen[order]])
    return Texts(np.append(features, np.uint64(0)), np.append(firsts, len(features)), np.argsort(order)[words], sizes)


def features_of(firsts: np.ndarray, total: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the features of ``words``, one word after the other, and how many each has."""
    counts = np.diff(firsts, append=total)[words]
    return np.repeat(firsts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window and the text it belongs to; a text without words has one empty window."""
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.cumsum(sizes) - sizes)[text] + nth * STRIDE, text


@dataclass(frozen=True)
class ToxicityModel:
    """The features that the network knows, and its weights."""

    ids: KnownWords
    weights: dict[str, np.ndarray]

    def known_features(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known features of every distinct word, its own (or 0) first, and where they begin."""
        ids = self.ids(texts.features)
        kept = ids > 0
        kept[texts.firsts] = True
        return ids[kept], np.cumsum(kept)[texts.firsts] - 1

    def window_logits(self, ids: np.ndarray, firsts: np.ndarray, words: np.ndarray, sizes: np.ndarray, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every window, and its text. Windows without a known feature differ in length alone, so one of each length is run."""
        starts, text = windows(sizes)
        upto = np.cumsum(sizes)[text]
        known = np.concatenate([[0], np.cumsum((np.maximum.reduceat(ids, firsts) > 0)[words])])
        ends = np.minimum(starts + WINDOW, upto)
        kind = np.where(known[ends] > known[starts], WINDOW + 1 + np.arange(len(starts)), ends - starts)
        _, chosen, same = np.unique(kind, return_index=True, return_inverse=True)
        starts, upto, logits = starts[chosen], upto[chosen], np.empty(len(chosen), np.float32)
        per_word, padded = gru.gates(self.weights, gru.inputs(self.weights, ids, firsts)), np.append(words, len(firsts) - 1)
        for at in range(0, len(starts), block):
            places = starts[at : at + block, None] + np.arange(WINDOW)
            inside = places < upto[at : at + block, None]
            logits[at : at + block], _ = gru.run(self.weights, per_word, padded[np.where(inside, places, -1)], inside)
        return logits[same], text

    def scores(self, texts: Texts) -> np.ndarray:
        """From 0 to 1 for each text: its most toxic window."""
        logits, text = self.window_logits(*self.known_features(texts), texts.words, texts.sizes)
        highest = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts.sizes)))) if len(texts.sizes) else logits
        return 1 / (1 + np.exp(-highest.astype(float)))


def telling_features(texts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features that texts of one label hold more often than chance, the most telling first, and how far each speaks for a toxic text.

    ``texts`` has ``toxic`` and ``text``; both labels occur.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BYTES_AT_A_TIME):
            texts, toxic = read_texts(batch.column("text")), batch.column("toxic").to_numpy()
            owner, words = np.divmod(np.unique(np.repeat(np.arange(len(toxic)), texts.sizes) * len(texts.firsts) + texts.words), len(texts.firsts))
            places, counts = features_of(texts.firsts, len(texts.features), words)
            distinct, number = np.unique(texts.features, return_inverse=True)
            owner, number = np.divmod(np.unique(np.repeat(owner, counts) * len(distinct) + number[places]), len(distinct))
            n, bad = np.bincount(number, minlength=len(distinct)), np.bincount(number, toxic[owner], len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), pa.array(bad)], ["feature", "texts", "bad"])

    share = texts.agg(F.avg("toxic")).first()[0]
    counts = texts.select("toxic", "text").mapInArrow(held, "feature long, texts long, bad long")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad")).filter("texts >= 4")
    expected = F.col("texts") * share
    excess = (F.col("bad") - expected) ** 2 / (expected * (1 - share))
    ranked = counts.withColumn("excess", excess).filter("excess > 15").orderBy(F.desc("excess"), "feature").limit(most).toArrow()
    n, bad = (ranked.column(c).to_numpy() for c in ("texts", "bad"))
    return ranked.column("feature").to_numpy().view(np.uint64), np.log((bad + 0.5) / (n - bad + 0.5) * (1 - share) / share)


def most_toxic_windows(texts: DataFrame, model: ToxicityModel, evidence: np.ndarray | None = None, epoch: int = 0) -> pa.Table:
    """Of every text the window that ``model`` finds most toxic among all: features of its words, and how many words it has.

    With ``evidence`` for each known feature, its sum decides instead, and
    clean texts, whose windows are all clean, add another window per ``epoch``.
    """
    fitted = texts.sparkSession.sparkContext.broadcast((model, evidence))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, evidence = fitted.value
        for batch in slices(batches, "text", BYTES_AT_A_TIME):
            read, toxic = read_texts(batch.column("text")), batch.column("toxic").to_numpy()
            ids, firsts = model.known_features(read)
            starts, owner = windows(read.sizes)
            ends = np.minimum(starts + WINDOW, np.cumsum(read.sizes)[owner])
            if evidence is None:
                value, _ = model.window_logits(ids, firsts, read.words, read.sizes)
            else:
                sums = np.concatenate([[0], np.cumsum(np.add.reduceat(np.append(0, evidence)[ids], firsts)[read.words])])
                value = sums[ends] - sums[starts]
            order, counts = np.lexsort((value, owner)), np.bincount(owner, minlength=len(toxic))
            chosen = order[np.cumsum(counts) - 1]
            if evidence is not None:
                other = np.cumsum(counts) - counts + (read.sizes * 40503 + epoch * 977) % counts
                chosen = np.concatenate([chosen, other[toxic == 0]])
            found = []
            for i in chosen:
                words = np.full(WINDOW, len(firsts) - 1)
                words[: ends[i] - starts[i]] = read.words[starts[i] : ends[i]]
                places, n = features_of(firsts, len(ids), words)
                found.append((ids[places].astype(np.uint16).tobytes(), n.astype(np.uint32).tobytes()))
            rows = pa.array(owner[chosen])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("toxic").take(rows), pa.array(ends[chosen] - starts[chosen]), *(pa.array(x, pa.binary()) for x in zip(*found, strict=True))],
                ["doc_id", "toxic", "size", "ids", "counts"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(choose, f"doc_id {kind}, toxic int, size long, ids binary, counts binary").toArrow()
    fitted.destroy()
    return found.sort_by([(c, "ascending") for c in ("doc_id", "toxic", "size", "ids")])


def fit(texts: DataFrame, known: np.ndarray, evidence: np.ndarray, epochs: int = 8, clean_weight: float = 3.0, seed: int = 7) -> ToxicityModel:
    """The network trained on ``texts`` with ``doc_id``, ``toxic`` (0 or 1) and ``text``; Spark reads them whole in every epoch."""
    rng = np.random.default_rng(seed)
    model, adam = ToxicityModel(KnownWords(known), gru.new_weights(len(known) + 1, rng)), gru.Adam()
    for epoch in range(epochs):
        found = most_toxic_windows(texts, model, evidence if epoch < 2 else None, epoch)
        order = rng.permutation(len(found))
        size = min(128, len(order) // 32 + 1)  # a small sample takes as many steps as a large one
        for at in range(0, len(order), size):
            part = found.take(order[at : at + size])
            ids, counts = (np.frombuffer(b"".join(part.column(c).to_pylist()), t).astype(np.int64) for c, t in (("ids", np.uint16), ("counts", np.uint32)))
            inside = np.arange(WINDOW) < part.column("size").to_numpy()[:, None]
            target = part.column("toxic").to_numpy().astype(np.float32)
            adam.step(model.weights, gru.gradients(model.weights, ids, np.cumsum(counts) - counts, inside, target, np.where(target, 1, clean_weight)))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", texts_per_label: int = 2000, most_features: int = 20_000) -> ToxicityModel | None:
    """A model of ``labels`` (0 or 1 per document id); None unless both labels occur.

    It is fitted on at most ``texts_per_label`` texts of each label, chosen by
    a hash of their id and read whole. The network knows at most
    ``most_features`` features (below 65,536), chosen by counts that Spark
    takes; the driver gets one or two windows of each text at a time.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    marked = labels.select(labels[id_column].alias("doc_id"), labels[label_column].cast("int").alias("toxic"))
    marked = marked.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = even_sample(marked.join(rows.select("doc_id"), "doc_id", "left_semi"), ["toxic"], "doc_id", texts_per_label)
    # The sample has at most 2 * texts_per_label rows, so it is small enough to send everywhere.
    texts = rows.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    # In as many files as tasks can run at once, for every epoch reads them.
    texts = texts.repartition(rows.sparkSession.sparkContext.defaultParallelism, "doc_id").dropDuplicates(["doc_id", "toxic"])
    texts = stored(texts, "toxicity-texts")
    if texts.select("toxic").distinct().count() < 2:
        return None
    return fit(texts, *telling_features(texts, most_features))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id and ``score`` from 0 to 1, the likelihood that its text is toxic.

    Every window of the whole text is scored. Null and empty texts are scored
    as one empty window. Without a model all scores are 0. Only the text
    decides; repeated rows and null ids are kept, other columns left out.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    fitted = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for batch in slices(batches, "text", BYTES_AT_A_TIME):
            known = fitted.value
            scores = known.scores(read_texts(batch.column("text"))) if known else np.zeros(len(batch))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64())], ["score"])

    return rows.select("doc_id", from_text(F.col("text"), score, "score double").alias("found")).select("doc_id", "found.score")
