"""Token counts, pieces, languages, toxicity and model scores against the libraries, brute force and held-out rows."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelworks.llm import gru, jobs, language, language_model, log_bilinear, pieces, token_counts, toxicity
from parcelworks.llm.storage import fresh_folder
from parcelworks.llm.words import HASH_BLOCK, KnownWords, slices, word_hashes
from tests.conftest import data_dir

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "  a  b   ", "▁", "a▁ b", "\n\n x\t y", "<s> </s> <unk>", "日本 語 🙂", "é ́x",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "it's  'S 12", "\x00 \x1c\x85 z", "long " * 50_000, "w" * 3_000_000,
]


def frame(spark, texts, **extra):
    """One row per text; the columns named like results must not disturb an operator."""
    rows = [(i, t, "x", 0.5, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, score double, ids string")


def test_token_counts_equal_the_library_and_are_cached(spark):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    texts = [*ODD_TEXTS[:-1], "w" * 5000]
    docs = frame(spark, [*texts, texts[4]])
    cache = fresh_folder(docs, "cache")
    library = Tokenizer.from_file(path)
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate([*texts, texts[4]])}
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, cache, drops_white_space=True)
        assert {tuple(r) for r in got.collect()} == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() < len(want)
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0


def test_whole_texts_are_counted_for_other_tokenizers(spark):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    texts = ["a  b", "a b", " a\n\nb", None]
    library = Tokenizer.from_file(path)
    docs = frame(spark, texts)
    got = token_counts.count_tokens(docs, path, fresh_folder(docs, "cache"))
    assert {(r.doc_id, r.n_tokens) for r in got.collect()} == {(i, len(library.encode(t or "").ids)) for i, t in enumerate(texts)}


def test_pieces_equal_the_library(spark):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS[:-1], "w" * 5000, "a"]
    got = {r.doc_id: (r.ids, r.decoded) for r in pieces.encode_pieces(frame(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i] == (ids, library.decode(ids))
    assert pieces.encode_pieces(frame(spark, texts).limit(0), path).count() == 0


def test_piece_table_starts_anew_without_changing_results():
    with open(jobs.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    small, large = pieces.PieceTable(model, max_bytes=600), pieces.PieceTable(model)
    for text in ("one two three", "three four", "one  five "):
        assert [x.tolist() for x in small.encode([text])[:2]] == [x.tolist() for x in large.encode([text])[:2]]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = jobs.document_languages(spark, data_dir("sf0.01")).filter("held_out").join(docs, "doc_id")
    right = found.filter("lang IS NOT NULL AND lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_needs_letters(spark):
    docs = frame(spark, ["the house is on the hill", "12 34!", None, "", "語語"])
    labelled = docs.withColumn("lang", F.lit("en"))
    model = language.learn_languages(labelled, F.lit(True))
    got = [r.lang_pred for r in language.identify_languages(docs, model).orderBy("doc_id").collect()]
    assert got == ["en", "und", "und", "und", "en"]
    nothing = language.learn_languages(labelled, F.lit(False))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_long_texts_have_the_same_grams_in_pieces(monkeypatch):
    data, bounds = np.frombuffer(("abc défg " * 40).encode(), np.uint8), np.array([0, 9 * 40])
    whole = language.presence(data, bounds)
    monkeypatch.setattr(language, "PIECE", 7)
    assert (language.presence(data, bounds) == whole).all()


def test_network_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(float) for k, v in gru.new_weights(30, rng).items()}
    ids, inside, target = rng.integers(0, 30, 5 * 7 * 4), rng.random((5, 7)) > 0.2, np.array([0.0, 1, 1, 0, 1])

    firsts = np.arange(0, len(ids), 4)

    def loss() -> float:
        per_word = gru.gates(w, gru.inputs(w, ids, firsts))
        logits, _ = gru.run(w, per_word, np.arange(35).reshape(5, 7), inside)
        return float(np.mean(np.log1p(np.exp(logits)) - target * logits))

    for name, gradient in gru.gradients(w, ids, firsts, inside, target, np.ones(5)).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = w[name][at]
        w[name][at] = value + 1e-3
        above = loss()
        w[name][at] = value - 1e-3
        below = loss()
        w[name][at] = value
        assert gradient[at] == pytest.approx((above - below) / 2e-3, abs=1e-4)


def test_toxicity_of_held_out_documents_and_odd_texts(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs.filter("doc_id % 5 <> 0"), labels)
    held = toxicity.score_toxicity(docs.filter("doc_id % 5 = 0 AND lang = 'en'"), model).join(labels, "doc_id")
    rows = [(r.score >= 0.5, r.toxic == 1) for r in held.collect()]
    assert sum(a == b for a, b in rows) / len(rows) > 0.95
    # Made up for the test: an insult late in a long text.
    texts = [None, "", "of the and " * 20_000 + "you idiot moron scum trash", "of the and " * 20_000]
    scores = [r.score for r in toxicity.score_toxicity(frame(spark, texts), model).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False, False, True, False]
    assert toxicity.learn_toxicity(docs, labels.filter("toxic = 0")) is None


def test_toxic_passages_anywhere_in_long_texts_are_learned(spark):
    # Made up for the test: the one insult of a long text lies at another place in each.
    texts = ["of the and " * (100 + 37 * i) + "you moron " + "of the and " * (3000 - 37 * i) for i in range(40)] + ["of the and " * 1000] * 40
    docs = frame(spark, texts)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic")))
    scores = [r.score for r in toxicity.score_toxicity(frame(spark, ["you moron", "of the and"]), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]


def test_character_features_cover_whole_words():
    def features(word: str) -> set[int]:
        data = np.frombuffer(word.encode(), np.uint8)
        return set(toxicity.word_features(data, np.array([0]), np.array([len(data)]))[0].tolist())

    # "<" and ">" stand for the ends of a word.
    assert len(features("idiot")) == 1 + len(["<id", "idi", "dio", "iot", "ot>", "<idi", "idio", "diot", "iot>", "<idio", "idiot", "diot>"])
    assert len(features("vollidiot") & features("idiot")) == len(["idi", "dio", "iot", "ot>", "idio", "diot", "iot>", "idiot", "diot>"])
    assert len(features("id1ot") & features("idiot")) == len(["<id", "ot>"])
    assert len(features("éa")) == 1 + len(["<éa", "éa>"])


def test_scoring_holds_the_features_of_little_text_at_a_time():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(f"w{x}" for x in rng.integers(0, 10**9, 100)) for _ in range(2000)])
    model = toxicity.ToxicityModel(KnownWords(rng.integers(1, 2**63, 99, dtype=np.uint64)), gru.new_weights(100, rng))
    word_hashes(np.frombuffer(b"word", np.uint8), np.array([0]), np.array([4]))  # makes the tables that stay
    tracemalloc.start()
    try:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", toxicity.BYTES_AT_A_TIME)
        assert sum(len(model.scores(toxicity.read_texts(p.column("text")))) for p in parts) == 2000
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("share", [0.4, 0.7, 1.0, 1.5])
def test_a_long_word_has_one_hash_wherever_it_stands(share):
    word = b"x" * int(share * HASH_BLOCK)
    text = b"first " + b"a" * (HASH_BLOCK // 2 - 10) + b" " + word
    alone = word_hashes(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))
    among = word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text) - len(word)]), np.array([5, len(text)]))
    assert among[1] == alone[0]


def test_every_word_lies_in_a_window():
    sizes = np.array([0, 1, 63, 64, 65, 97, 500])
    starts, text = toxicity.windows(sizes)
    first = np.cumsum(sizes) - sizes
    for i, size in enumerate(sizes):
        own = starts[text == i] - first[i]
        assert set(range(size)) <= {w for s in own for w in range(s, s + toxicity.WINDOW)}


def test_model_scores_against_counts_by_hand(spark):
    texts = ["a b a", "A c\tb", "a z", None, "", "q " * 3000]
    docs = frame(spark, texts).withColumn("held", F.col("doc_id") == 2)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("held")).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i != 2 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].score < 0
    nothing = language_model.score_texts(docs, F.lit(True)).collect()
    assert all(r.score == r.base_score == 0 for r in nothing)


def test_model_beats_word_shares_on_held_out_documents(spark):
    held = jobs.document_model_scores(spark, data_dir("sf0.01")).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


@pytest.mark.parametrize("shape", [(5, 1, 5), (1, 5, 5)])
def test_class_model_learns_shares_after_each_context(shape):
    # Made up for the test: the next class depends on one of the two before it, so its shares can be met exactly.
    classes = 5
    chances = np.exp(np.random.default_rng(0).normal(size=shape)) * np.ones((classes,) * 3)
    counts = np.round(chances / chances.sum(axis=2, keepdims=True) * 10_000).astype(np.int64)
    share = counts.sum(axis=(0, 1)) / counts.sum()
    cells = np.arange(classes**3, dtype=np.uint32)
    weights = log_bilinear.new_weights(share)
    for step in range(5):
        weights = log_bilinear.contrast(weights, cells, counts.ravel(), share, counts.sum(), 0.02 / (step + 1), [step])
    before, last, word = np.indices(counts.shape).reshape(3, -1)
    found = np.exp(log_bilinear.normalised(weights).log_probabilities(word, before, last)).reshape(counts.shape)
    assert np.allclose(found.sum(axis=2), 1)
    assert np.abs(found - counts / counts.sum(axis=2, keepdims=True)).max() < 0.05


def test_noise_contrastive_gradients_equal_small_differences():
    rng, share = np.random.default_rng(1), np.array([0.4, 0.3, 0.2, 0.1])
    w = {k: rng.normal(size=v.shape) for k, v in log_bilinear.new_weights(share, size=3).items()}
    classes, noise = rng.integers(0, 4, (3, 6)), np.array([0, 1, 1, 3])

    def loss(w: dict) -> float:
        total = 0.0
        for x, y, word in classes.T:
            context = w["context"][x] @ w["before"] + w["context"][y] @ w["last"]
            odds = lambda c: context @ w["word"][c] + w["bias"][c] - w["total"][0, x] - w["total"][1, y] - np.log(len(noise) * share[c])
            total += np.log1p(np.exp(-odds(word))) + sum(np.log1p(np.exp(odds(c))) for c in noise)
        return total / classes.shape[1]

    found = log_bilinear.gradients(w, classes, noise, share)
    for k, v in w.items():
        for at in np.ndindex(v.shape):
            up, down = ({**w, k: v.copy()} for _ in range(2))
            up[k][at] += 1e-5
            down[k][at] -= 1e-5
            assert found[k][at] == pytest.approx((loss(up) - loss(down)) / 2e-5, abs=1e-4)


def test_every_training_word_shapes_the_class_model(spark):
    # Made up for the test: "left right" stands only in the middle of one long text and in the last of many short ones.
    long = "one two " * 3000 + "left right " * 200 + "one two " * 3000
    texts = [long, *["one two"] * 3000, "left right " * 200]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).select("text")
    learned = language_model.learn(rows)
    met = {r.key: r.n for r in language_model.count_classes(rows, learned).collect()}
    hashes = language_model.read_words(pa.RecordBatch.from_pydict({"text": ["left right one two"]}))[0]
    left, right, one, two = learned.frequent(language_model.spread(hashes))
    after = lambda last, word: sum(n for key, n in met.items() if key % language_model.CLASSES**2 == last * language_model.CLASSES + word)
    assert (after(left, right), after(right, left), after(one, two)) == (400, 398, 9000)
    assert learned.counts[[0, left, right, one]].tolist() == [3002, 400, 400, 9000]
    odds = learned.model.log_probabilities(np.array([right, one]), np.array([right, right]), np.array([left, left]))
    assert odds[0] > odds[1] + 2


def test_scores_do_not_depend_on_neighbouring_texts(spark):
    docs = frame(spark, ["a b c", "b c a", "c c b", "a b c"]).coalesce(1)
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert scores[0] == pytest.approx(scores[3])
