"""Repeated passages, conversation tries and whitening against brute-force versions, odd rows included.

All texts, turns and vectors are made up.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelworks.llm import jobs
from parcelworks.llm.prefix_trie import id_digests, prefix_trie, turn_rows
from parcelworks.llm.repeated_text import COVER, PERIOD, without_repeats
from parcelworks.llm.whitening import identity_error, learn_whitening, whiten

# ------------------------------------------------------ repeated passages ---


def kept_texts(rows, length=100):
    """(id, kept bytes, spans) of every row, by looking at every string of ``length`` bytes in order."""
    seen, found = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone, strict=False))
        found.append((i, bytes(x for x, g in zip(data, gone, strict=False) if not g), spans))
    return Counter(found)


def words(seed, n):
    picked = random.Random(seed)
    return " ".join(picked.choice(["house", "für", "garden", "x", "Straße", "sold"]) + str(picked.randrange(999)) for _ in range(n))


def odd_texts():
    passage, other = words(1, 30), words(2, 400)
    texts = [passage, passage, f"{words(3, 9)}{passage}", f"{passage}{words(4, 8)} {passage[5:]}", other, other[:1500] + "!" + other[1500:]]
    texts += [None, "", " ", passage[:99], passage[:100], "ab" * 300, "a" * 5000, "b" + "a" * 400, "語" * 90, f"x{'語' * 60}", f"{other[700:900]}{passage[:130]}"]
    return [(i * 3 - 9, text) for i, text in enumerate(texts)]


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block_bytes", [300, 5000, 1 << 22])
def test_passages_that_started_earlier_go(spark, block_bytes):
    rows = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, block string, text_hash int").repartition(3)
    got = without_repeats(docs, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.spans)) for r in got) == kept_texts(rows)
    for r in got:
        assert r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans)


def test_equal_rows_and_missing_ids_keep_one_text(spark):
    text = words(5, 40)
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, None), (None, text)], "doc_id long, text string")
    got = without_repeats(docs, block_bytes=100).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (0, 0), (0, len(text.encode())), (7, 0), (7, 0)]
    assert without_repeats(docs.limit(0)).collect() == []


def test_a_text_of_megabytes(spark):
    long = words(6, 250_000)
    got = without_repeats(spark.createDataFrame([(1, long), (2, "new " + long[50_000:90_000])], "doc_id long, text string"))
    assert {r.doc_id: len(r.kept) for r in got.collect()} == {1: len(long.encode()), 2: 4}


def test_job_gives_digests_of_what_is_kept(spark, tmp_path):
    rows = odd_texts()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.documents_without_repeats(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    sizes = {i: len((t or "").encode()) for i, t in rows}
    want = {(i, sizes[i], sizes[i] - len(kept), spans, sha256(kept).hexdigest()) for i, kept, spans in kept_texts(rows)}
    assert {tuple(r) for r in got.collect()} == want


# ------------------------------------------------------------------ tries ---


def trie_by_hand(conversations):
    """Rows of the trie from lists of (role, text) by conversation."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, those in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(those) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += path not in children
    parent = lambda path: min(members[path[:-1]]) if path else None
    return Counter((min(m), len(p), parent(p), len(m), children[p], leaves[p], saved[p]) for p, m in members.items())


def rows_of(trie):
    return Counter(tuple(r) for r in trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect())


def test_trie_equals_one_built_by_hand(spark):
    chosen = random.Random(3)
    turns = [("user", "hé"), ("assistant", "hé"), ("user", ""), ("", "user"), ("user", "yes"), ("a", "b"), ("ab", "")]
    long = [turns[i % 5] for i in range(40)]
    conversations = {c: [chosen.choice(turns[:3]) for _ in range(chosen.randrange(1, 12))] for c in range(-5, 60)}
    conversations |= {100 + c: long[: 8 * c] + [turns[c]] * (c % 3) for c in range(1, 6)} | {200: long, 201: long, 300: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    split = turn_rows(frame, named)
    assert rows_of(prefix_trie(split)) == trie_by_hand(conversations)
    ends = defaultdict(list)
    for c, ts in sorted(conversations.items()):
        ends[tuple(ts)].append(str(c))
    digests = id_digests(split.select("end", "conv_id").distinct(), "end", "conv_id")
    assert Counter(r.ids_sha256 for r in digests.collect()) == Counter(sha256(",".join(ids).encode()).hexdigest() for ids in ends.values())


def test_trie_of_repeated_turns_missing_ids_and_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "u", "b"), (1, 2, "u", "b"), (1, 2, "u", "a"), (2, None, None, None), (None, 1, "u", "b")]
    want = trie_by_hand({1: [("u", "a"), ("u", "b"), ("u", "b")], 2: [("", "")]})
    assert rows_of(prefix_trie(turn_rows(spark.createDataFrame(rows, schema)))) == want
    assert prefix_trie(turn_rows(spark.createDataFrame([], schema))).collect() == []


def test_digest_of_ids_that_fill_many_tasks(spark):
    ids = spark.range(20_000, numPartitions=5).select(F.lit("one").alias("key"), "id")
    assert id_digests(ids, "key", "id").first().ids_sha256 == sha256(",".join(map(str, range(20_000))).encode()).hexdigest()


# -------------------------------------------------------------- whitening ---


def vector_frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, vector string").repartition(3)


def test_whitening_equals_an_eigendecomposition_far_from_the_origin(spark):
    random_ = np.random.default_rng(5)
    x = np.floor(random_.normal(size=(300, 12)) * np.arange(20, 80, 5)) + 1_000_000
    odd = [(900, None), (901, []), (902, [1.0, None] * 6), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0]), (0, x[0].tolist())]
    frame = vector_frame(spark, [*enumerate(x.tolist()), *odd])
    model = learn_whitening(frame, components=5)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert model.n == 300
    assert np.allclose(model.deviations**2, values[:5], rtol=1e-12)
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors[:, :5].T).sum(axis=1)), 1, atol=1e-12)
    got = whiten(frame, model).collect()
    assert Counter(r.vec_id for r in got) == Counter([*range(300), 0])
    want = centred @ model.components.T / model.deviations
    assert all(np.allclose(r.whitened, want[r.vec_id], atol=1e-9) for r in got)
    assert identity_error(frame, model) < 1e-10


def test_components_that_do_not_vary_are_left_out(spark):
    corners = [[a, b, 3.0, a + b] for a in (0.0, 1.0) for b in (0.0, 1.0)]  # two directions, one deviation shared
    frame = vector_frame(spark, list(enumerate(corners * 2)))
    model = learn_whitening(frame, components=4)
    assert (model.n, len(model.deviations)) == (4, 2)
    assert np.isclose(model.explained.sum(), 1)
    equal = vector_frame(spark, [(1, [2.0, 5.0]), (2, [2.0, 5.0])])
    assert [list(r.whitened) for r in whiten(equal, learn_whitening(equal)).collect()] == [[], []]


def test_whitening_without_vectors(spark):
    frame = vector_frame(spark, [(1, None)])
    assert learn_whitening(frame) is None
    assert whiten(frame, None).collect() == []
