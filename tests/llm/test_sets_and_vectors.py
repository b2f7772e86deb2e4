"""Near duplicates, shards, mixes and vector search against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelworks.llm import mixing, sharding, simhash, vector_links, vector_search
from parcelworks.llm.components import connected_components

NAN = float("nan")


def components(ids, linked):
    """Smallest id reachable from each id over the pairs for which ``linked`` holds."""
    found = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The  quick\tbrown fox jumps over the lazy dog"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode(), 3, 42) == want
    assert simhash.fingerprint(b"One two", 3, 42) == xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 3, 42) == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_are_all_found(spark, distance):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(0, 2**64, 12, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))) for _ in range(120)]
    prints = sorted({int(seeds[i % 12] ^ f) for i, f in enumerate(flips)})
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = components(signed, lambda a, b: ((a ^ b) & 2**64 - 1).bit_count() <= distance)
    assert {p: roots.get(p, p) for p in signed} == want


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long.upper()), (8, None), (9, ""), (None, "alone"), (2, "other words here"), (2, "other words here")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0, r.component_id) for r in got.collect()), key=str) == sorted(
        [(5, 3), (3, 3), (8, 8), (9, 8), (0, None), (2, 2), (2, 2)], key=str
    )
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def least_capacity(sizes, shards):
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, filled = 1, 0
        for size in sizes:
            used, filled = (used + 1, size) if filled + size > capacity else (used, filled + size)
        if used <= shards:
            return capacity
    return 0


@pytest.mark.parametrize("shards", [1, 3, 7, 50])
def test_shards_have_the_least_capacity(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "PARTS", 8)  # so that boundaries are asked for several times
    sizes = np.random.default_rng(shards).integers(1, 90, 40).tolist() + [400]
    rows = [(i, g, size, "own") for g, size in enumerate(sizes) for i in (2 * g, 2 * g + 1)]
    docs = spark.createDataFrame(rows, "doc_id long, grp long, size long, shard string")
    got = sharding.assign_shards(docs, shards, F.col("size"), F.col("grp"), "doc_id")
    order = [r.grp for r in docs.select("grp").distinct().orderBy(F.xxhash64("grp")).collect()]
    found = got.collect()
    held = {}
    for r in found:
        held.setdefault(r.shard, []).append(r)
    assert max(sum(r["size"] for r in x) for x in held.values()) == least_capacity([2 * sizes[g] for g in order], shards)
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in held.values())
    assert len({(r.grp, r.shard) for r in found}) == len(sizes) and max(held) < shards
    assert sharding.assign_shards(docs.limit(0), shards, F.col("size"), F.col("grp"), "doc_id").count() == 0


def test_mix_reaches_target_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "warm").alias("source"),
        F.when(F.xxhash64("id") % 4 == 0, "de").otherwise("en").alias("lang"),
        F.lit(3.0).alias("sampling_rate"),
    )
    targets = {
        "source": spark.createDataFrame([("hot", 0.4), ("warm", 0.3), (None, 0.3)], "source string, share double"),
        "lang": spark.createDataFrame([("de", 0.5), ("en", 0.5)], "lang string, share double"),
    }
    got = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(10), targets=targets).cache()
    n = got.count()
    for column, shares in targets.items():
        for value, share in shares.collect():
            assert got.filter(F.col(column).eqNullSafe(value)).count() / n == pytest.approx(share, abs=0.03)
    assert got.agg(F.max("sampling_rate")).first()[0] == pytest.approx(1)
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")}, F.lit(1)).count() == 0


def odd_vectors():
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(12).tolist(), int(rng.integers(0, 3))) for i in range(0, 300)]
    near = [(300 + i, (np.array(rows[i % 6][1]) * 3 + rng.standard_normal(12) * 0.15).tolist(), rows[i % 6][2]) for i in range(150)]
    copies = [(500 + i, rows[7][1], rows[7][2]) for i in range(30)]
    odd = [None, [], [0.0] * 12, [NAN] * 12, [float("inf")] + [0.0] * 11, [1.0, None], [1.0, 0.5]]
    return [*rows, *near, *copies, (600, rows[0][1], None), *((610 + i, v, 1) for i, v in enumerate(odd))]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "NODE", 40)  # so that labels have several pivots and nodes
    rows = odd_vectors()
    got = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    width, unit = 12, {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            full = np.pad(v, (0, width - len(v)))
            unit[i] = (full / np.linalg.norm(full), label)
    linked = {(a, b) for a in unit for b in unit if a != b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98}
    root = {i: i for i, *_ in rows}
    for _ in range(20):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    want = {i: (sum(a == i for a, _ in linked), root[i]) for i, *_ in rows}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want
    assert sum(n > 1 for n, _ in want.values()) > 50


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 15)
    monkeypatch.setattr(vector_search, "CANDIDATES", 64)
    rows = odd_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {}
    for r in vector_search.search(vectors, vectors.filter("vec_id % 10 = 0"), k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(64 * np.pad(v, (0, 12 - len(v)))) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert vector_search.search(vectors.limit(0), vectors.limit(0)).count() == 0
