"""Ranked search, centroid clusters and shards on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from storepulse.llm import centroid_clusters, lexical_search, sharding

ODD = [None, "", " \n\t ", "One", "Σας ΑΣ ½ 漢字 🎉 don't x\x1cy", "a " * 5000, "same words here", "same words here"]


def invented(seed, words, vocabulary=300):
    random = np.random.default_rng(seed)
    return " ".join(f"w{int(n)}" for n in random.zipf(1.3, words) % vocabulary)


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, place string, bound string, size long").repartition(3)


def ranked(texts, queries, top):
    """Every query against every document, term by term."""
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [Counter(terms(t)) for t in texts]
    n, size = sum(1 for c in counts if c), sum(c.total() for c in counts)
    having = Counter(t for c in counts for t in c)
    found = []
    for query, text in enumerate(queries):
        scores = []
        for doc, count in enumerate(counts):
            damping = 100 - 75 + (75 * count.total() * n) // max(size, 1)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                score += weight * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * damping))
            scores.append((-score, doc))
        found += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return found


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 64)
    monkeypatch.setattr(lexical_search, "QUERY_CHARACTERS", 3000)
    texts = [*ODD, *(invented(k, 5 + 7 * k % 400) for k in range(300)), *[invented(7, 40)] * 30, invented(8, 4000)]
    queries = [*ODD, *(invented(k, 30) for k in range(20)), invented(7, 40), "absent", "One one ONE", "漢字 αΣ"]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(queries)], "item_id int, text string, rank string")
    found = lexical_search.rank_documents(documents(spark, texts), items, 7).collect()
    assert sorted(map(tuple, found)) == ranked(texts, queries, 7)


def test_ranked_search_without_rows(spark):
    docs, none = documents(spark, ODD), documents(spark, ODD).limit(0)
    items = spark.createDataFrame([(None, "same words"), (1, None), (1, "here"), (1, "here")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).count() == lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert Counter(r.item_id for r in lexical_search.rank_documents(docs, items).collect()) == {None: 2, 1: 4}


def clustered(rows, clusters, rounds, size):
    """Plain k-means in Python's whole numbers."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]
    for step in range(rounds + 1):
        nearest = {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centroids)) for i, p in points.items()}
        if step < rounds:
            members = defaultdict(list)
            for i, (_, k) in nearest.items():
                members[k].append(points[i])
            for k, own in members.items():
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    inertia = Counter()
    for distance, k in nearest.values():
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, distance, inertia[k], inertia.total(), digests[k]) for i, (distance, k) in nearest.items())


@pytest.mark.parametrize("spread", [0.002, 1.0])
def test_clusters_match_brute_force(spark, spread):
    # With the small spread, many vectors and centroids are equal.
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=6) * spread + i % 5).tolist()) for i in range(400)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 5), (1003, [None] * 6), (1004, [math.nan] * 6), (1005, [math.inf] * 6), (1006, [0.0] * 6)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found = centroid_clusters.cluster_vectors(vectors, clusters=23, rounds=3, size=6, seed="2:").collect()
    assert sorted(map(tuple, found)) == clustered(rows, 23, 3, 6)
    assert centroid_clusters.cluster_vectors(vectors.limit(0), clusters=23, rounds=3, size=6).count() == 0


def least_capacity(sizes, shards):
    """The smallest capacity with which `shards` hold the sizes in their order."""
    capacity = max(sizes)
    while True:
        used, left = 1, capacity
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left -= size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("copies", [1, 40, 2000])
def test_shards_are_as_even_as_their_groups_allow(spark, copies):
    random = np.random.default_rng(copies)
    texts = [*ODD, *("é" * int(n) + str(i) for i, n in enumerate(random.integers(0, 300, 900))), *["copied text"] * copies]
    found = sharding.shard_documents(documents(spark, texts), 5).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    shards, groups, slots, sizes = defaultdict(set), Counter(), defaultdict(list), Counter()
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        shards[text].add(r.shard)
        groups[text] += r["size"]
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values()) and set(sizes) <= set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(groups.values())
    others = [sizes[k] for k in sizes if shards["copied text"] != {k}] if copies == 2000 else list(sizes.values())
    assert max(others) - min(others) <= min(largest, 5 * 700)
    assert max(sizes.values()) <= max(largest, sum(groups.values()) / 5 + 700)


def test_cuts_use_the_smallest_capacity(spark):
    random = np.random.default_rng(1)
    sizes = [int(s) for s in random.integers(1, 50, 3000)]
    places = sorted(int(p) for p in random.integers(0, 1 << sharding.PLACE_BITS, len(sizes)))
    groups = spark.createDataFrame(list(zip(places, sizes, strict=True)), "place long, size long")
    shard_of, first, cuts = sharding.cut(groups, 16)
    assert shard_of == {} and first == 0 and len(cuts) == 15
    totals = Counter()
    for place, size in zip(places, sizes, strict=True):
        totals[sum(place >= c for c in cuts)] += size
    assert max(totals.values()) == least_capacity(sizes, 16)


def test_shards_of_few_rows(spark):
    docs = documents(spark, ODD)
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0
    assert sharding.shard_documents(docs.union(docs), 4).count() == 2 * len(ODD)
    assert {r.shard for r in sharding.shard_documents(docs, 1).collect()} == {0}
