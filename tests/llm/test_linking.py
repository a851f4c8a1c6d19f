"""Families whose members a hub does not connect, and lines that are alike."""

from __future__ import annotations

import random

from storepulse.llm import line_dedup, linking, minhash_dedup
from storepulse.llm.words import shingle_hashes, text_slices, word_hashes

import pyarrow as pa


def _sets(texts):
    for first, end, data, bounds in text_slices(pa.array(texts)):
        shingles, at = shingle_hashes(*word_hashes(data, bounds))
        yield from (set(shingles[at[i] : at[i + 1]].tolist()) for i in range(end - first))


def _components(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_borderline_family_matches_brute_force(spark, monkeypatch):
    """Variants of one made-up text, most pairs about as alike as the limit, over several blocks."""
    monkeypatch.setattr(linking, "BLOCK", 16)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(90):
        own = list(words)
        for at in rng.sample(range(200), rng.choice((2, 3, 4, 5))):
            own[at] = f"x{rng.random()}"
        texts.append(" ".join(own))
    sets = list(_sets(texts))
    expected = _components(90, lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert 1 < len(set(expected)) < 90
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(90)] == expected


def _distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _made_up_line(rng: random.Random, words: int) -> list[str]:
    """Half of the words are common and short."""
    return [rng.choice(("the", "of", "and", "to", "in", "a", "is", "for")) if rng.random() < 0.5 else f"word{rng.randrange(20_000)}" for _ in range(words)]


def test_few_edges_do_not_fill_all_partitions(spark, monkeypatch):
    """Every step over a chain of 40 items writes a few files, though shuffles have 30 partitions."""
    parts, store = [], linking.stored
    monkeypatch.setattr(linking, "stored", lambda df: parts.append(df.rdd.getNumPartitions()) or store(df))
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = linking.connected_components(spark.createDataFrame([(i, i + 1) for i in range(39)], "a long, b long")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {tuple(r) for r in found} == {(i, 0) for i in range(40)}
    assert len(parts) > 2 and max(parts[1:]) <= linking.LEAST_TASKS


def test_edited_lines_are_found(spark):
    """Pairs of lines as alike as the limit allows or more, whatever their length, against edit similarity alone."""
    rng = random.Random(6)
    texts, pairs = [], 0
    for n in (7, 9, 12, 15, 20, 30, 50, 80, 150) * 40:
        line = _made_up_line(rng, n)
        edited = list(line)
        for at in rng.sample(range(n), rng.randint(1, int(n * (1 - line_dedup.EDIT_SIMILARITY) + 1e-9))):
            edited[at] = rng.choice((edited[at] + "x", *_made_up_line(rng, 2), f"{edited[at]} more", ""))
        edited = " ".join(edited).split()
        texts += [" ".join(line), " ".join(edited)]
        pairs += 0 < _distance(line, edited) <= int(max(n, len(edited)) * (1 - line_dedup.EDIT_SIMILARITY) + 1e-9)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    removed = {r.doc_id for r in found.where("n_removed = 1").collect()}
    assert all(i % 2 for i in removed) and pairs > 300
    assert len(removed) >= 0.9 * pairs


def test_line_family_matches_brute_force(spark, monkeypatch):
    """Variants of one made-up line, most pairs about as alike as the limit, over several blocks."""
    monkeypatch.setattr(linking, "BLOCK", 16)
    rng = random.Random(4)
    words = [f"word{i}" for i in range(40)]
    texts = []
    for i in range(80):
        own = list(words)
        for at in rng.sample(range(40), rng.choice((2, 3, 4))):
            own[at] = f"other{rng.randrange(1000)}"
        texts.append(own)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    keys = {i: set(r.keys) for r in line_dedup.fingerprint_lines(docs).join(line_dedup.split_lines(docs).selectExpr("doc_id", "xxhash64(line) as line"), "line").collect() for i in [r.doc_id]}
    expected = _components(80, lambda a, b: keys[a] & keys[b] and _distance(texts[a], texts[b]) <= 6)
    assert len(set(expected)) < 80
    kept = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).where("n_removed = 0").collect()}
    assert kept == set(expected)


def test_space_around_lines_does_not_matter(spark):
    texts = ["one line here\n\t\nother", "one line here\r\n\t\n \r\nlast"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: texts[0], 1: "\t\n \r\nlast"}


def test_many_alike_lines_give_few_pairs_of_roots(spark):
    """Every line of one block is alike to each of the other: 900 links, which 59 pairs connect."""
    block = "transform(sequence({0}L, {0}L + 29), i -> struct(i as id, i as root, 20 as n_words, 0L as voted, concat(repeat('a', 19), chr(200 + i)) as text))"
    blocks = spark.sql(f"select {block.format(0)} as xs, {block.format(30)} as ys")
    pairs = [tuple(r) for r in line_dedup._linked_roots(blocks).collect()]
    linked = {frozenset(p) for p in pairs}
    assert len(pairs) == 59
    assert _components(60, lambda a, b: frozenset((a, b)) in linked) == [0] * 60


def test_signatures_do_not_wait_for_a_whole_batch():
    """A batch of 4 MB of made-up texts comes out in parts, with the rows that single texts give."""
    texts = [f"w{i} " * 200 for i in range(4000)]
    batch = pa.record_batch({"doc_id": pa.array(range(4000)), "text": texts})
    parts = list(minhash_dedup._signatures(iter([batch])))
    assert max(map(len, parts)) < 1000
    rows = pa.Table.from_batches(parts)
    assert rows["doc_id"].to_pylist() == list(range(4000))
    single = next(minhash_dedup._signatures(iter([batch.slice(3210, 1)])))
    assert rows.slice(3210, 1).to_pylist() == single.to_pylist()
