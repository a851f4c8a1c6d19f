"""Near-duplicate documents by MinHash signatures over five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.linking import link_groups, possibly_among
from storepulse.llm.storage import stored
from storepulse.llm.words import mix, shingle_hashes, text_slices, word_hashes

#: Bands times rows a band: two texts at a similarity of 0.75 share a band in all but 5 of a million cases.
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
#: Four bits of each minimum are compared before a pair's texts are. At a similarity of
#: 0.75, 30 of 128 differ on average; 52 is over 4.5 standard deviations more.
SKETCH = [f"s{i}" for i in range(MINIMA // 16)]
MOST_DIFFERENT = 52

_RANDOM = np.random.default_rng(5)
_FACTORS = (_RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_SHIFTS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)[:, None]
_ROW_FACTORS = _FACTORS[:ROWS, 0]
_NIBBLES = np.arange(0, 64, 4, dtype=np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the shingles."""
    low = np.full(MINIMA, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[None, i : i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice of texts at a time, so that memory does not depend on how many rows a batch has."""
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            rows = end - first
            size = np.zeros(rows, np.int64)
            digest = np.zeros((rows, 2), np.uint64)
            low = np.zeros((rows, MINIMA), np.uint64)
            shingles, at = shingle_hashes(*word_hashes(data, bounds))
            for row in range(rows):
                own = np.unique(shingles[at[row] : at[row + 1]])
                if len(own):
                    size[row] = len(own)
                    digest[row] = own.sum(), mix(own).sum()
                    low[row] = _minima(own)
            keys = mix((mix(low.reshape(rows, BANDS, ROWS)) * _ROW_FACTORS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            sketch = (((mix(low) & np.uint64(15)).reshape(rows, -1, 16)) << _NIBBLES).sum(axis=2)
            columns = [batch.column(0).slice(first, rows), pa.array(size), *(pa.array(digest[:, i].astype(np.int64)) for i in (0, 1))]
            bands = pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
            columns += [bands, *(pa.array(sketch[:, i].astype(np.int64)) for i in range(len(SKETCH)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "x", "y", "bands", *SKETCH])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""
    for batch in batches:
        sets: list[list[np.ndarray]] = [[], []]
        for side in (0, 1):
            for first, end, data, bounds in text_slices(batch.column(2 + side)):
                shingles, at = shingle_hashes(*word_hashes(data, bounds))
                sets[side] += [np.unique(shingles[at[i] : at[i + 1]]) for i in range(end - first)]
        kept = []
        for a, b in zip(*sets, strict=True):
            common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            kept.append(100 * common >= 75 * (len(a) + len(b) - common))
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def _shared(xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of `xs` has in common with each of `ys`."""
    x, y = np.concatenate(xs), np.concatenate(ys)
    both = np.intersect1d(x, y)
    cells = []
    for sets, values in ((xs, x), (ys, y)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(both, values)
        known = at < len(both)
        known[known] = both[at[known]] == values[known]
        order = np.argsort(at[known], kind="stable")
        cells.append((len(sets), row[known][order], at[known][order]))
    common = np.zeros((len(xs), len(ys)), np.float32)
    for first in range(0, len(both), 4096):
        parts = []
        for size, row, at in cells:
            part = slice(*np.searchsorted(at, (first, first + 4096)))
            parts.append(np.zeros((size, 4096), np.float32))
            parts[-1][row[part], at[part] - first] = 1
        common += parts[0] @ parts[1].T
    return common.astype(np.int64)


def _linked_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The roots (a, b) that links between the members of two blocks (xs, ys) connect, without detours."""
    for batch in batches:
        for i in range(len(batch)):
            sets, roots = [], []
            for column in (0, 1):
                members = batch.column(column).slice(i, 1).flatten()
                roots.append(members.field("root").to_numpy())
                own = []
                for first, end, data, bounds in text_slices(members.field("text")):
                    shingles, at = shingle_hashes(*word_hashes(data, bounds))
                    own += [np.unique(shingles[at[j] : at[j + 1]]) for j in range(end - first)]
                sets.append(own)
            common = _shared(*sets)
            size = np.add.outer(*[np.array([len(s) for s in own]) for own in sets])
            linked = (100 * common >= 75 * (size - common)) & np.not_equal.outer(*roots)
            pairs, leader = [], {}
            x, y = linked.nonzero()
            for a, b in set(zip(roots[0][x].tolist(), roots[1][y].tolist(), strict=True)):
                tops = []
                for top in (a, b):
                    while leader.get(top, top) != top:
                        top = leader[top]
                    tops.append(top)
                if tops[0] != tops[1]:
                    leader[max(tops)] = min(tops)
                    pairs.append((a, b))
            a, b = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _near(a: str, b: str) -> str:
    """Whether few enough minima differ in their sketches; a and b stand before the columns' names."""
    differ = [f"({a}{s} ^ {b}{s})" for s in SKETCH]
    ones = 0x1111111111111111
    differ = [f"bit_count(({d} | shiftright({d}, 1) | shiftright({d}, 2) | shiftright({d}, 3)) & {ones}L)" for d in differ]
    return f"{' + '.join(differ)} <= {MOST_DIFFERENT}"


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of near duplicates: (doc_id, n_shingles, component_id).

    A document is the set of its distinct five-word shingles; with fewer words, its whole
    word sequence is one shingle. Documents are linked if their sets share 75 % of their
    union or more, and groups are what links connect. `component_id` is the smallest
    doc_id of the group. A null text is empty; documents without words are linked with
    nothing. `docs` needs unique `doc_id` and `text`; other columns are not read.

    Documents with the same set count once, so copies are neither joined nor compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, x long, y long, bands array<long>, " + ", ".join(f"{s} long" for s in SKETCH)
    signed = stored(docs.mapInArrow(_signatures, schema))
    same = ["n_shingles", "x", "y"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), *[F.min(s).alias(s) for s in SKETCH]
    )
    sets = stored(sets)

    def confirm(pairs: DataFrame) -> DataFrame:
        some = possibly_among(docs, "doc_id", pairs.select("a").union(pairs.select("b")))
        a, b = (some.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_alike, "a long, b long")

    def texts(rows: DataFrame) -> DataFrame:
        return rows.join(possibly_among(docs, "doc_id", rows).withColumnRenamed("doc_id", "id"), "id")

    def confirm_blocks(blocks: DataFrame) -> DataFrame:
        return blocks.mapInArrow(_linked_roots, "a long, b long")

    groups = link_groups(sets, "bands", SKETCH, _near, texts, confirm, confirm_blocks)
    roots = sets.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("root", "id").alias("root"))
    return signed.select("doc_id", *same).join(roots, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
