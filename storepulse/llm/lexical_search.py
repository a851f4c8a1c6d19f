"""Ranked search for the terms of many queries, over bit-sliced Bloom signatures of documents.

A signature has a bit for every term of a document, set at a few places that follow from the
term's hash. The signatures of a block of documents are stored by place: one bitmap of the
documents for each. The bitmaps at a term's places, taken together, mark every document that
has the term and few others, so that sums of them bound each document's score from above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from storepulse.llm.linking import possibly_among
from storepulse.llm.storage import stored
from storepulse.llm.words import mix, text_slices, word_hashes

#: ASCII characters other than letters and digits part terms.
SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: A term counts as another entry of the signature once it occurs so often in the document.
TIMES = (1, 2, 4)
#: Places of an entry, of 21 hash bits each; bits of a signature for each entry at least.
PLACES, WIDTH = 3, 8
#: A block has at most so many documents and, before it is packed, so many bytes.
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 1 << 24
#: Documents whose bounds are computed at once.
CHUNK = 512
#: Queries are taken in parts with so many characters of text, which each task holds; a longer query is a part of its own.
QUERY_CHARACTERS = 2_000_000

BLOCK = "doc_ids array<long>, copies array<long>, sizes array<long>, width int, slices binary, counts array<long>"


class Queries(NamedTuple):
    """Queries as hashes of all their terms, and for each query which of them it has and how often."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


class Corpus(NamedTuple):
    """What a score needs to know about all documents: how many have a term, terms in all, and each query term's weight."""

    documents: int
    size: int
    weights: np.ndarray

    def spread(self, sizes: np.ndarray) -> np.ndarray:
        """How much a document of so many terms damps their repeats, in hundredths."""
        return 25 + 75 * sizes * self.documents // max(self.size, 1)


def _saturated(times: np.ndarray | int, spread: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a score, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * spread)


def read_queries(texts: list[str | None]) -> Queries:
    """The terms of each query."""
    own: list[np.ndarray] = []
    for first, end, data, bounds in text_slices(pa.array(texts, pa.large_string())):
        hashes, rows = word_hashes(data, bounds, SEPARATORS)
        own += [hashes[rows[i] : rows[i + 1]] for i in range(end - first)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    found = [np.unique(np.searchsorted(vocabulary, hashes), return_counts=True) for hashes in own]
    return Queries(vocabulary, [terms for terms, _ in found], [times for _, times in found])


def _document_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term's hash, occurrences) for each different term, and all terms of each document."""
    hashes, rows = word_hashes(data, bounds, SEPARATORS)
    sizes = np.diff(rows)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], hashes[starts], np.diff(starts, append=len(hashes)), sizes


def _in_vocabulary(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are in the sorted vocabulary, and where."""
    at = np.searchsorted(vocabulary, hashes)
    known = np.flatnonzero(at < len(vocabulary))
    known = known[vocabulary[at[known]] == hashes[known]]
    return known, at[known]


def _places(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    entry = mix(hashes + np.uint64(level))
    return [(entry >> np.uint64(21 * i)).astype(np.int64) & (width - 1) for i in range(PLACES)]


class _Open:
    """A block that still takes documents with signatures of one width."""

    def __init__(self, width: int) -> None:
        self.width, self.rows = width, []
        self.bits = np.zeros((width, max(8, min(BLOCK_DOCUMENTS, BLOCK_BYTES // width))), bool)

    def packed(self) -> dict:
        ids, copies, sizes = (list(x) for x in zip(*self.rows, strict=True))
        slices = np.packbits(self.bits[:, : len(ids)], axis=1).tobytes()
        return {"doc_ids": ids, "copies": copies, "sizes": sizes, "width": self.width, "slices": slices, "counts": []}


def signatures(docs: DataFrame, queries: Queries) -> DataFrame:
    """Blocks of documents with their bitmaps; and for each task a row with the `counts` of documents, terms and each query term's documents.

    `copies` has a hash of each document's text. Documents without terms are in no block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("width", pa.int32()), ("slices", pa.binary()), ("counts", pa.list_(pa.int64()))])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        counts = np.zeros(2 + len(vocabulary), np.int64)
        blocks: dict[int, _Open] = {}
        for batch in batches:
            ids, copies = batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist()
            for first, _, data, bounds in text_slices(batch.column("text")):
                owner, hashes, times, sizes = _document_terms(data, bounds)
                counts[0] += (sizes > 0).sum()
                counts[1] += sizes.sum()
                counts[2:] += np.bincount(_in_vocabulary(vocabulary, hashes)[1], minlength=len(vocabulary))
                starts = np.searchsorted(owner, np.arange(len(sizes) + 1))
                for i in np.flatnonzero(sizes):
                    terms, often = hashes[starts[i] : starts[i + 1]], times[starts[i] : starts[i + 1]]
                    entries = sum(int((often >= t).sum()) for t in TIMES)
                    width = 1 << min(21, (WIDTH * entries - 1).bit_length())
                    if width not in blocks:
                        blocks[width] = _Open(width)
                    block = blocks[width]
                    for level, t in enumerate(TIMES):
                        for place in _places(terms[often >= t], level, width):
                            block.bits[place, len(block.rows)] = True
                    block.rows.append((ids[first + i], copies[first + i], int(sizes[i])))
                    if len(block.rows) == block.bits.shape[1]:
                        yield pa.RecordBatch.from_pylist([blocks.pop(width).packed()], schema)
        for block in blocks.values():
            yield pa.RecordBatch.from_pylist([block.packed()], schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts.tolist()}], schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
    return rows.mapInArrow(summarise, BLOCK)


def _bounds(block: dict, queries: Queries, corpus: Corpus) -> Iterator[tuple[int, np.ndarray]]:
    """(first document, what each query can score at most in it and the next ones) for parts of a block."""
    width, sizes = block["width"], np.array(block["sizes"])
    slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)
    found = [np.bitwise_and.reduce([slices[place] for place in _places(queries.vocabulary, level, width)]) for level in range(len(TIMES))]
    weights = [corpus.weights[terms] * times for terms, times in zip(queries.terms, queries.times, strict=True)]
    # Sums of weights are whole numbers, and exact in this type.
    exact = np.float32 if max((w.sum() for w in weights), default=0) < 1 << 24 else np.float64
    for first in range(0, len(sizes), CHUNK):
        spread = corpus.spread(sizes[first : first + CHUNK])
        most = [_saturated(t - 1, spread) for t in TIMES[1:]] + [np.full(len(spread), 1_000_000)]
        bounds, less = np.zeros((len(weights), len(spread))), 0
        has = np.uint8(255)
        for level, limit in enumerate(most):
            has = has & found[level][:, first // 8 : (first + CHUNK) // 8]
            bits = np.unpackbits(has, axis=1, count=len(spread)).astype(exact)
            for i, terms in enumerate(queries.terms):
                bounds[i] += (weights[i].astype(exact) @ bits[terms]) * (limit - less)
            less = limit
        yield first, bounds


def _candidates(blocks: DataFrame, queries: Queries, corpus: Corpus, least: np.ndarray | None, top: int) -> DataFrame:
    """(doc_id, asked): documents and the numbers of the queries for which their bound reaches `least`.

    Without `least`, each task gives every query's `top` documents by bound, with the bound.
    Of documents with equal texts, only the `top` first ones can be among a query's best, so no more are returned.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((queries, corpus, least))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus, _ = shared.value
        best, ids = np.zeros((len(queries.terms), 0)), np.zeros((len(queries.terms), 0), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                for first, bounds in _bounds(block, queries, corpus):
                    own = np.array(block["doc_ids"][first : first + CHUNK])
                    best = np.concatenate([best, bounds], axis=1)
                    ids = np.concatenate([ids, np.broadcast_to(own, bounds.shape)], axis=1)
                    kept = np.lexsort((ids, -best), axis=1)[:, :top]
                    best, ids = np.take_along_axis(best, kept, axis=1), np.take_along_axis(ids, kept, axis=1)
        query, place = np.nonzero(best)
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "bound": best[query, place], "doc_id": ids[query, place]})

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus, least = shared.value
        for batch in batches:
            for block in batch.to_pylist():
                for first, bounds in _bounds(block, queries, corpus):
                    # Rounding takes less from a bound than this.
                    doc, query = np.nonzero((bounds * (1 + 1e-12) >= least[:, None]).T & (bounds > 0).T)
                    asked = np.split(query.astype(np.int32), np.flatnonzero(np.diff(doc)) + 1) if len(doc) else []
                    own = [first + i for i in np.unique(doc)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([block["doc_ids"][i] for i in own], pa.int64()), "copy": pa.array([block["copies"][i] for i in own], pa.int64()),
                        "asked": pa.array(asked, pa.list_(pa.int32())),
                    })

    blocks = blocks.where("width is not null")
    if least is None:
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        first = blocks.mapInArrow(leading, "query int, bound double, doc_id long").withColumn("rank", F.row_number().over(order))
        return first.where(F.col("rank") <= top).groupBy("doc_id").agg(F.collect_set("query").alias("asked"))
    order = Window.partitionBy("copy").orderBy("doc_id")
    found = blocks.mapInArrow(reaching, "doc_id long, copy long, asked array<int>").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= top).select("doc_id", "asked")


def _scores(docs: DataFrame, candidates: DataFrame, queries: Queries, corpus: Corpus) -> DataFrame:
    """(query, doc_id, score): exact scores above 0 of the candidates."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        for batch in batches:
            ids, asked = batch.column("doc_id").to_pylist(), batch.column("asked").to_pylist()
            found = []
            for first, end, data, bounds in text_slices(batch.column("text")):
                owner, hashes, times, sizes = _document_terms(data, bounds)
                known, at = _in_vocabulary(queries.vocabulary, hashes)
                owner, times, spread = owner[known], times[known], corpus.spread(sizes)
                parts = corpus.weights[at] * _saturated(times, spread[owner])
                starts = np.searchsorted(owner, np.arange(end - first + 1))
                added = np.zeros(len(queries.vocabulary), np.int64)
                for i in range(end - first):
                    own = slice(starts[i], starts[i + 1])
                    added[at[own]] = parts[own]
                    for query in asked[first + i]:
                        found.append((query, ids[first + i], int(added[queries.terms[query]] @ queries.times[query])))
                    added[at[own]] = 0
            query, doc_id, score = zip(*[f for f in found if f[2] > 0], strict=True) if any(f[2] > 0 for f in found) else ((), (), ())
            yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "doc_id": pa.array(doc_id, pa.int64()), "score": pa.array(score, pa.int64())})

    candidates = stored(candidates)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = possibly_among(texts, "doc_id", candidates.select("doc_id")).join(candidates, "doc_id")
    return texts.select("doc_id", "text", "asked").mapInArrow(score, "query int, doc_id long, score long")


def _parts(items: DataFrame) -> Iterator[list[tuple]]:
    """The (item_id, text) rows in parts of bounded size."""
    part, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if part and size + len(row["text"] or "") > QUERY_CHARACTERS:
            yield part
            part, size = [], 0
        part.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
    if part:
        yield part


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents of `docs` with the highest score for each text of `items`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are not read.
    Terms are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z. They
    are told apart by 64-bit hashes. A term adds to the score for each of its occurrences in the
    item: more if fewer documents have it, and more, but less each time, if it occurs repeatedly in
    a short document. Only scores above 0 are returned; equal ones rank by smaller doc_id.

    Null texts have no terms. Each row of `items` is ranked for itself, also if item_id is null
    or repeated; each row of `docs` counts, but one without doc_id is never returned.

    First each query's `top` documents by bound are scored. Their lowest score is what others
    have to reach: every document whose bound does is scored as well.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for part in _parts(items):
        queries = read_queries([text for _, text in part])
        blocks = stored(signatures(docs, queries))
        counts = blocks.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        documents, size, *having = (int(r["n"]) for r in counts) if counts else (0, 0)
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having]
        corpus = Corpus(documents, size, np.array(weights, np.int64))

        first = _scores(docs, _candidates(blocks, queries, corpus, None, top), queries, corpus)
        lowest = first.groupBy("query").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
        least = np.ones(len(part), np.int64)
        for row in lowest.where(F.size("scores") >= top).collect():
            least[row["query"]] = row["scores"][top - 1]
        found = _scores(docs, _candidates(blocks, queries, corpus, least, top), queries, corpus)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(part)], f"query int, item_id {id_type}")
        results = results.union(stored(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))
    return results
