"""Documents that hold benchmark passages, found by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.words import shingle_hashes, text_slices, word_hashes

#: The shortest run of words that counts as a match.
SHORTEST = 5
#: A document is contaminated by a test item if matches cover this share of the item's words.
COVERAGE = 0.75
#: Test items are sent to the executors in blocks of about so many characters.
BLOCK_CHARS = 16_000_000

SCHEMA = "doc_id long, item_id long, coverage double, n_tiles long"


def covered_words(doc: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """(words of `item` covered, number of tiles) by greedy tiling of two word-hash arrays.

    Karp-Rabin hashes of SHORTEST words find where the two agree. The longest match whose
    words are all still free is marked again and again, until none of SHORTEST is left.
    """
    own, _ = shingle_hashes(item, np.array([0, len(item)]), SHORTEST)
    theirs, _ = shingle_hashes(doc, np.array([0, len(doc)]), SHORTEST)
    if min(len(item), len(doc)) < SHORTEST:
        return 0, 0
    order = np.argsort(own, kind="stable")
    low = np.searchsorted(own[order], theirs, "left")
    times = np.searchsorted(own[order], theirs, "right") - low
    at = np.repeat(np.arange(len(theirs)), times)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    of = order[low[at] + nth]
    # Seeds that follow each other on a diagonal are one match.
    along = np.lexsort((at, at - of))
    at, of = at[along], of[along]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(at - of) != 0)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at))) + SHORTEST - 1
    matches = list(zip((-length).tolist(), at[first].tolist(), of[first].tolist(), strict=True))
    heapq.heapify(matches)
    free_doc, free_item, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), 0
    while matches:
        size, i, j = heapq.heappop(matches)
        free = free_doc[i : i - size] & free_item[j : j - size]
        if free.all():
            free_doc[i : i - size] = free_item[j : j - size] = False
            tiles += 1
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= SHORTEST:
                heapq.heappush(matches, (a - b, i + a, j + a))
    return int((~free_item).sum()), tiles


def _matcher(items: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over Arrow batches (doc_id, text) that reports the items each text covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[np.ndarray] = []
        for first, end, data, bounds in text_slices(pa.array([t for _, t in items], pa.string())):
            hashes, at = word_hashes(data, bounds)
            words += [hashes[at[i] : at[i + 1]] for i in range(end - first)]
        long_enough = [i for i, w in enumerate(words) if len(w) >= SHORTEST]
        seeds = [shingle_hashes(words[i], np.array([0, len(words[i])]), SHORTEST)[0] for i in long_enough]
        every = np.concatenate([np.zeros(0, np.uint64), *seeds])
        owner = np.repeat(np.array(long_enough, np.int64), [len(s) for s in seeds])
        order = np.argsort(every)
        every, owner = every[order], owner[order]
        bits = max(16, int(len(every) * 64).bit_length())
        shift = np.uint64(64 - bits)
        seen = np.zeros(1 << bits, bool)
        seen[every >> shift] = True
        for batch in batches:
            found = []
            for first, _, data, bounds in text_slices(batch.column(1)):
                hashes, at = word_hashes(data, bounds)
                shingles, starts = shingle_hashes(hashes, at, SHORTEST)
                maybe = np.flatnonzero(seen[shingles >> shift])
                low = np.searchsorted(every, shingles[maybe], "left")
                times = np.searchsorted(every, shingles[maybe], "right") - low
                rows = np.repeat(np.searchsorted(starts, maybe, "right") - 1, times)
                nth = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                of = owner[np.repeat(low, times) + nth]
                pairs, hits = np.unique(np.stack([rows, of], axis=1), axis=0, return_counts=True)
                for (row, i), n in zip(pairs.tolist(), hits.tolist(), strict=True):
                    # n seeds cover 5 n words at most
                    if n * SHORTEST < COVERAGE * len(words[i]):
                        continue
                    covered, tiles = covered_words(hashes[at[row] : at[row + 1]], words[i])
                    if covered >= COVERAGE * len(words[i]):
                        found.append((first + row, items[i][0], covered / len(words[i]), tiles))
            rows, item, share, tiles = zip(*found, strict=True) if found else ([], [], [], [])
            doc = batch.column(0).take(pa.array(rows, pa.int64()))
            columns = [doc, pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(tiles, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "n_tiles"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) for each document that holds a test item.

    Words of an item may lie in another order in the document, as long as runs of
    SHORTEST words or more cover COVERAGE of them. Upper and lower case and white space
    don't matter. Items with fewer than SHORTEST words, or a null text, match nothing; a
    null document text is empty. `docs` needs `doc_id` and `text`, `benchmark` needs
    `item_id` and `text`; other columns are not read.

    The documents are not shuffled: items reach the executors in blocks of bounded size,
    and each block is held against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found.append(docs.mapInArrow(_matcher([tuple(r) for r in rows]), SCHEMA))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a test item; all columns stay."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
