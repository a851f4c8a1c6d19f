"""Passages that occur again in other documents, found through compact min-hash windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from storepulse.llm.linking import possibly_among
from storepulse.llm.storage import stored
from storepulse.llm.words import shingle_hashes, text_slices, word_hashes

#: The shortest passage in words, and how alike its five-word shingles must be.
PASSAGE_WORDS, SHINGLE, SIMILARITY = 50, 5, 0.75
#: Two passages at that similarity have 13 words in a row in common: a difference takes four or five shingles with
#: it, so a quarter of them is gone after one difference for every 16. These are so many runs of GRAM words, whose minimum is
#: the same in both; fewer words would often be the same by chance.
GRAM, RUN = 8, 6
LEAST = PASSAGE_WORDS - SHINGLE + 1
#: In so many turns, documents that share a window are held against the first of them; those left then against each other.
TURNS = 5
#: How far matching shingles may be apart from where they would be without inserted words.
SLACK = PASSAGE_WORDS // 4
#: Alike passages have 23 words in a row in common, or two runs of 13 or more further apart. So they share two windows
#: whose places differ by this at least and at most; most single sentences do not.
APART = 5, PASSAGE_WORDS - GRAM + SLACK
#: Characters between words.
SPACES = " \t\n\x0b\x0c\r"

_REGION = "doc_id long, first int, shingles array<int>, seeds array<int>, keys array<long>"


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first, last) of each hash that is the minimum of some `width` hashes of its row.

    All runs within first..last that hold the position have it as their minimum: they are
    the subtree of the position in the Cartesian tree of the row. Minima of `width` hashes
    are found first; a smaller neighbour of one is always one as well, so that the tree is
    only built over them.
    """
    size = len(hashes)
    if size < width:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(max(20, size.bit_length()))
    keys = (hashes >> bits << bits) | np.arange(size, dtype=np.uint64)
    low, span = keys, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    low = np.minimum(low[: size - width + 1], low[width - span :])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = row[: size - width + 1] == row[width - 1 :]
    at = np.unique(low[within] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first, last = bounds[row[at]], bounds[row[at] + 1] - 1
    left, right, stack = first.tolist(), last.tolist(), []
    places, values, begins = at.tolist(), keys[at].tolist(), first.tolist()
    for i, (place, value) in enumerate(zip(places, values, strict=True)):
        while stack and (places[stack[-1]] < begins[i] or values[stack[-1]] > value):
            other = stack.pop()
            right[other] = min(right[other], place - 1)
        if stack:
            left[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, np.array(left, np.int64), np.array(right, np.int64)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, place) of each compact window: its minimum and where that is."""
    for batch in batches:
        for first, _, data, bounds in text_slices(batch.column(1)):
            grams, at = shingle_hashes(*word_hashes(data, bounds), GRAM)
            found, _, _ = compact_windows(grams, at, RUN)
            row = np.searchsorted(at, found, "right") - 1
            columns = [pa.array(grams[found].view(np.int64)), batch.column(0).take(pa.array(first + row)), pa.array((found - at[row]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place"])


def shared_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, place) of each compact window of (doc_id, text) whose minimum another document has as well.

    Windows outnumber all other rows by far, so they are found and shuffled only once.
    """
    same = Window.partitionBy("key")
    windows = docs.mapInArrow(_windows, "key long, doc_id long, place int")
    windows = windows.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
    return windows.where("low < high").select("doc_id", "place")


def _possible(known: np.ndarray) -> np.ndarray:
    """Those of the sorted places of shared minima that have another one within a passage's length: alike passages share two."""
    near = np.diff(known) <= PASSAGE_WORDS - GRAM
    return known[np.append(near, False) | np.insert(near, 0, False)] if len(known) else known


def _within(fits: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether each place lies in one of the stretches of `length` that fit; `fits` says so for each beginning."""
    before = np.concatenate([[0], np.cumsum(fits)])
    return before[np.minimum(places + 1, len(fits))] > before[np.clip(places - length + 1, 0, len(fits))]


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of (doc_id, text, places) that can hold a repeated passage, with the minima in them, from the part's start."""
    for batch in batches:
        places = batch.column(2)
        for start, end, data, bounds in text_slices(batch.column(1)):
            words = word_hashes(data, bounds)
            (shingles, at), (grams, ends) = (shingle_hashes(*words, size) for size in (SHINGLE, GRAM))
            rows: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = []
            for i in range(end - start):
                own = shingles[at[i] : at[i + 1]].astype(np.uint32).view(np.int32)
                known = np.unique(places[start + i].values.to_numpy())
                known = _possible(known)
                for seeds in np.split(known, np.flatnonzero(np.diff(known) > 2 * LEAST) + 1) if len(known) else []:
                    first = max(0, int(seeds[0]) - LEAST - SLACK)
                    rows.append((start + i, first, own[first : seeds[-1] + LEAST + SLACK], seeds - first, grams[ends[i] + seeds].view(np.int64)))
            row, first, parts, seeds, keys = zip(*rows, strict=True) if rows else ([],) * 5
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(first, pa.int32())]
            columns += [pa.array(c, pa.list_(t)) for c, t in ((parts, pa.int32()), (seeds, pa.int32()), (keys, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "shingles", "seeds", "keys"])


def _alike_part(here: np.ndarray, there: np.ndarray, at: int, of: int) -> tuple[int, int, float] | None:
    """The passage around position `at` of `here` whose shingles lie near `of` in `there`: (first, end, similarity).

    It reaches as far as shared shingles outweigh others at SIMILARITY. If that is too short for a
    passage, it is the longest part in which they still do on the whole.
    """
    left, right = min(at, of + SLACK), min(len(here) - at, len(there) - of + SLACK)
    near = there[max(0, of - left - SLACK) : of + right + SLACK]
    shared = np.isin(here[at - left : at + right], near)
    total = np.concatenate([[0.0], np.cumsum(np.where(shared, 1 - SIMILARITY, -SIMILARITY))])
    first = int(np.argmin(total[: left + 1]))
    end = left + 1 + len(total[left + 1 :]) - 1 - int(np.argmax(total[left + 1 :][::-1]))
    if end - first < LEAST:
        lowest = np.minimum.accumulate(total[: left + 1])
        starts = np.searchsorted(-lowest, -total[left + 1 :] - 1e-9)
        lengths = np.where(starts <= left, np.arange(left + 1, len(total)) - starts, 0)
        end = left + 1 + int(np.argmax(lengths))
        first = end - int(lengths.max())
        if end - first < LEAST:
            return None
    return at - left + first, at - left + end, float(shared[first:end].mean())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the known ones, of which there is at least one; faster than np.isin for short arrays."""
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of (doc_id, first, shingles, seeds, source_id, source_first, source_shingles) that are alike."""
    for batch in batches:
        rows = []
        lists = [(batch.column(c).values.to_numpy(), batch.column(c).offsets.to_numpy()) for c in (2, 3, 6)]
        offsets, sources = (batch.column(c).to_numpy() for c in (1, 5))
        for i in range(len(batch)):
            here, seeds, there = (values[at[i] : at[i + 1]] for values, at in lists)
            if min(len(here), len(there)) == 0:
                continue
            shared = _among(here, there)
            # Most pairs share a sentence and no more.
            if len(here) < LEAST or np.count_nonzero(shared) < LEAST * SIMILARITY:
                continue
            before = np.concatenate([[0], np.cumsum(shared)])
            seeds = seeds[_within(before[LEAST:] - before[:-LEAST] >= LEAST * SIMILARITY, seeds, LEAST)]
            if not len(seeds):
                continue
            offset, source = int(offsets[i]), int(sources[i])
            order = np.argsort(there, kind="stable")
            found, done = here[seeds], -1
            begins, ends = (np.searchsorted(there, found, side, sorter=order) for side in ("left", "right"))
            for at, begin, stop in zip(seeds.tolist(), begins.tolist(), ends.tolist(), strict=True):
                if at < done:
                    continue
                for of in order[begin:stop].tolist():
                    if part := _alike_part(here, there, at, of):
                        first, done, share = part
                        rows.append((i, offset + first, offset + done + SHINGLE - 1, source + max(0, of - at + first), share))
                        break
        row, first, end, origin, share = zip(*rows, strict=True) if rows else ([],) * 5
        at = pa.array(row, pa.int64())
        columns = [batch.column(0).take(at), *(pa.array(c, pa.int64()) for c in (first, end)), batch.column(4).take(at)]
        columns += [pa.array(origin, pa.int64()), pa.array(share, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_word", "end_word", "source_id", "source_word", "similarity"])


def _passages(pairs: DataFrame, regions: DataFrame) -> DataFrame:
    """The repeated passages of pairs (doc_id, first, source_id, source_first) of regions."""
    sources = regions.select(F.col("doc_id").alias("source_id"), F.col("first").alias("source_first"), F.col("shingles").alias("source_shingles"))
    rows = pairs.join(regions.drop("keys"), ["doc_id", "first"]).join(sources, ["source_id", "source_first"])
    rows = rows.select("doc_id", "first", "shingles", "seeds", "source_id", "source_first", "source_shingles")
    return stored(rows.mapInArrow(
        _verified, "doc_id long, first_word long, end_word long, source_id long, source_word long, similarity double"
    ))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the regions (doc_id, first, seeds, known) with enough known shingles, given by their places, around some window."""
    for batch in batches:
        kept = []
        for seeds, known in zip(batch.column(2), batch.column(3), strict=True):
            places = known.values.to_numpy()
            before = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=int(places.max()) + 1 + LEAST))])
            fits = before[LEAST:] - before[:-LEAST] >= LEAST * SIMILARITY
            kept.append(bool(_within(fits, seeds.values.to_numpy(), LEAST).any()))
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def with_known_surroundings(regions: DataFrame) -> DataFrame:
    """(doc_id, first) of the regions that can hold a passage of another one of them.

    In such a passage, most shingles occur in other documents as well. This is not so where a common sentence stands
    in a text of its own, so documents that share no more than the sentence are told apart before they are paired.
    """
    shingles = stored(regions.select("doc_id", "first", F.posexplode("shingles").alias("place", "shingle")))
    known = shingles.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    places = shingles.join(known, "shingle").groupBy("doc_id", "first").agg(F.collect_list("place").alias("known"))
    places = places.where(F.size("known") >= LEAST * SIMILARITY)
    rows = regions.select("doc_id", "first", "seeds").join(places, ["doc_id", "first"])
    return stored(rows.mapInArrow(_likely, "doc_id long, first int"))


def _sharing_two(seeds: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """Pairs (doc_id, first, source_id, source_first) of regions that share two windows, in both of them APART.

    Every two such windows make one key, so that a sentence in very many documents gives no rows for all their pairs.
    With `later`, only its regions (doc_id, first) get sources.
    """
    after = Window.partitionBy("doc_id", "first").orderBy("place").rangeBetween(*APART)
    twos = seeds.select("doc_id", "first", "key", F.collect_set("key").over(after).alias("others"))
    twos = twos.select("doc_id", "first", "key", F.explode("others").alias("other"))
    twos = stored(twos.select(F.xxhash64(F.least("key", "other"), F.greatest("key", "other")).alias("key"), "doc_id", "first").distinct())
    sources = twos.toDF("key", "source_id", "source_first")
    if later is not None:
        twos = twos.join(later, ["doc_id", "first"], "left_semi")
    return twos.join(sources, "key").where("source_id < doc_id").select("doc_id", "first", "source_id", "source_first").distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of PASSAGE_WORDS words or more that an earlier document has as well, or nearly so.

    Returns (doc_id, first_word, end_word, source_id, source_word, similarity): words
    first_word to end_word (exclusive, from 0) repeat what begins about source_word in
    a document with a smaller doc_id. A copy of a whole text gives one row, with the first such document.
    Other documents are held against the first one that shares a window with them. Where that does not have
    the whole passage, the first of those left takes its place, and so on. So a passage in many documents
    gives no rows for all pairs, and one whose sentences other documents hold singly is found too. Upper
    and lower case and white space don't matter. Null and short texts have no passages. `docs`
    needs unique `doc_id` and `text`; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    texts = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last")
    copies = stored(texts.join(firsts, "digest").where("doc_id != source_id").select("doc_id", "source_id"))
    words = F.size(F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), "")).cast("long")
    whole = possibly_among(docs, "doc_id", copies.select("doc_id")).select("doc_id", words.alias("end_word")).join(copies, "doc_id")
    none = F.lit(0).cast("long")
    whole = whole.where(F.col("end_word") >= PASSAGE_WORDS).select(
        "doc_id", none.alias("first_word"), "end_word", "source_id", none.alias("source_word"), F.lit(1.0).alias("similarity")
    )

    places = shared_windows(docs).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    places = places.join(copies.select("doc_id"), "doc_id", "left_anti")
    regions = stored(docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(_regions, _REGION))

    seeds = regions.select("doc_id", "first", F.explode(F.arrays_zip("seeds", "keys")).alias("seed"))
    seeds = seeds.select("doc_id", "first", (F.col("first") + F.col("seed.seeds")).alias("place"), F.col("seed.keys").alias("key"))
    left, pair, tried = stored(seeds), ["doc_id", "first", "source_id", "source_first"], None
    for _ in range(TURNS):
        sources = left.groupBy("key").agg(F.min(F.struct("doc_id", "first")).alias("source"))
        met = left.join(sources, "key").where("source.doc_id < doc_id").select(*left.columns, F.col("source.doc_id").alias("source_id"), F.col("source.first").alias("source_first"))
        pairs = met.select(pair).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, pair, "left_anti"))
        found = _passages(pairs, regions)
        whole, tried = whole.union(found), pairs if tried is None else tried.union(pairs)
        spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
        left = stored(met.join(spans, "doc_id", "left").where(
            f"spans is null or not exists(spans, s -> place >= s.first_word and place + {GRAM} <= s.end_word)"
        ).select(left.columns))
        if left.isEmpty():
            return whole
    likely = with_known_surroundings(regions.join(left.select("doc_id", "first").distinct(), ["doc_id", "first"], "left_semi"))
    return whole.union(_passages(stored(_sharing_two(left, likely).join(tried, pair, "left_anti")), regions))
