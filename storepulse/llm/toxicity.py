"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: At most so many labelled documents of either label are learned from.
SAMPLE = 800
#: A word stem marks toxic words if so few clean documents have it for each toxic one, and if
#: chance would not give any stem so many toxic documents in 2 ** SURE_BITS samples.
CLEAN_SHARE, SURE_BITS = 0.02, 3
#: Words kept with their weights in each worker between batches.
KNOWN_WORDS = 300_000
#: Spans are made of words at least this likely to be toxic.
SPAN_PROBABILITY = 0.5

_EDGES = ".,;:!?\"'()[]{}<>*#%$&_|-…«»“”"


def _features(word: str) -> list[str]:
    """The whole word and its beginnings of three to six letters."""
    word = word.strip(_EDGES)
    return ["=" + word, *{word[:n] for n in range(3, 7) if len(word) >= n}]


def _forward(odds: np.ndarray, starts: np.ndarray, step: np.ndarray, begin: float) -> np.ndarray:
    """The share of tag 1 in the weight of all taggings up to each word.

    The chain is cut into columns whose 2 x 2 products are taken side by side, so a long
    text costs no more per word than short ones.
    """
    high = max(1, int(len(odds) ** 0.5))
    wide = -(-len(odds) // high)
    pad = high * wide - len(odds)
    odds = np.concatenate([odds, np.ones(pad)]).reshape(wide, high).T.copy()
    starts = np.concatenate([starts, np.zeros(pad, bool)]).reshape(wide, high).T.copy()
    size = wide * high - pad

    def move(zero: np.ndarray, one: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
        total = zero + one
        to_zero = np.where(starts[i], total, zero * step[0, 0] + one * step[1, 0])
        return to_zero, odds[i] * np.where(starts[i], total * begin, zero * step[0, 1] + one * step[1, 1])

    # What each tag before a column leads to after it.
    zero, one = np.stack([np.ones(wide), np.zeros(wide)]), np.stack([np.zeros(wide), np.ones(wide)])
    for i in range(high):
        zero, one = move(zero, one, i)
        scale = (zero + one).sum(axis=0)
        zero, one = zero / scale, one / scale
    share, entry = 0.0, []
    for z0, z1, o0, o1 in zip(*zero.tolist(), *one.tolist(), strict=True):
        entry.append(share)
        to_zero, to_one = (1 - share) * z0 + share * z1, (1 - share) * o0 + share * o1
        share = to_one / (to_zero + to_one)
    one = np.array(entry)
    zero = 1 - one
    shares = np.empty((high, wide))
    for i in range(high):
        zero, one = move(zero, one, i)
        total = zero + one
        zero, one = zero / total, one / total
        shares[i] = one
    return shares.T.ravel()[:size]


def marginals(odds: np.ndarray, starts: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The probability of tag 1 for each word, given its whole text.

    `odds` is the factor by which a word speaks for tag 1 over tag 0, `starts` marks the
    first word of each text and `step[i, j]` weighs tag j after tag i.
    """
    if not len(odds):
        return odds
    before = _forward(odds, starts, step, step[0, 1] / step[0, 0])
    after = _forward(odds[::-1], np.append(starts[1:], True)[::-1], step.T, 1.0)[::-1]
    one, zero = before * after / odds, (1 - before) * (1 - after)
    return one / (one + zero)


class SpanTagger:
    """Weights of word features and tag steps, learned from labelled texts."""

    def __init__(self, weights: dict[str, float], bias: float, step: np.ndarray) -> None:
        self.weights, self.bias, self.step = weights, bias, step
        self.known: dict[str, float] = {}

    @classmethod
    def learned(cls, texts: list[str], toxic: list[int], rounds: int = 12) -> SpanTagger:
        """Tag words by stems that only toxic texts have, then fit the field to these tags.

        The stem that most toxic texts have comes first, then the one that most of the
        others have, and so on, so that rare words of a text with many copies mark nothing.

        Emission weights follow the gradient of the conditional likelihood, the tagged
        words less their marginals; tag steps are the shares seen in the tagged texts.
        """
        # Words and their features are held once, however many texts have them.
        split = [list(map(sys.intern, text.lower().split())) for text in texts]
        features_of = {w: [sys.intern(f) for f in _features(w)] for w in dict.fromkeys(w for words in split for w in words)}
        stems = [{f for w in set(words) for f in features_of[w] if len(f) > 3} for words in split]
        everywhere = Counter(f for own in stems for f in own)
        clean = Counter(f for own, label in zip(stems, toxic, strict=True) if not label for f in own)
        telling = {f for f, n in everywhere.items() if clean[f] <= CLEAN_SHARE * n}
        unexplained = {i: stems[i] & telling for i in range(len(stems)) if toxic[i]}
        seen = Counter(f for own in unexplained.values() for f in own)
        total, marks = 2 + sum(map(len, split)), set()
        while seen:
            best, n = max(seen.items(), key=lambda item: (item[1], len(item[0]), item[0]))
            share = (1 + sum(len(split[i]) for i in unexplained)) / total
            if n * -np.log2(share) < np.log2(len(everywhere) + 1) + SURE_BITS:
                break
            marks.add(best)
            for i in [i for i, own in unexplained.items() if best in own]:
                seen.subtract(unexplained.pop(i))

        del stems, unexplained, seen, everywhere, clean
        vocabulary = {w: i for i, w in enumerate(features_of)}
        features: dict[str, int] = {}
        of_word = [[features.setdefault(f, len(features)) for f in features_of[w]] for w in vocabulary]
        marked = np.array([any(f in marks for f in features_of[w]) for w in vocabulary], bool)
        if not marked.any():
            return cls({}, -30.0, np.full((2, 2), 0.5))
        ids = np.fromiter((vocabulary[w] for words in split for w in words), np.int64)
        text_of = np.repeat(np.arange(len(split)), [len(w) for w in split])
        starts = np.diff(text_of, prepend=-1) != 0
        tags = marked[ids] & (np.array(toxic) == 1)[text_of]
        pairs = np.bincount(tags[:-1][~starts[1:]] * 2 + tags[1:][~starts[1:]], minlength=4).reshape(2, 2) + 1.0
        step = pairs / pairs.sum(axis=1, keepdims=True)

        word = np.repeat(np.arange(len(of_word)), [len(f) for f in of_word])
        feature = np.concatenate([np.array(f, np.int64) for f in of_word])
        weight = np.array([8.0 if f in marks else 0.0 for f in features])
        bias, slope, bias_slope = -6.0, np.ones(len(features)), 1.0
        for _ in range(rounds):
            odds = np.exp(np.clip(np.bincount(word, weight[feature], len(of_word)) + bias, -30, 30))
            wrong = np.bincount(ids, tags - marginals(odds[ids], starts, step), len(of_word))
            gradient = np.bincount(feature, wrong[word], len(features)) - 1e-3 * weight
            slope += gradient**2
            bias_slope += wrong.sum() ** 2
            weight += gradient / np.sqrt(slope)
            bias += wrong.sum() / np.sqrt(bias_slope)
        return cls({f: weight[i] for f, i in features.items() if abs(weight[i]) > 0.05}, bias, step)

    def odds(self, words: list[str]) -> np.ndarray:
        """The factor by which each word speaks for a toxic tag."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            total = self.bias + sum(self.weights.get(f, 0.0) for f in _features(word))
            known[word] = float(np.exp(min(30.0, max(-30.0, total))))
        return np.fromiter(map(known.__getitem__, words), float, len(words))


def _scorer(tagger: SpanTagger) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over Arrow batches (doc_id, text) that scores texts and finds their toxic spans."""

    def spans(text: str, likely: np.ndarray) -> str:
        """start:end in code points of each run of toxic words."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], likely >= SPAN_PROBABILITY, [0]]))).reshape(-1, 2)
        found, at, lowered = [], [0], text
        for word in lowered.split():
            begin = lowered.index(word, at[-1])
            found.append(begin)
            at.append(begin + len(word))
        return ",".join(f"{found[a]}:{at[b]}" for a, b in edges.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offsets, i = [], [], 0
            while i < len(batch):
                texts, size = [], 0
                while i < len(batch) and size < 500_000:
                    texts.append(batch.column(1)[i].as_py() or "")
                    size += len(texts[-1])
                    i += 1
                split = [text.lower().split() for text in texts]
                counts = np.array([len(words) for words in split])
                ends = np.cumsum(counts)
                starts = np.zeros(counts.sum(), bool)
                starts[(ends - counts)[counts > 0]] = True
                likely = marginals(tagger.odds([w for words in split for w in words]), starts, tagger.step)
                most = [float(likely[e - n : e].max(initial=0)) for e, n in zip(ends, counts, strict=True)]
                scores += most
                offsets += [
                    spans(text, likely[e - n : e]) if top >= SPAN_PROBABILITY else ""
                    for text, e, n, top in zip(texts, ends, counts, most, strict=True)
                ]
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(offsets, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, spans) of each document: 0 to 1, higher if toxic words are likelier.

    `labels` has `doc_id` and `toxic` (1 or 0); up to SAMPLE documents of either label
    are learned from. The score is the marginal probability of its likeliest toxic word, and
    `spans` has start:end, in code points, of the runs of words that are. A null text is
    empty and scores 0, as does everything if no word marks toxic documents.
    `docs` needs `doc_id` and `text`; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [
        tuple(row)
        for value in (0, 1)
        for row in labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect()
    ]
    session = docs.sparkSession
    wanted = session.createDataFrame(chosen, "doc_id long, toxic int")
    rows = docs.join(F.broadcast(wanted), "doc_id").where("text is not null").select("text", "toxic").collect()
    rows.sort()
    tagger = SpanTagger.learned([r.text for r in rows], [r.toxic for r in rows])
    return docs.mapInArrow(_scorer(tagger), "doc_id long, score double, spans string")


def remove_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """`docs` without the documents that score `most` or more; all columns stay."""
    toxic = score_toxicity(docs, labels).where(F.col("score") >= most).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
