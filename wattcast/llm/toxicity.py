"""Toxic spans and document scores from a linear-chain conditional random field.

Training takes a bounded sample of labelled documents. Words and word beginnings
that occur in toxic documents far more often than chance label the tokens of
those documents; the field learns weights for a token's word and beginnings and
for the transitions between labels. Scoring runs the forward-backward recursion
over chains of tokens and carries its messages from each chain to the next of the
same text. The marginals give the offending offsets and their sum,
the expected number of toxic tokens, gives the document's score through a
logistic curve fitted on the same sample.

Edge cases: NULL and empty texts score as texts without toxic tokens; when the
sample lacks toxic or clean documents, every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.text import WordCache, per_text, prepare, sample_by_id

WORD = re.compile(r"\w+")
CHAIN = 32
BEGINNINGS = range(3, 9)


def features(word: str) -> list[str]:
    """The word and its beginnings, in lower case."""
    word = word.lower()
    return [f"{word}$", *[word[:n] for n in BEGINNINGS if n <= len(word)]]


@dataclass
class Tagger:
    """Weights of the features, transition scores [from][to], and the document curve."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    slope: float
    middle: float

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.log(expected + 0.01) - self.middle), -30, 30)))


def chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Places of the tokens of several texts when each text fills whole chains, and the number of chains."""
    rows = -(-lengths // CHAIN)
    starts = np.cumsum(rows) - rows
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts * CHAIN, lengths) + offset, int(rows.sum())


def messages(odds: np.ndarray, move: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages along chains (columns), as odds of toxic against clean.

    ``follows`` tells which chains but the first go on where the one before them ends. Their messages
    are passed on until they settle, which takes few sweeps as chains forget what lies far away.
    """
    length, n = odds.shape
    forward, backward = np.empty((length, n)), np.ones((length, n))

    def ahead(before: np.ndarray) -> np.ndarray:
        return (move[0, 1] + before * move[1, 1]) / (move[0, 0] + before * move[1, 0])

    def back(after: np.ndarray) -> np.ndarray:
        return (move[1, 0] + move[1, 1] * after) / (move[0, 0] + move[0, 1] * after)

    forward[0] = odds[0]
    for _ in range(n):
        for t in range(1, length):
            forward[t] = odds[t] * ahead(forward[t - 1])
        first = np.where(follows, odds[0, 1:] * ahead(forward[-1, :-1]), odds[0, 1:])
        if np.allclose(first, forward[0, 1:], rtol=1e-9, atol=0):
            break
        forward[0, 1:] = first
    for _ in range(n):
        for t in range(length - 2, -1, -1):
            backward[t] = back(odds[t + 1] * backward[t + 1])
        last = np.where(follows, back(odds[0, 1:] * backward[0, 1:]), 1.0)
        if np.allclose(last, backward[-1, :-1], rtol=1e-9, atol=0):
            break
        backward[-1, :-1] = last
    return forward, backward


def marginals(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic label at every place of separate chains (rows), and the expected moves."""
    odds, move = np.exp(emissions.T), np.exp(moves)
    forward, backward = messages(odds, move, np.zeros(len(emissions) - 1, bool))
    both = forward * backward
    before, after = forward[:-1], odds[1:] * backward[1:]
    pair = np.stack([np.full_like(before, move[0, 0]), move[0, 1] * after, move[1, 0] * before,
                     move[1, 1] * before * after])
    return (both / (1 + both)).T, (pair / pair.sum(0)).sum((1, 2)).reshape(2, 2)


def without_copies(texts: list[str]) -> list[int]:
    """Places of texts that aren't near copies of an earlier one.

    The odd words of one toxic text would otherwise count once for each of its copies.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, text in enumerate(texts):
        words = text.encode("utf-8", "surrogatepass").split()
        runs = np.array([zlib.crc32(b" ".join(words[j:j + 3])) for j in range(max(1, len(words) - 2))], np.uint32)
        least = {(k, int((runs * np.uint32(odd)).min())) for k, odd in enumerate((1, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))}
        if not least & seen:
            kept.append(i)
        seen |= least
    return kept


def evidence(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features tied to toxic documents beyond chance, allowing for the number of features tried."""
    by = [Counter(), Counter()]
    for words, label in zip(texts, toxic, strict=True):
        by[label].update({w.lower() for w in words})
    seen = [Counter(), Counter()]
    for label in (0, 1):
        for word, n in by[label].items():
            for feature in features(word):
                seen[label][feature] += n
    share = toxic.mean()
    needed = np.log(100 * max(1, len(seen[1])))
    found = set()
    for feature, n in seen[1].items():
        clean = seen[0][feature]
        rate = n / (n + clean)
        # Likelihood ratio of this share of toxic documents against the share in the sample.
        gain = n * np.log(rate / share) + (clean * np.log((1 - rate) / (1 - share)) if clean else 0)
        if rate > 0.9 and gain > needed:
            found.add(feature)
    return found


def fit(texts: list[str], labels: list[int], steps: int = 60, most_chains: int = 16_000, seed: int = 0) -> Tagger:
    """A tagger from texts and their 0/1 labels.

    The texts are cut into chains of ``CHAIN`` words. At most ``most_chains`` of them are fitted, drawn by ``seed``:
    half of that from chains with toxic words, half from the others.
    """
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], np.array(labels, int)[kept]
    if not 0 < toxic.sum() < len(toxic):
        return Tagger({}, -30.0, np.zeros((2, 2)), 1.0, 100.0)
    words = [WORD.findall(t) for t in texts]
    marked = evidence(words, toxic)
    lengths = np.array([len(w) for w in words])
    vocabulary: dict[str, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for doc in words for w in doc], int)
    hit = np.array([any(f in marked for f in features(w)) for w in vocabulary] or [False])

    places, n = chains(lengths)
    cells = np.full(n * CHAIN, -1)
    cells[places] = ids
    cells = cells.reshape(n, CHAIN)
    label = np.repeat(toxic, -(-lengths // CHAIN))[:, None] * np.where(cells >= 0, hit[cells], False)
    order = np.random.default_rng(seed).permutation(n)
    keep = np.concatenate([order[label[order].any(1)][:most_chains // 2], order[~label[order].any(1)][:most_chains // 2]])
    part, truth = cells[keep], label[keep].astype(int)
    real = part >= 0
    used, at = np.unique(part[real], return_inverse=True)
    part[real] = at
    vocabulary = list(vocabulary)
    names: dict[str, int] = {}
    table = [[names.setdefault(f, len(names)) for f in features(vocabulary[w])] for w in used]
    width = len(BEGINNINGS) + 1
    grid = np.array([row + [len(names)] * (width - len(row)) for row in table])

    weights, moves, bias = np.zeros(len(names) + 1), np.zeros((2, 2)), np.array([-3.0])
    params = [weights, moves, bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    seen_moves = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        by_word = weights[grid].sum(1) + bias
        emission = np.where(real, by_word[part], -30.0)
        probability, expected = marginals(emission, moves)
        wrong = np.where(real, probability - truth, 0)
        of_word = np.bincount(part[real], wrong[real], len(used))
        gradient = [np.bincount(grid.ravel(), np.repeat(of_word, width), len(names) + 1) + 0.02 * weights,
                    expected - seen_moves + 0.1 * moves, np.array([of_word.sum()])]
        gradient[0][-1] = 0
        for p, g, m, v in zip(params, gradient, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    tagger = Tagger({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 0.02}, float(bias[0]), moves, 1.0, 0.0)
    totals = np.concatenate([expected_toxic(texts[i:i + 500], tagger.emission, moves)[0] for i in range(0, len(texts), 500)])
    tagger.slope, tagger.middle = curve(np.log(totals + 0.01), toxic)
    return tagger


def curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve by Newton steps with a small ridge."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    weight, ridge = 1 / len(y), 1e-5
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        beta -= np.linalg.solve(curvature, gradient)
    slope = max(beta[0], 1e-3)
    return float(slope), float(-beta[1] / slope)


def expected_toxic(texts: list[str], emission, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the expected number of toxic tokens; also all marginals in order, and token counts."""
    found = [WORD.findall(t) for t in texts]
    lengths = np.array([len(w) for w in found], int)
    if not lengths.sum():
        return np.zeros(len(texts)), np.zeros(0), lengths
    values = np.fromiter((e for words in found for e in map(emission, words)), float, lengths.sum())
    # A clean place ends every text, also one that would fill its chains.
    places, n = chains(lengths + 1)
    places = np.delete(places, np.cumsum(lengths + 1) - 1)
    cells = np.full(n * CHAIN, -30.0)
    cells[places] = values
    owner = np.repeat(np.arange(len(texts)), lengths // CHAIN + 1)
    forward, backward = messages(np.exp(cells.reshape(n, CHAIN).T), np.exp(moves), owner[1:] == owner[:-1])
    both = (forward * backward).T.ravel()[places]
    probability = both / (1 + both)
    ends = np.cumsum(lengths)
    # Tokens that are hardly toxic don't add up, however long the text is.
    sums = np.concatenate([[0.0], np.cumsum(np.where(probability > 0.2, probability, 0))])
    return np.maximum(sums[ends] - sums[ends - lengths], 0), probability, lengths


def tag(text: Column, tagger: Tagger) -> Column:
    """Struct of each text's ``score`` and ``spans`` (start, end) of tokens that are likelier toxic than not."""

    def start():
        emission = WordCache(tagger.emission).__getitem__

        def work(texts: list[str]) -> list[tuple]:
            totals, probability, lengths = expected_toxic(texts, emission, tagger.moves)
            out, at = [], 0
            for content, score, n in zip(texts, tagger.score(totals), lengths, strict=True):
                hits = np.flatnonzero(probability[at:at + n] > 0.5)
                at += n
                spans = []
                if len(hits):
                    words = [m.span() for m in WORD.finditer(content)]
                    spans = [{"start": words[i][0], "end": words[i][1]} for i in hits]
                out.append((float(score), spans))
            return out

        return work

    return per_text(text, "score double, spans array<struct<start:int,end:int>>", start)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_toxic: int = 2500, most_clean: int = 4000) -> Tagger:
    """A tagger from a bounded sample: at most so many toxic and so many clean labelled documents."""
    prepare(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    chosen = (sample_by_id(known.where("label = 1"), key, most_toxic).withColumn("label", F.lit(1))
              .union(sample_by_id(known.where("label = 0"), key, most_clean).withColumn("label", F.lit(0))))
    rows = (docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("content")).join(F.broadcast(chosen), key)
            .select(key, "content", "label").toArrow().sort_by(key))
    return fit(rows["content"].to_pylist(), rows["label"].to_pylist())
