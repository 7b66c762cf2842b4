"""Word-level language labels for code-switched text, by a linear-chain CRF.

Each word has a score per language from its affixes, its letter n-grams and a
lexicon of whole words. Learned transitions say how often neighbouring words
change language. Forward-backward gives every word's label probabilities, and
a document's language is the one with the largest mean probability.

The model is trained on the Spark driver from a bounded sample of labelled
documents (``SAMPLE_PER_LANGUAGE``); every document is labelled in full.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE_PER_LANGUAGE = 100
MAX_SAMPLE = 5_000
UNDETERMINED = "und"
_BUCKETS = 1 << 18
_LONGEST = 4
_SEGMENT, _CHAIN = 15, 4
_STEPS, _RATE, _DECAY = 25, 0.1, 1e-6
_WORDS_AT_ONCE = 400_000
_SCORED_AT_ONCE = 20_000
_CHARS_AT_ONCE = 4_000_000


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bucket, language
    transitions: np.ndarray  # language before, language


def _has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words in a row, and how many each word has; words without letters have none.

    Letter n-grams run over ``<word>`` in UTF-8, so those at an end are
    prefixes and suffixes. One more feature stands for the whole word.
    """
    marked = [b"<" + w.strip(".,;:!?\"'()").lower().encode() + b">" if _has_letter(w) else b"" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(marked)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # bytes up to the word's end
    owners, buckets, rolling = [], [], np.zeros(len(codes), np.uint32)
    for n in range(1, _LONGEST + 1):
        following = np.zeros(len(codes), np.uint32)
        following[:max(len(codes) - n + 1, 0)] = codes[n - 1:]
        rolling = (rolling ^ following) * np.uint32(16777619) + np.uint32(n)
        fits = left >= n
        owners.append(owner[fits])
        buckets.append((rolling[fits] ^ (rolling[fits] >> np.uint32(15))) % np.uint32(_BUCKETS))
    lettered = np.flatnonzero(sizes)
    owners.append(lettered)
    buckets.append(np.fromiter((zlib.crc32(marked[i]) for i in lettered), np.uint32, len(lettered)) % np.uint32(_BUCKETS))
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.bincount(owners, minlength=len(marked))


def _word_scores(weights: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(counts), weights.shape[1]), np.float32)
    some = np.flatnonzero(counts)
    if len(some):
        starts = (np.cumsum(counts) - counts)[some]
        scores[some] = np.add.reduceat(weights[buckets], starts, axis=0) / counts[some, None]
    return scores * np.float32(10)


def _forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                      transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward values, backward values and word potentials of sequences sorted by falling length."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions).astype(np.float32)
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")  # sequences longer than t
    for t in range(longest):
        at = starts[:running[t]] + t
        value = potentials[at] if t == 0 else (forward[at - 1] @ step) * potentials[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:running[t]] + t
        value = (potentials[at] * backward[at]) @ step.T
        backward[at - 1] = value / value.sum(axis=1, keepdims=True)
    return forward, backward, potentials


def _posteriors(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[tuple[str, str]]) -> Model:
    """Train on (text, language) pairs.

    The texts are cut into short segments, and segments of different texts
    are chained, so that the transitions see changes of language.
    """
    languages = sorted({language for _, language in texts})
    index: dict[str, int] = defaultdict()
    index.default_factory = index.__len__
    segments = [([index[w] for w in words[i:i + _SEGMENT]], languages.index(language))
                for text, language in texts for words in [text.split()] for i in range(0, len(words), _SEGMENT)]
    size = len(languages)
    weights, transitions = np.zeros((_BUCKETS, size), np.float32), np.zeros((size, size), np.float32)
    if not segments or size < 2:
        return Model(languages, weights, transitions)
    order = np.random.default_rng(7).permutation(len(segments))
    chains = [[segments[i] for i in order[j:j + _CHAIN]] for j in range(0, len(order), _CHAIN)]
    chains.sort(key=lambda chain: -sum(len(words) for words, _ in chain))
    lengths = np.array([sum(len(words) for words, _ in chain) for chain in chains])
    starts = np.cumsum(lengths) - lengths
    slots = np.array([w for chain in chains for words, _ in chain for w in words])
    labels = np.array([label for chain in chains for words, label in chain for _ in words])
    inner = np.ones(len(slots), bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    truth = np.eye(size, dtype=np.float32)[labels]
    seen = np.zeros((size, size))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    buckets, counts = _features(list(index))
    owner = np.repeat(np.arange(len(counts)), counts)

    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, transitions)]
    for turn in range(1, _STEPS + 1):
        scores = _word_scores(weights, buckets, counts)[slots]
        forward, backward, potentials = _forward_backward(scores, starts, lengths, transitions)
        error = _posteriors(forward, backward) - truth
        by_word = np.stack([np.bincount(slots, error[:, k], len(counts)) for k in range(size)], axis=1)
        spread = by_word[owner] / np.maximum(counts[owner], 1)[:, None]
        slope = np.stack([np.bincount(buckets, spread[:, k], _BUCKETS) for k in range(size)], axis=1)
        pairs = forward[inner - 1][:, :, None] * (potentials * backward)[inner][:, None, :] * np.exp(transitions)
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        for values, gradient, (mean, square) in zip(
                (weights, transitions), (slope / len(slots) + _DECAY * weights, (expected - seen) / len(slots)), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            values -= _RATE * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
    return Model(languages, weights, transitions)


def train(labelled: DataFrame, text: str, language: str, key: str) -> Model:
    """Fit a model on a sample of up to ``SAMPLE_PER_LANGUAGE`` rows of each language.

    With many languages each has an equal share of ``MAX_SAMPLE`` rows, and one
    row at least. ``key`` decides by its hash which rows are taken, so the same
    rows give the same model. Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language"),
                           F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(1_000_000)).alias("draw")).dropna()
    totals = rows.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    languages = totals.count()
    size = max(1, min(SAMPLE_PER_LANGUAGE, MAX_SAMPLE // max(languages, 1)))
    # Few rows pass the first, rough cut, so that the exact one is cheap.
    rough = rows.join(F.broadcast(totals) if languages <= MAX_SAMPLE else totals, "language").where(F.col("draw") * F.col("n") < (3 * size + 30) * 1_000_000)
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    sample = rough.withColumn("place", place).where(F.col("place") <= size).select("text", "language").collect()
    return fit(sorted((r.text, r.language) for r in sample))


def _label(model: Model, texts: list[str | None]) -> list[tuple[str, float]]:
    out = [(UNDETERMINED, 0.0)] * len(texts)
    index: dict[str, int] = defaultdict()
    index.default_factory = index.__len__
    slots = [np.fromiter(map(index.__getitem__, words), np.int64, len(words))
             for words in ((t or "").split() for t in texts)]
    words = list(index)
    scores, lettered = np.zeros((len(words), len(model.languages)), np.float32), np.zeros(len(words), np.float32)
    for i in range(0, len(words), _SCORED_AT_ONCE):
        buckets, counts = _features(words[i:i + _SCORED_AT_ONCE])
        scores[i:i + _SCORED_AT_ONCE] = _word_scores(model.weights, buckets, counts)
        lettered[i:i + _SCORED_AT_ONCE] = counts > 0
    order = sorted((i for i in range(len(texts)) if len(slots[i])), key=lambda i: -len(slots[i]))
    while order:
        taken = max(1, int(np.searchsorted(np.cumsum([len(slots[i]) for i in order]), _WORDS_AT_ONCE)))
        some, order = order[:taken], order[taken:]
        lengths = np.array([len(slots[i]) for i in some])
        starts, flat = np.cumsum(lengths) - lengths, np.concatenate([slots[i] for i in some])
        posterior = _posteriors(*_forward_backward(scores[flat], starts, lengths, model.transitions)[:2])
        totals = np.add.reduceat(posterior * lettered[flat][:, None], starts, axis=0, dtype=np.float64)
        weight = np.add.reduceat(lettered[flat], starts, dtype=np.float64)
        for i, total, counted in zip(some, totals, weight):
            if counted:
                best = int(total.argmax())
                out[i] = model.languages[best], min(1.0, float(total[best] / counted))
    return out


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in a row of lists of about ``_CHARS_AT_ONCE`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= _CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def language_of(spark: SparkSession, text: Column, model: Model) -> Column:
    """Struct of ``lang_pred`` and ``score``, its mean probability over all words of the text.

    A null text, or one without letters, is ``und`` with score 0, as is every
    text if the model has seen no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = shared.value.languages
            found = [r for s in _slices(texts) for r in _label(shared.value, s)] if known else [(UNDETERMINED, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])
    return label(text)
