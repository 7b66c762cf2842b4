"""Importance resampling against a plain version that hashes every run of words directly."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from adpulse.llm import importance


def _buckets(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_the_plain_version(spark, monkeypatch):
    """Invented texts; a small head leaves many runs with rare words."""
    monkeypatch.setattr(importance, "HEAD_SHARE", 200)
    monkeypatch.setattr(importance, "PAIR_WORDS", 10)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{min(n, 300)}" for n in rng.zipf(1.3, rng.integers(0, 90))) for _ in range(300)]
    texts += [None, "", "Ünï-çødé ÄÖ x_y `z{|}~ A1", "x" * 5000 + " y " * 40, texts[0]]
    target = ["w1 w2 w3", None, "W7 w8, w9!", "ünï"]
    docs = spark.createDataFrame([(i - 2, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, w int")
    got = {r.doc_id: r for r in importance.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), "doc_id", "text", "text").collect()}
    features = {i - 2: _buckets(t) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in features.values() for b in f), Counter(b for x in target for b in _buckets(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)}
    want = {}
    for i, (words, f) in features.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20)
    order = sorted((-w[2], i) for i, w in want.items() if w[3])
    ranks = {i: n for n, (_, i) in enumerate(order[:5 * len(order) // 100], 1)}
    assert ranks and {i: (r.n_features, r.weight, r.score, r["rank"]) for i, r in got.items()} == {
        i: (*w[:3], ranks.get(i)) for i, w in want.items()}


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30)], "doc_id long, text string")
    target = spark.createDataFrame([("a",)], "text string")
    assert [(r.n_features, r.score, r["rank"]) for r in importance.resample(docs, target, "doc_id", "text", "text").collect()] == [(87, None, None)] * 2
    assert importance.resample(docs.where("false"), target.where("false"), "doc_id", "text", "text").count() == 0
