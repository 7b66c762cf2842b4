"""Vector search and vector codes on invented vectors, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import ball_codes, polytope_search, queries

VECTORS = "vec_id long, embedding array<float>, label int, codes string, vector string"


@pytest.fixture()
def odd_vectors(spark):
    """Invented clusters with many equal vectors, ties, unusable rows, and columns named like those that operators add."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    points = (centres[rng.integers(0, 6, 900)] + rng.standard_normal((900, 16)) / 3).astype(np.float32)
    points[100:400] = points[100]
    rows = [(i, [float(x) for x in p], int(i) % 3 or None, "c", "v") for i, p in enumerate(points)]
    spoiled = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0] * 3]
    return spark.createDataFrame(rows + [(2000 + 20 * i, v, 1, "c", "v") for i, v in enumerate(spoiled)], VECTORS), points


def test_search_equals_brute_force(odd_vectors):
    df, points = odd_vectors
    got = {}
    for r in polytope_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, "vec_id", "embedding").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    wide = points.astype(float)
    hits = total = 0
    assert sorted(got) == list(range(0, 900, 20))
    for q, found in got.items():
        scores = polytope_search._exact(np.repeat(wide[[q]], len(wide), axis=0), wide)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21)) and all(scores[i] == s for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits, total = hits + len({i for _, i in want} & {i for _, i, _ in found}), total + 20
    assert hits / total > 0.95


def test_search_of_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0, 0.0], None, "", ""), (20, [5.0, 1.0, 0.0], None, "", ""), (3, [-1.0, 0.0, 9.0], None, "", "")], VECTORS)
    got = polytope_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, "vec_id", "embedding").collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 20, 5.0), (0, 2, 3, -1.0), (20, 1, 0, 5.0), (20, 2, 3, -5.0)]
    for rows in (df.where("false"), df.where("vec_id = 0"), df.where("vec_id = 3")):
        assert polytope_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0, "vec_id", "embedding").count() == 0


def test_codes_equal_plain_k_means(odd_vectors):
    df, points = odd_vectors
    points = np.vstack([points, np.zeros((1, 16), np.float32)])  # the zero vector is usable here
    parts = [[tuple(math.floor(4096 * float(x)) for x in p[i:i + 2]) for p in points] for i in range(0, 16, 2)]
    books, codes = [part[:16] for part in parts], None
    for turn in range(7):
        codes = [[min(range(16), key=lambda e: (sum((a - b) ** 2 for a, b in zip(x, book[e])), e)) for x in part]
                 for part, book in zip(parts, books)]
        if turn < 6:
            for part, book, found in zip(parts, books, codes):
                for e in set(found):
                    members = [x for x, f in zip(part, found) if f == e]
                    book[e] = tuple(sum(x) // len(members) for x in zip(*members))
    coded, made = ball_codes.compress(df, "vec_id", "embedding", "label")
    assert [[tuple(int(x) for x in e) for e in b] for b in made.entries] == books
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert len(got) == 901
    for n, i in enumerate([*range(900), 2040]):
        error = sum(sum((a - b) ** 2 for a, b in zip(parts[p][n], books[p][codes[p][n]])) for p in range(8))
        assert got[i] == ("".join(f"{codes[p][n]:02x}" for p in range(8)), error)


def test_codes_of_odd_tables(odd_vectors):
    df, _ = odd_vectors
    empty, books = ball_codes.compress(df.where("vec_id = 2000"), "vec_id", "embedding", "label")
    assert empty.count() == 0 and len(books.digest()) == 64
    few, _ = ball_codes.compress(df.where("vec_id < 3").union(df.where("vec_id = 1")), "vec_id", "embedding", "label")
    assert sorted((r.vec_id, r.error) for r in few.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def test_errors_are_added_up_by_label(spark, odd_vectors, workdir):
    odd_vectors[0].write.parquet(f"{workdir}/embeddings.parquet")
    rows = queries.embedding_codes(spark, workdir).collect()
    totals = {}
    labels = {r.vec_id: r.label for r in odd_vectors[0].collect()}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert len(rows) == 901 and all(r.label_error == totals[labels[r.vec_id]] for r in rows)
