from pyspark.sql import functions as F

from tests.conftest import data_dir

from adpulse.plans import ctr


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_click_model_quality(spark, workdir):
    # The scoring days need a few hundred clicks for the quality bars to be meaningful.
    root = str(data_dir() / "sf0.1")
    scored = ctr.click_model(spark, root, model_path=f"{workdir}/model")
    assert scored.columns == ["dateline", "request_id", "probability"]
    truth = (ctr.click_samples(spark, root).where(F.col("dateline").isin(*ctr.SCORE_DAYS))
             .groupBy("dateline", "request_id").agg(F.max("clicked").alias("y")))
    rows = scored.join(truth, ["dateline", "request_id"]).collect()
    assert len(rows) == scored.count() == truth.count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    pairs = [(r.probability, r.y) for r in rows]
    rate = sum(y for _, y in pairs) / len(pairs)
    mean = sum(p for p, _ in pairs) / len(pairs)
    assert abs(mean - rate) <= 0.25 * rate
    assert _auc(pairs) >= 0.62
