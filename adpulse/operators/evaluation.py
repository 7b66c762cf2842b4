"""Model evaluation: probability read-out, score segments, confusion metrics, ROC points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds of score segments 10 (lowest scores) down to 2; 0.9 and above is 1.
SEGMENT_BOUNDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

# Default ROC thresholds: 0.0, 0.1, ..., 1.0 written as literals.
ROC_THRESHOLDS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def last_probability(prob: Column, digits: int = 5) -> Column:
    """Last element of the probability array, rounded half away from zero."""
    return F.round(F.try_element_at(prob, F.lit(-1)), digits)


def second_probability(prob: Column) -> Column:
    """Second element when the array has exactly two elements, else 0.0 (NULL stays NULL)."""
    return (F.when(prob.isNull(), F.lit(None).cast("double"))
            .when(F.size(prob) == 2, F.get(prob, 1)).otherwise(F.lit(0.0)))


def score_segment(score: Column) -> Column:
    """10 for scores below 0.1, 9 for [0.1, 0.2), ... 1 for 0.9 and above; NULL stays NULL."""
    out = F.when(score.isNull(), F.lit(None).cast("int"))
    for segment, bound in zip(range(10, 1, -1), SEGMENT_BOUNDS):
        out = out.when(score < F.lit(bound), F.lit(segment))
    return out.otherwise(F.lit(1))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _confusion_aggs(label: Column, prediction: Column) -> list[Column]:
    def cell(lab: int, pred: float) -> Column:
        return F.sum(F.when((label == lab) & (prediction == pred), 1).otherwise(0)).cast("bigint")
    return [cell(1, 1.0).alias("tp"), cell(1, 0.0).alias("fn"),
            cell(0, 1.0).alias("fp"), cell(0, 0.0).alias("tn")]


def _with_rates(counts: DataFrame) -> DataFrame:
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (counts.withColumn("accuracy", _ratio(tp + tn, tp + fn + fp + tn))
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))


def confusion_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                      by: list[str] | None = None) -> DataFrame:
    """TP, FN, FP, TN, accuracy, precision, recall and F1; a zero denominator gives NULL."""
    rows = df.where(F.col(label).isNotNull())
    aggs = _confusion_aggs(F.col(label), F.col(prediction))
    counts = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return _with_rates(counts)


def roc_points(df: DataFrame, thresholds: list[float] | None = None, label: str = "label",
               score: str = "score") -> DataFrame:
    """(threshold, tpr, fpr): a row is negative when score < t, positive otherwise (NULL too).

    All thresholds are counted in one pass: four conditional sums per threshold.
    """
    thresholds = thresholds or ROC_THRESHOLDS
    rows = df.where(F.col(label).isNotNull())
    lab, s = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        negative = F.coalesce(s < F.lit(t), F.lit(False))
        for name, cond in (("tp", (lab == 1) & ~negative), ("fn", (lab == 1) & negative),
                           ("fp", (lab == 0) & ~negative), ("tn", (lab == 0) & negative)):
            aggs.append(F.sum(F.when(cond, 1).otherwise(0)).alias(f"{name}{i}"))
    wide = rows.agg(*aggs)
    points = [F.struct(F.lit(float(t)).alias("threshold"),
                       _ratio(F.col(f"tp{i}"), F.col(f"tp{i}") + F.col(f"fn{i}")).alias("tpr"),
                       _ratio(F.col(f"fp{i}"), F.col(f"fp{i}") + F.col(f"tn{i}")).alias("fpr"))
              for i, t in enumerate(thresholds)]
    return wide.select(F.inline(F.array(*points)))


def segment_rates(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows, positives and positive rate per score segment."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per = (rows.groupBy(score_segment(F.col(score)).alias("segment"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives")))
    return per.withColumn("positive_rate", F.col("positives") / F.col("rows"))
