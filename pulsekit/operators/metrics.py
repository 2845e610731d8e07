"""Binary classification metrics from confusion counts.

For class c: ``n_c`` rows carry that label, ``p_c`` that prediction and
``t_c`` both.  Precision ``t_c / p_c``, recall ``t_c / n_c`` and
``F1 = 2PR / (P + R)`` give 0 on a zero denominator; weighted values weight
classes by their share of labels.  In the swapped orientation the roles of
label and prediction trade places, as when (label, prediction) pairs reach code
that expects (prediction, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``rows, tn, fp, fn, tp`` with class 1 as the positive class."""
    y, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        cnt((y == 0.0) & (p == 0.0)).alias("tn"),
        cnt((y == 0.0) & (p == 1.0)).alias("fp"),
        cnt((y == 1.0) & (p == 0.0)).alias("fn"),
        cnt((y == 1.0) & (p == 1.0)).alias("tp"),
    )


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column, swapped: bool = False) -> dict[str, Column]:
    """Accuracy and weighted precision, recall and F1 as column expressions."""
    tn, fp, fn, tp = (c.cast("double") for c in (tn, fp, fn, tp))
    total = tn + fp + fn + tp
    labelled = {0: tn + fp, 1: fn + tp}
    predicted = {0: tn + fn, 1: fp + tp}
    correct = {0: tn, 1: tp}
    if swapped:
        labelled, predicted = predicted, labelled
    wp = wr = wf = F.lit(0.0)
    for c in (0, 1):
        prec = _safe_div(correct[c], predicted[c])
        rec = _safe_div(correct[c], labelled[c])
        f1 = _safe_div(2.0 * prec * rec, prec + rec)
        share = _safe_div(labelled[c], total)
        wp, wr, wf = wp + share * prec, wr + share * rec, wf + share * f1
    return {
        "accuracy": _safe_div(tn + tp, total),
        "weighted_precision": wp,
        "weighted_recall": wr,
        "weighted_f1": wf,
    }


def binary_metrics(df: DataFrame, label: str, prediction: str, swapped: bool = False) -> DataFrame:
    """Confusion counts and the four weighted metrics of a scored frame (one row)."""
    counts = confusion_counts(df, label, prediction)
    m = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"), swapped)
    return counts.select("rows", "tn", "fp", "fn", "tp", *[v.alias(k) for k, v in m.items()])
