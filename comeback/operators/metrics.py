"""Binary classification metrics, computed per group of scored rows.

All functions take rows with a 0/1 ``label`` and a score, as returned by :func:`clean_scores`.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comeback.functions.sql import array, double, alias_expressions, ratio_or_zero
from comeback.operators.cleaning import binarize_label
from comeback.operators.frames import aggregate, window_clause, slice_by_range

# A score strictly above this predicts a repeat buyer.
DECISION_THRESHOLD = 0.5

# Fallback used when AUC is undefined because a class is absent.
CHANCE_AUC = 0.5

METRIC_NAMES = ("oof_auc", "oof_precision", "oof_recall", "oof_f1", "oof_f1_macro")

CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
_AUC_SQL = f"coalesce(try_divide(wins, CAST(positives AS DOUBLE) * negatives), {double(CHANCE_AUC)})"
_PRECISION_SQL = ratio_or_zero("tp", "tp + fp")
_RECALL_SQL = ratio_or_zero("tp", "tp + fn")
_F1_SQL = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
_NEGATIVE_F1_SQL = ratio_or_zero("2 * tn", "2 * tn + fp + fn")
_CLASS_COUNT_SQL = "sign(tp + fp + fn) + sign(tn + fp + fn)"
_MACRO_F1_SQL = ratio_or_zero(f"{_F1_SQL} + {_NEGATIVE_F1_SQL}", _CLASS_COUNT_SQL)

# Number of Arrow batches over which score counts are pre-aggregated before the shuffle.
_BATCHES_PER_AGGREGATION = 5


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN ``prob`` and map every label other than 1 to 0."""
    return binarize_label(scores.filter("prob IS NOT NULL AND NOT isnan(prob)"))


def predicts_positive(
    score_col: str = "prob", threshold: float = DECISION_THRESHOLD
) -> str:
    """Return a SQL predicate that is true when the score predicts label 1."""
    return f"{score_col} > {double(threshold)}"


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge disjoint score ranges, adding the concordant pairs formed with lower ranges."""
    negatives_below = f"sum(negatives) {window_clause(keys, order_by)} - negatives"
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("positives", "negatives", *sum_cols)
    }
    concordant_pairs = "sum(wins + CAST(positives AS DOUBLE) * negatives_below)"
    cumulative_df = ranges_df.selectExpr("*", f"{negatives_below} AS negatives_below")
    return aggregate(cumulative_df, keys, {**sums, "wins": concordant_pairs})


def _count_concordant_pairs(
    scored_df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count, per group, the (positive, negative) pairs in which the positive scores higher.

    Ties count as half. Counts are aggregated by score, then within each score range, then across
    ranges. No task sorts more than one range slice, regardless of group size.
    """
    score_counts = aggregate(scored_df, [*keys, score_col], CLASS_COUNTS)
    sliced_df = slice_by_range(score_counts, [*keys, score_col]).selectExpr(
        "*",
        "positives / 2 * negatives AS wins",
        f"IF({predicts_positive(score_col)}, positives, 0) AS tp",
        f"IF({predicts_positive(score_col)}, negatives, 0) AS fp",
    )
    slice_counts = _merge_score_ranges(
        sliced_df, [*keys, "slice_no"], score_col, ["tp", "fp"]
    )
    return _merge_score_ranges(slice_counts, keys, "slice_no", ["tp", "fp"])


def roc_auc(
    scored_df: DataFrame, keys: Sequence[str] = (), score_col: str = "prob"
) -> DataFrame:
    """Compute the exact area under the ROC curve and the class counts for each group."""
    pair_counts = _count_concordant_pairs(scored_df, keys, score_col)
    return pair_counts.selectExpr(*keys, "positives", "negatives", f"{_AUC_SQL} AS auc")


def roc_aucs(
    scored_df: DataFrame, scores_col: str, split_points: np.ndarray
) -> list[float]:
    """Compute the exact AUC for each index of the array column ``scores_col``.

    Scores must not be null or NaN. They are shuffled as sorted arrays of values and counts rather
    than one row per score. ``split_points`` holds the ascending slice boundaries for each index;
    these only distribute the work and never affect the result.
    """

    def pack_score_counts(values: np.ndarray, label: int) -> Iterator[dict]:
        for score_idx, boundaries in enumerate(split_points):
            distinct, counts = np.unique(values[:, score_idx], return_counts=True)
            offsets = [0, *np.searchsorted(distinct, boundaries), len(distinct)]
            for slice_no, (start, end) in enumerate(pairwise(offsets)):
                if start < end:
                    value_counts = {
                        "values": distinct[start:end],
                        "copies": counts[start:end],
                    }
                    yield {
                        "place": score_idx,
                        "slice_no": slice_no,
                        "label": label,
                        **value_counts,
                    }

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_AGGREGATION)):
            batch = pa.concat_batches(chunk)
            values = (
                batch[scores_col].flatten().to_numpy().reshape(-1, len(split_points))
            )
            for label in (0, 1):
                if records := list(
                    pack_score_counts(values[batch["label"].to_numpy() == label], label)
                ):
                    yield pa.RecordBatch.from_pylist(records)

    key_schema = "place long, slice_no long"
    score_counts = scored_df.select("label", scores_col).mapInArrow(
        pre_aggregate,
        f"{key_schema}, label long, values array<double>, copies array<long>",
    )
    slice_counts = score_counts.groupBy("place", "slice_no").applyInArrow(
        _count_concordant_in_slice,
        f"{key_schema}, positives long, negatives long, wins double",
    )
    merged_df = _merge_score_ranges(slice_counts, ["place"], "slice_no", [])
    auc_by_index = dict(merged_df.selectExpr("place", _AUC_SQL).collect())
    return [
        auc_by_index.get(score_idx, CHANCE_AUC)
        for score_idx in range(len(split_points))
    ]


def _count_concordant_in_slice(packets: pa.Table) -> pa.Table:
    values, frequencies = (
        packets[name].combine_chunks() for name in ("values", "copies")
    )
    labels = np.repeat(packets["label"].to_numpy(), values.value_lengths().to_numpy())
    _, ranks = np.unique(values.flatten().to_numpy(), return_inverse=True)
    negatives, positives = (
        np.bincount(ranks, frequencies.flatten().to_numpy() * (labels == label))
        for label in (0, 1)
    )
    counts = {
        "positives": [int(positives.sum())],
        "negatives": [int(negatives.sum())],
        "wins": [(positives * (negatives.cumsum() - negatives / 2)).sum()],
    }
    return pa.table(
        {name: packets[name][:1] for name in ("place", "slice_no")} | counts
    )


def compute_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, confusion counts, AUC, positive-class metrics and macro F1."""
    counts_df = _count_concordant_pairs(scored_df, keys, "prob").selectExpr(
        "*", "positives - tp AS fn", "negatives - fp AS tn"
    )
    metrics = dict(
        zip(
            METRIC_NAMES,
            (_AUC_SQL, _PRECISION_SQL, _RECALL_SQL, _F1_SQL, _MACRO_F1_SQL),
        )
    )
    return counts_df.selectExpr(
        *keys, *CLASS_COUNTS, "tp", "fp", "fn", "tn", *alias_expressions(metrics)
    )


def confusion_counts(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row per group with the ``tp``, ``fp``, ``fn`` and ``tn`` counts."""
    predicted_positive = predicts_positive("prob", threshold)
    count_exprs = {
        "tp": f"count_if(label = 1 AND {predicted_positive})",
        "fp": f"count_if(label = 0 AND {predicted_positive})",
        "fn": f"count_if(label = 1 AND NOT {predicted_positive})",
        "tn": f"count_if(label = 0 AND NOT {predicted_positive})",
    }
    return aggregate(scored_df, keys, count_exprs)


def confusion_matrix(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format: four rows per group, including zero counts."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)"
    counts_df = confusion_counts(scored_df, keys)
    return counts_df.selectExpr(
        *keys, f"{stack_expr} AS (true_label, predicted_label, row_count)"
    )


def class_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each observed or predicted class, plus macro F1."""
    stack_expr = "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
    count_cols = "class_label", "actual", "predicted", "correct"
    metrics = {
        "class_precision": ratio_or_zero("correct", "predicted"),
        "class_recall": ratio_or_zero("correct", "actual"),
        "f1": ratio_or_zero("2 * correct", "actual + predicted"),
        "macro_f1": _MACRO_F1_SQL,
    }
    return (
        confusion_counts(scored_df, keys)
        .selectExpr("*", f"{stack_expr} AS ({', '.join(count_cols)})")
        .filter("actual + predicted > 0")
        .selectExpr(*keys, *count_cols, *alias_expressions(metrics))
    )


def threshold_sweep(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion counts and positive-class metrics at each threshold, given in percent.

    Rows are bucketed by the number of thresholds they exceed, so only bucket counts are exploded.
    """
    threshold_pcts = sorted(threshold_pcts)
    num_exceeded = " + ".join(
        f"CAST({predicts_positive('prob', p / 100)} AS INT)" for p in threshold_pcts
    )
    bucket_counts = aggregate(
        scored_df.selectExpr("*", f"{num_exceeded} AS passed"),
        [*keys, "passed"],
        CLASS_COUNTS,
    )
    exploded_df = bucket_counts.selectExpr(
        "*", f"posexplode({array(threshold_pcts)}) AS (place, threshold_pct)"
    )
    count_exprs = {
        "tp": "sum(IF(passed > place, positives, 0))",
        "fp": "sum(IF(passed > place, negatives, 0))",
        "fn": "sum(IF(passed > place, 0, positives))",
        "tn": "sum(IF(passed > place, 0, negatives))",
    }
    metrics = {
        "pos_precision": _PRECISION_SQL,
        "pos_recall": _RECALL_SQL,
        "f1": _F1_SQL,
    }
    return aggregate(exploded_df, [*keys, "threshold_pct"], count_exprs).selectExpr(
        "*", *alias_expressions(metrics)
    )


def rank_by_fold_auc(scored_df: DataFrame, run_col: str) -> DataFrame:
    """Rank runs by unweighted mean fold AUC rounded to nine decimals, then by ``run_col``."""
    auc_stats = {
        "folds": "CAST(count(*) AS INT)",
        "mean_auc": "avg(auc)",
        "min_auc": "min(auc)",
        "max_auc": "max(auc)",
    }
    runs_df = aggregate(roc_auc(scored_df, [run_col, "fold"]), [run_col], auc_stats)
    rank_expr = (
        f"row_number() {window_clause([], f'round(mean_auc, 9) DESC, {run_col}')}"
    )
    return runs_df.selectExpr("*", f"{rank_expr} AS run_rank")
