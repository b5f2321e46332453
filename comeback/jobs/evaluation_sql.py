"""DuckDB reference queries for the evaluation jobs."""

_SCORES = """
    SELECT * REPLACE (coalesce(label = 1, false)::INT AS label),
           (prob > 0.5)::INT AS predicted_label
    FROM past_scores WHERE NOT isnan(prob)"""


def _auc_sql(group_keys: str) -> str:
    """Build a query for ROC AUC per group, using the Mann-Whitney statistic with mid-ranks."""
    return f"""
        SELECT {group_keys}, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               coalesce((sum(mid_rank * label) - positives * (positives + 1) / 2)
                        / nullif(positives * negatives, 0), 0.5) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY prob)
                        + (count(*) OVER (PARTITION BY {group_keys}, prob) - 1) / 2 AS mid_rank
              FROM ({_SCORES}))
        GROUP BY {group_keys}"""


RUN_AUC = _auc_sql("run_id")
MERCHANT_AUC = _auc_sql("run_id, merchant_id")

FOLD_AUC_RANKING = f"""
    SELECT *, (row_number() OVER (ORDER BY round(mean_auc, 9) DESC, run_id))::INT AS run_rank
    FROM (SELECT run_id, count(*)::INT AS folds, avg(auc) AS mean_auc, min(auc) AS min_auc,
                 max(auc) AS max_auc
          FROM ({_auc_sql("run_id, fold")}) GROUP BY run_id)"""

CLASS_METRICS = f"""
    SELECT *, avg(f1) OVER (PARTITION BY run_id) AS macro_f1 FROM (
        SELECT run_id, class_label, count(*) FILTER (label = class_label) AS actual,
               count(*) FILTER (predicted_label = class_label) AS predicted,
               count(*) FILTER (label = class_label AND predicted_label = class_label) AS correct,
               coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
               coalesce(correct / nullif(actual, 0), 0) AS class_recall,
               2 * correct / nullif(actual + predicted, 0) AS f1
        FROM (SELECT *, unnest([0, 1]) AS class_label FROM ({_SCORES}))
        GROUP BY run_id, class_label HAVING actual + predicted > 0)"""

CONFUSION_MATRIX = f"""
    SELECT run_id, cell // 2 AS true_label, cell % 2 AS predicted_label,
           count(*) FILTER (cell = 2 * label + scores.predicted_label) AS row_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM ({_SCORES})) AS scores
    GROUP BY run_id, cell"""

THRESHOLD_SWEEP = f"""
    SELECT run_id, threshold_pct,
           count(*) FILTER (label = 1 AND prob > threshold_pct / 100) AS tp,
           count(*) FILTER (label = 0 AND prob > threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS pos_precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS pos_recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({_SCORES}))
    GROUP BY run_id, threshold_pct"""

RUN_REPORT = f"""
    SELECT run_id,
           printf('ObsP%d_Filt%d_Imb%s_Var%d_KB%d_RFE%d_Tune%d_PostCV%d',
                  process_observation_period::INT, filter_short_observation_users::INT,
                  imbalance_strategy[:3], apply_variance_threshold::INT, apply_k_best::INT,
                  apply_rfe::INT, do_hyperparam_tuning::INT, do_post_cv_feature_selection::INT)
               AS strategy,
           coalesce(auc, 0.5) AS oof_auc, coalesce(class_precision, 0) AS oof_precision,
           coalesce(class_recall, 0) AS oof_recall, coalesce(f1, 0) AS oof_f1,
           coalesce(macro, 0) AS oof_f1_macro
    FROM past_runs
    LEFT JOIN ({RUN_AUC}) USING (run_id)
    LEFT JOIN (SELECT * FROM ({CLASS_METRICS}) WHERE class_label = 1) USING (run_id)
    LEFT JOIN (SELECT run_id, avg(f1) AS macro FROM ({CLASS_METRICS}) GROUP BY run_id)
        USING (run_id)"""

_MEAN_IMPORTANCE = """
    SELECT run_id, feature, avg(importance) AS mean_importance
    FROM past_importances GROUP BY run_id, feature"""

_IMPORTANCE_WINDOW_SPEC = "PARTITION BY run_id ORDER BY mean_importance DESC, feature"

TOP_FEATURES = f"""
    SELECT *, (row_number() OVER ({_IMPORTANCE_WINDOW_SPEC}))::INT AS feature_rank
    FROM ({_MEAN_IMPORTANCE}) QUALIFY feature_rank <= 30"""

IMPORTANCE_SELECTION = f"""
    WITH shares AS (
        SELECT run_id, feature, sum(mean_importance) OVER ({_IMPORTANCE_WINDOW_SPEC})
                   / sum(mean_importance) OVER (PARTITION BY run_id) AS running_share
        FROM ({_MEAN_IMPORTANCE}) WHERE mean_importance > 0
    )
    SELECT *, CASE WHEN round(min(running_share) OVER run, 12) <= 0.99
                       THEN coalesce(round(running_share, 12) <= 0.99, false)
                   ELSE running_share IS NOT NULL OR count(running_share) OVER run = 0 END AS kept
    FROM ({_MEAN_IMPORTANCE}) LEFT JOIN shares USING (run_id, feature)
    WINDOW run AS (PARTITION BY run_id)"""
