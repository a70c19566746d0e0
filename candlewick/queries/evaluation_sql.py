"""DuckDB SQL equivalents of the `evaluation` queries, computed from row-level scores."""

from candlewick.queries.datasets_sql import TRAINING_ROWS

_SCORED = """
SELECT *,
    0.4::DOUBLE * coalesce(p_rf, 0) + 0.35::DOUBLE * coalesce(p_et, 0)
        + 0.25::DOUBLE * coalesce(p_gb, 0) AS p,
    abs(p - 0.5) AS confidence
FROM (SELECT DISTINCT * FROM member_scores)
"""
_LABELLED = f"SELECT * FROM ({_SCORED}) WHERE label IN (0, 1)"

_BY_MODEL = f"""
SELECT * FROM (
    SELECT symbol, fold, ts, label,
        unnest(['random_forest', 'extra_trees', 'gradient_boost', 'ensemble']) AS model,
        unnest([p_rf, p_et, p_gb, p]) AS p
    FROM ({_LABELLED})
) WHERE p IS NOT NULL
"""

_CONFUSION = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""

# ROC AUC via the Mann-Whitney U statistic. Requires rows ranked by `_with_midrank`.
_AUC = """coalesce(
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0),
    0.5)"""


def _with_midrank(query: str, partition_keys: str) -> str:
    return f"""
SELECT *,
    rank() OVER (PARTITION BY {partition_keys} ORDER BY p)
        + (count(*) OVER (PARTITION BY {partition_keys}, p) - 1) / 2 AS midrank
FROM ({query})
"""


BLEND = f"""
SELECT symbol, fold, ts, list_count([p_rf, p_et, p_gb])::INT AS n_members, p, confidence
FROM ({_SCORED})
"""

MEMBER_SCORECARD = f"""
SELECT symbol, fold, model, count(*) AS n_rows,
    avg(((p > 0.5)::INT = label)::INT) AS accuracy, {_AUC} AS auc
FROM ({_with_midrank(_BY_MODEL, "symbol, fold, model")})
WHERE model <> 'ensemble' GROUP BY symbol, fold, model
"""

THRESHOLD_SWEEP = f"""
SELECT *, (n_rows - n_errors) / n_rows AS accuracy,
    (accuracy - 0.0012::DOUBLE * n_rows / nullif(n_errors, 0))
        - abs(n_positive / n_rows - 0.5) * 0.2::DOUBLE AS score
FROM (
    SELECT symbol, fold, threshold_pct, count(*) AS n_rows,
        count(*) FILTER (p > threshold_pct / 100) AS n_positive,
        count(*) FILTER ((p > threshold_pct / 100)::INT <> label) AS n_errors
    FROM (SELECT *, unnest(range(35, 66))::INT AS threshold_pct FROM ({_LABELLED}))
    GROUP BY ALL
) WHERE n_positive > 0 AND n_positive < n_rows
"""

BEST_THRESHOLD = f"""
SELECT symbol, fold,
    coalesce(first(threshold_pct ORDER BY score DESC, threshold_pct) / 100, 0.5) AS threshold,
    max(score) AS score, count(score)::INT AS n_eligible
FROM (SELECT DISTINCT symbol, fold FROM ({_LABELLED}))
LEFT JOIN (SELECT * FROM ({THRESHOLD_SWEEP}) WHERE score > 0) USING (symbol, fold)
GROUP BY symbol, fold
"""

_PREDICTED = f"""
SELECT scored.*, coalesce(best.threshold, 0.5) AS threshold,
    (p > coalesce(best.threshold, 0.5))::INT AS prediction, prediction = label AS correct,
    count(label) OVER (PARTITION BY symbol, fold) AS n_fold
FROM ({_SCORED}) scored LEFT JOIN ({BEST_THRESHOLD}) best USING (symbol, fold)
"""
_LABELLED_PREDICTIONS = f"SELECT * FROM ({_PREDICTED}) WHERE label IN (0, 1)"

SIGNALS = (
    f"SELECT symbol, fold, ts, p, threshold, prediction, correct FROM ({_PREDICTED})"
)

PREDICTION_DISTRIBUTION = f"""
SELECT symbol, fold, class AS prediction, count(*) FILTER (prediction = class) AS n_rows,
    100 * n_rows / count(*) AS pct
FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED_PREDICTIONS})) GROUP BY symbol, fold, class
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT symbol, fold, class::VARCHAR AS entry,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND correct) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        2 * hits / (support + predicted) AS f1_score
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED_PREDICTIONS}))
    GROUP BY symbol, fold, class HAVING support + predicted > 0
)
SELECT symbol, fold, entry, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT symbol, fold, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY symbol, fold
UNION ALL
SELECT symbol, fold, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY symbol, fold
UNION ALL
SELECT symbol, fold, 'weighted avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
    sum(support)::BIGINT
FROM classes GROUP BY symbol, fold
"""

CONFIDENCE_BANDS = f"""
SELECT symbol, fold, level_pct, count(*) AS n_rows, 100 * n_rows / max(n_fold) AS pct,
    avg(correct::INT) AS accuracy
FROM (SELECT *, unnest([5, 10, 15, 20, 25]) AS level_pct FROM ({_LABELLED_PREDICTIONS}))
WHERE confidence > level_pct / 100 GROUP BY symbol, fold, level_pct HAVING n_rows >= 10
"""

HIGH_CONFIDENCE = f"""
SELECT symbol, fold, n_rows, pct, accuracy,
    {", ".join(f"CASE WHEN mixed THEN {cell} END AS {cell}" for cell in ("tn", "fp", "fn", "tp"))}
FROM (
    SELECT symbol, fold, count(*) AS n_rows, 100 * n_rows / max(n_fold) AS pct,
        avg(correct::INT) AS accuracy, count(DISTINCT prediction) = 2 AS mixed, {_CONFUSION}
    FROM ({_LABELLED_PREDICTIONS}) WHERE confidence > 0.2::DOUBLE GROUP BY symbol, fold
)
"""

EVALUATION = f"""
SELECT symbol, fold, count(*) AS n_rows, threshold, {_CONFUSION}, avg(correct::INT) AS accuracy,
    accuracy - 0.0012::DOUBLE AS adjusted_accuracy, {_AUC} AS auc
FROM ({_with_midrank(_LABELLED_PREDICTIONS, "symbol, fold")}) GROUP BY symbol, fold, threshold
"""

FOLD_SUMMARY = f"""
SELECT symbol, count(*)::INT AS n_folds, avg(adjusted_accuracy) AS mean_adjusted_accuracy,
    avg(auc) AS mean_auc, max_by(threshold, fold) AS optimal_threshold
FROM ({EVALUATION}) GROUP BY symbol
"""

RUN_RECORDS = f"""
SELECT symbol, max_by(threshold, fold) AS optimal_threshold, 20 AS n_features, n_samples,
    list(adjusted_accuracy ORDER BY fold) AS fold_accuracies, list(auc ORDER BY fold) AS fold_aucs
FROM ({EVALUATION})
JOIN (SELECT symbol, count(*) AS n_samples FROM ({TRAINING_ROWS}) GROUP BY symbol) USING (symbol)
WHERE n_samples >= 500 GROUP BY symbol, n_samples
"""

CARRIED_THRESHOLDS = f"""
SELECT symbol, fold, count(*) AS n_rows, threshold AS tuned_threshold, carried_threshold,
    avg(correct::INT) AS tuned_accuracy,
    avg(((p > carried_threshold)::INT = label)::INT) AS carried_accuracy,
    count(*) FILTER (correct) - count(*) FILTER ((p > carried_threshold)::INT = label) AS rows_lost
FROM ({_LABELLED_PREDICTIONS})
JOIN (
    SELECT symbol, fold,
        lag(threshold, 1, 0.5) OVER (PARTITION BY symbol ORDER BY fold) AS carried_threshold
    FROM ({BEST_THRESHOLD})
) USING (symbol, fold)
GROUP BY symbol, fold, threshold, carried_threshold
"""

BASELINE_RANKING = f"""
SELECT symbol, model, count(*) AS n_rows, count(*) FILTER (guess::INT = label) AS n_correct,
    n_correct / n_rows AS accuracy,
    (rank() OVER (PARTITION BY symbol ORDER BY accuracy DESC))::INT AS accuracy_rank
FROM (
    SELECT symbol, label,
        unnest(['ensemble', 'random_forest', 'extra_trees', 'gradient_boost', 'always_zero'])
            AS model,
        unnest([p > threshold, p_rf > 0.5, p_et > 0.5, p_gb > 0.5, false]) AS guess
    FROM ({_LABELLED_PREDICTIONS})
) WHERE guess IS NOT NULL GROUP BY symbol, model
"""

CALIBRATION = f"""
SELECT symbol, model, least(floor(p * 10), 9)::INT AS bin_no, count(*) AS n_rows, avg(p) AS mean_p,
    avg(label) AS rise_share
FROM ({_BY_MODEL}) GROUP BY ALL
"""

DAILY_SCORECARD = f"""
SELECT symbol, make_timestamp(epoch_us(ts))::DATE AS bar_date, model, {_CONFUSION},
    (tn + tp) / count(*) AS accuracy
FROM (SELECT *, (p > 0.5)::INT AS prediction FROM ({_BY_MODEL})) GROUP BY symbol, bar_date, model
"""
