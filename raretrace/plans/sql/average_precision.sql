-- Per run and fold, step-wise average precision.
WITH latest AS (
    SELECT unit_id, label, line_id FROM (
        SELECT unit_id, label, line_id, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), scores AS (
    SELECT run_id, fold, unit_id, max(stage) AS stage, any_value(l.line_id) AS line_id,
           CASE WHEN any_value(l.label) = 1 THEN 1 ELSE 0 END AS label, avg(score) AS score
    FROM (SELECT DISTINCT run_id, stage, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL) s
    JOIN latest l USING (unit_id)
    GROUP BY run_id, fold, unit_id
), pts AS (
    SELECT run_id, fold, score AS t, sum(label) AS pos, sum(1 - label) AS neg FROM scores GROUP BY run_id, fold, score
), curve AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER g AS p_all, sum(neg) OVER g AS n_all
    FROM pts
    WINDOW w AS (PARTITION BY run_id, fold ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY run_id, fold)
), card AS (
    SELECT run_id, fold,
           (any_value(p_all) + any_value(n_all))::BIGINT AS n_test, any_value(p_all)::BIGINT AS n_fail_test,
           CASE WHEN any_value(p_all) > 0 AND any_value(n_all) > 0
                THEN sum(neg * (tp - pos / 2.0)) / (any_value(p_all) * any_value(n_all)) END AS roc_auc,
           CASE WHEN any_value(p_all) > 0 THEN sum(pos / p_all * tp / (tp + fp)) END AS pr_auc,
           coalesce(max(CASE WHEN p_all > 0 AND tp / (tp + fp) >= 0.25 THEN tp / p_all END), 0.0) AS recall_at_target,
           coalesce(min(CASE WHEN p_all > 0 AND tp / (tp + fp) >= 0.25 THEN t END), 'inf'::DOUBLE) AS threshold
    FROM curve GROUP BY run_id, fold
)
SELECT run_id, fold, pr_auc FROM card
