-- Per run and fold, precision and recall when predicting failure at score >= 0.5.
WITH latest AS (
    SELECT unit_id, label FROM (
        SELECT unit_id, label, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), scores AS (
    SELECT run_id, fold, unit_id, CASE WHEN any_value(l.label) = 1 THEN 1 ELSE 0 END AS label, avg(score) AS score
    FROM (SELECT DISTINCT run_id, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL) s
    JOIN latest l USING (unit_id)
    GROUP BY run_id, fold, unit_id
), c AS (
    SELECT run_id, fold,
           count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
    FROM scores GROUP BY run_id, fold
)
SELECT run_id, fold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
