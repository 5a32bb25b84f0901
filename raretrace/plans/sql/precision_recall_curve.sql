-- Per run and fold, one precision-recall point per distinct score.
WITH latest AS (
    SELECT unit_id, label FROM (
        SELECT unit_id, label, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), scores AS (
    SELECT run_id, fold, unit_id, CASE WHEN any_value(l.label) = 1 THEN 1 ELSE 0 END AS label, avg(score) AS score
    FROM (SELECT DISTINCT run_id, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL) s
    JOIN latest l USING (unit_id)
    GROUP BY run_id, fold, unit_id
), pts AS (
    SELECT run_id, fold, score AS threshold, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
    FROM scores GROUP BY run_id, fold, score
)
SELECT run_id, fold, threshold, pos, neg,
       (sum(pos) OVER w)::BIGINT AS tp, (sum(neg) OVER w)::BIGINT AS fp,
       (sum(pos) OVER w) / (sum(pos) OVER w + sum(neg) OVER w) AS precision,
       CASE WHEN sum(pos) OVER g > 0 THEN (sum(pos) OVER w) / (sum(pos) OVER g) END AS recall
FROM pts
WINDOW w AS (PARTITION BY run_id, fold ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       g AS (PARTITION BY run_id, fold)
