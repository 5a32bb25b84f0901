-- Mean seed-averaged score of each stage's detector over all folds.
WITH latest AS (
    SELECT unit_id FROM (
        SELECT unit_id, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), scores AS (
    SELECT run_id, fold, unit_id, max(stage) AS stage, avg(score) AS score
    FROM (SELECT DISTINCT run_id, stage, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL) s
    JOIN latest USING (unit_id)
    GROUP BY run_id, fold, unit_id
)
SELECT s.stage, p.stage_order, count(*)::BIGINT AS n, avg(s.score) AS mean_score
FROM scores s JOIN process_stages p ON s.stage = p.stage
WHERE s.stage IS NOT NULL
GROUP BY s.stage, p.stage_order
