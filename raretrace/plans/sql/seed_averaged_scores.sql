-- Stored scores without NULLs and repeats, averaged over seeds, with each unit's current failure label.
WITH latest AS (
    SELECT unit_id, label FROM (
        SELECT unit_id, label, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), distinct_scores AS (
    SELECT DISTINCT run_id, stage, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL
)
SELECT s.run_id, s.fold, s.unit_id, max(s.stage) AS stage, count(DISTINCT s.seed)::INTEGER AS n_seeds,
       CASE WHEN any_value(l.label) = 1 THEN 1 ELSE 0 END AS label, avg(s.score) AS score
FROM distinct_scores s JOIN latest l USING (unit_id)
GROUP BY s.run_id, s.fold, s.unit_id
