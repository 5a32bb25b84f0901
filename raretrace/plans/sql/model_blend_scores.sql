-- Equal-weight blend of the stored logistic and boosted scores per fold and unit.
WITH latest AS (
    SELECT unit_id, label FROM (
        SELECT unit_id, label, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn
        FROM unit_sensors) WHERE rn = 1
), scores AS (
    SELECT run_id, fold, unit_id, CASE WHEN any_value(l.label) = 1 THEN 1 ELSE 0 END AS label, avg(score) AS score
    FROM (SELECT DISTINCT run_id, fold, unit_id, seed, score FROM oof_scores WHERE score IS NOT NULL) s
    JOIN latest l USING (unit_id)
    GROUP BY run_id, fold, unit_id
)
SELECT 'blend' AS run_id, a.fold, a.unit_id, a.label, (a.score + b.score) / 2 AS score
FROM scores a JOIN scores b ON a.fold = b.fold AND a.unit_id = b.unit_id
WHERE a.run_id = 'wf_logreg' AND b.run_id = 'wf_gbt'
