-- Per fold, kept sensors by fail/pass missing-rate gap; the top 30 gaps of at least 0.05 are selected.
WITH units AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) AS rn FROM unit_sensors)
    WHERE rn = 1
), idx AS (
    SELECT *, CASE WHEN label = 1 THEN 1 ELSE 0 END AS fail,
           row_number() OVER (ORDER BY ts, unit_id) - 1 AS row_idx
    FROM units
), n AS (
    SELECT count(*) AS n FROM units
), folds AS (
    SELECT fold::INTEGER AS fold, 0::BIGINT AS train_start, (st + fold * sz)::BIGINT AS train_end,
           (st + fold * sz)::BIGINT AS test_start,
           (CASE WHEN fold = 4 THEN n ELSE st + (fold + 1) * sz END)::BIGINT AS test_end
    FROM (SELECT n, floor(n * 0.4::DOUBLE)::BIGINT AS st,
                 floor((n - floor(n * 0.4::DOUBLE)) / 5.0)::BIGINT AS sz FROM n), range(5) t(fold)
), long AS (
    SELECT f.fold, x.unit_id, x.fail, x.pos, x.value, (x.value IS NULL OR isnan(x.value)) AS missing
    FROM (SELECT unit_id, row_idx, fail, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS value
          FROM (SELECT unit_id, row_idx, fail, list_value(*COLUMNS('^f[0-9]+$')) AS l FROM idx)) x
    JOIN folds f ON x.row_idx >= f.train_start AND x.row_idx < f.train_end
), prof AS (
    SELECT fold, pos,
           count(DISTINCT value + 0.0) FILTER (WHERE NOT missing) > 1 AND avg(missing::INTEGER) <= 0.55 AS keep,
           count(*) FILTER (WHERE fail = 1) AS nf, count(*) FILTER (WHERE fail = 0) AS np,
           count(*) FILTER (WHERE fail = 1 AND missing) AS mf, count(*) FILTER (WHERE fail = 0 AND missing) AS mp
    FROM long GROUP BY fold, pos
), gaps AS (
    SELECT fold, pos, CASE WHEN nf > 0 AND np > 0 THEN abs(mf / nf - mp / np) END AS gap FROM prof WHERE keep
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fold ORDER BY gap DESC, pos) AS r FROM gaps WHERE gap >= 0.05
)
SELECT g.fold, 'f' || g.pos AS feature, g.gap, (r.r IS NOT NULL AND r.r <= 30) AS selected,
       CASE WHEN r.r <= 30 THEN r.r::INTEGER END AS rank
FROM gaps g LEFT JOIN ranked r ON g.fold = r.fold AND g.pos = r.pos
