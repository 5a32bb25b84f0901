-- Per fold and class, n / (2 * n_class) over the training rows.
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
), tr AS (
    SELECT f.fold, i.fail FROM idx i JOIN folds f ON i.row_idx >= f.train_start AND i.row_idx < f.train_end
)
SELECT fold, fail AS label, count(*)::BIGINT AS n_class,
       (sum(count(*)) OVER (PARTITION BY fold)) / (2.0 * count(*)) AS weight
FROM tr GROUP BY fold, fail
