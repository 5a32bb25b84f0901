-- Fail rate in three periods cut by equal row counts and by equal time.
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
), b AS (SELECT min(ts) AS t0, epoch_us(max(ts)) - epoch_us(min(ts)) AS s FROM units), tagged AS (
    SELECT 'rows' AS cut, floor(3 * row_idx / (SELECT n FROM n))::INTEGER AS period, fail FROM idx
    UNION ALL
    SELECT 'time', CASE WHEN b.s = 0 THEN 0
                        ELSE least(2, floor(3.0 * (epoch_us(ts) - epoch_us(b.t0)) / b.s))::INTEGER END, fail
    FROM idx, b
)
SELECT cut, period, count(*)::BIGINT AS n_units, sum(fail)::BIGINT AS n_fail, sum(fail) / count(*) AS fail_rate
FROM tagged GROUP BY cut, period
