-- Tumbling windows of max(120, floor(n/12)) units; the partial tail is dropped.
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
), w AS (SELECT n, greatest(120, floor(n / 12.0)::BIGINT) AS w FROM n)
SELECT unit_id, row_idx, floor(row_idx / w.w)::INTEGER AS window
FROM idx, w
WHERE row_idx < floor(w.n / w.w) * w.w
