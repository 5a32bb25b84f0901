-- Units, failures and fail rate per production line and calendar day.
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
)
SELECT line_id, ts::DATE AS day, count(*)::BIGINT AS n_units, sum(fail)::BIGINT AS n_fail, sum(fail) / count(*) AS fail_rate
FROM idx GROUP BY line_id, ts::DATE
