-- Sine and cosine of hour/24, weekday/7 (Monday 0) and (month-1)/12.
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
SELECT unit_id,
       sin(2 * pi() * hour(ts) / 24) AS time_hour_sin, cos(2 * pi() * hour(ts) / 24) AS time_hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS time_weekday_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS time_weekday_cos,
       sin(2 * pi() * (month(ts) - 1) / 12) AS time_month_sin, cos(2 * pi() * (month(ts) - 1) / 12) AS time_month_cos
FROM units
