-- One current row per unit: its latest load, sensors as one list with NaN as NULL.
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
SELECT unit_id, lot_id, line_id, ts, label, loaded_at,
       list_transform(list_value(*COLUMNS('^f[0-9]+$')), lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS sensors
FROM units
