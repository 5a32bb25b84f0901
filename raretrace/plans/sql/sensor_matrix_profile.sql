-- Share of missing cells, constant sensors, time span in days and distinct production days.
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
), cells AS (
    SELECT generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS value
    FROM (SELECT list_value(*COLUMNS('^f[0-9]+$')) AS l FROM units)
), per_sensor AS (
    SELECT pos, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
           count(DISTINCT value + 0.0) FILTER (WHERE NOT (value IS NULL OR isnan(value))) AS n_distinct
    FROM cells GROUP BY pos
)
SELECT (SELECT sum(n_missing) FROM per_sensor) / ((SELECT n FROM n) * (SELECT count(*) FROM per_sensor)) AS missing_frac,
       (SELECT count(*) FROM per_sensor WHERE n_distinct <= 1)::INTEGER AS n_constant,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 AS span_days,
       count(DISTINCT ts::DATE)::INTEGER AS n_days
FROM units
