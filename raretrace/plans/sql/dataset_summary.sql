-- Units, sensor columns, passes, failures and fail rate.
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
SELECT count(*)::BIGINT AS n_units,
       (SELECT count(*) FROM (DESCRIBE unit_sensors) WHERE regexp_matches(column_name, '^f[0-9]+$'))::INTEGER AS n_features,
       count(*) FILTER (WHERE fail = 0)::BIGINT AS n_pass, count(*) FILTER (WHERE fail = 1)::BIGINT AS n_fail,
       count(*) FILTER (WHERE fail = 1) / count(*) AS fail_rate
FROM idx
