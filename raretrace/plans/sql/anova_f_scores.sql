-- Per sensor, one-way ANOVA F between failing and passing units (missing and infinite values as 0).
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
), raw_cells AS (
    SELECT unit_id, row_idx, fail, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS v
    FROM (SELECT unit_id, row_idx, fail, list_value(*COLUMNS('^f[0-9]+$')) AS l FROM idx)
), cells AS (
    SELECT unit_id, row_idx, fail, pos, CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM raw_cells
), x AS (
    SELECT pos, fail, value, CASE WHEN value IS NULL OR isinf(value) THEN 0.0 ELSE value END AS x FROM cells
), cls AS (
    SELECT pos, fail, count(*) AS nc, avg(x) AS mc, var_pop(x) AS vc, count(value) AS present FROM x GROUP BY pos, fail
), s AS (
    SELECT pos, sum(nc) AS n, count(*) AS g, sum(nc * mc) / sum(nc) AS m, sum(nc * vc) AS ssw, sum(present) AS present
    FROM cls GROUP BY pos
), f AS (
    SELECT s.pos, CASE WHEN s.g >= 2 AND s.n > s.g AND s.ssw > 0
                       THEN (sum(c.nc * (c.mc - s.m) * (c.mc - s.m)) / (s.g - 1)) / (s.ssw / (s.n - s.g)) END AS f_stat
    FROM s JOIN cls c ON s.pos = c.pos WHERE s.present > 0 GROUP BY s.pos, s.g, s.n, s.ssw
)
SELECT 'f' || pos AS feature, f_stat FROM f
