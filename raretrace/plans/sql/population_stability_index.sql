-- Per sensor, PSI of the later half of units against the earlier half (10 baseline-quantile bins,
-- edges interpolated between order statistics the way NumPy does).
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
), sides AS (
    SELECT pos, CASE WHEN row_idx < floor((SELECT n FROM n) / 2) THEN 0 ELSE 1 END AS side, value
    FROM cells WHERE value IS NOT NULL
), sorted_base AS (
    SELECT pos, list_sort(list(value)) AS xs, count(*) AS m FROM sides WHERE side = 0 GROUP BY pos
), edges AS (
    SELECT pos, list_transform(range(1, 10), lambda i: (
        CASE WHEN ((m - 1) * (i * 0.1::DOUBLE) - floor((m - 1) * (i * 0.1::DOUBLE))) = 0 OR xs[floor((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] = xs[ceil((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] THEN xs[floor((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] WHEN ((m - 1) * (i * 0.1::DOUBLE) - floor((m - 1) * (i * 0.1::DOUBLE))) >= 0.5 THEN xs[ceil((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] - (xs[ceil((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] - xs[floor((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1]) * (1 - ((m - 1) * (i * 0.1::DOUBLE) - floor((m - 1) * (i * 0.1::DOUBLE)))) ELSE xs[floor((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] + (xs[ceil((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1] - xs[floor((m - 1) * (i * 0.1::DOUBLE))::BIGINT + 1]) * ((m - 1) * (i * 0.1::DOUBLE) - floor((m - 1) * (i * 0.1::DOUBLE))) END)) AS e FROM sorted_base
), binned AS (
    SELECT s.pos, s.side, coalesce(len(list_filter(e.e, lambda x: x <= s.value)), 0) AS bin
    FROM sides s LEFT JOIN edges e ON s.pos = e.pos
), counts AS (
    SELECT pos, bin, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc FROM binned GROUP BY pos, bin
), tot AS (
    SELECT pos, sum(nb) AS n_base, sum(nc) AS n_cur FROM counts GROUP BY pos
), psi AS (
    SELECT c.pos, t.n_base, t.n_cur,
           CASE WHEN t.n_base >= 10 AND t.n_cur >= 10 THEN
               sum((greatest(c.nc / t.n_cur, 1e-6) - greatest(c.nb / t.n_base, 1e-6))
                   * ln(greatest(c.nc / t.n_cur, 1e-6) / greatest(c.nb / t.n_base, 1e-6))) ELSE 0.0 END AS psi
    FROM counts c JOIN tot t ON c.pos = t.pos GROUP BY c.pos, t.n_base, t.n_cur
), all_pos AS (
    SELECT range AS pos FROM range((SELECT count(*) FROM (DESCRIBE unit_sensors) WHERE regexp_matches(column_name, '^f[0-9]+$')))
)
SELECT 'f' || a.pos AS feature, coalesce(p.n_base, 0)::BIGINT AS n_base, coalesce(p.n_cur, 0)::BIGINT AS n_cur,
       coalesce(p.psi, 0.0) AS psi
FROM all_pos a LEFT JOIN psi p ON a.pos = p.pos
