WITH latest AS (
    SELECT *
    FROM macro_quarters
    QUALIFY row_number() OVER (PARTITION BY area_id, yr, qtr ORDER BY vintage DESC) = 1
),
moments AS (
    SELECT area_id, count(*) AS n_quarters, avg(infl) AS mx, avg(tbilrate) AS mz, avg(unemp) AS my,
        var_pop(infl) AS xx, var_pop(tbilrate) AS zz, covar_pop(infl, tbilrate) AS xz,
        covar_pop(infl, unemp) AS xy, covar_pop(tbilrate, unemp) AS zy,
        count(*) >= 3 AND min(infl) < max(infl) AND min(tbilrate) < max(tbilrate) AS varied
    FROM latest
    WHERE isfinite(unemp) AND isfinite(infl) AND isfinite(tbilrate)
    GROUP BY ALL
),
solved AS (
    SELECT *, CASE WHEN varied AND xz * xz <= 0.999999 * xx * zz THEN xx * zz - xz * xz END AS det,
        (xy * zz - zy * xz) / det AS coef_infl, (zy * xx - xy * xz) / det AS coef_tbilrate
    FROM moments
)
SELECT area_id, n_quarters, my - coef_infl * mx - coef_tbilrate * mz AS intercept, coef_infl,
    coef_tbilrate
FROM solved
