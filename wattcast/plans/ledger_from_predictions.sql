-- uses: predictions, capacity_years
-- MW ledger rows: factor x installed capacity (0 where the zone has none in any year); quantiles of the
-- fleet factor x total known capacity, complete triples in ascending order.
WITH z AS (
    SELECT country_code, coalesce(max(solar_generation_capacity), 0) = 0 AS no_s,
           coalesce(max(wind_generation_off_capacity), 0) = 0 AS no_off,
           coalesce(max(wind_generation_on_capacity), 0) = 0 AS no_on
    FROM capacity_years GROUP BY country_code),
c AS (
    SELECT y.country_code, y.year, no_s, no_off, no_on, solar_generation_capacity AS cs,
           wind_generation_off_capacity AS coff, wind_generation_on_capacity AS con,
           nullif(coalesce(cs, 0) + coalesce(coff, 0) + coalesce(con, 0), 0) AS total
    FROM capacity_years y JOIN z ON z.country_code = y.country_code),
p AS (
    SELECT p.hourly, p.country_code, regexp_replace(p.model, '_quantile$', '') AS m, p.target, p.alpha, p.prediction,
           CASE WHEN p.target = 'renewable_total_capacity_factor' THEN p.prediction * total END AS fleet,
           cs, coff, con, no_s, no_off, no_on
    FROM predictions p LEFT JOIN c ON c.country_code = p.country_code AND c.year = year(p.hourly)),
g AS (
    SELECT hourly, country_code, m,
           CASE WHEN bool_or(no_s) THEN 0 ELSE max(CASE WHEN alpha IS NULL AND target = 'solar_generation' THEN prediction * cs END) END AS s,
           CASE WHEN bool_or(no_off) THEN 0 ELSE max(CASE WHEN alpha IS NULL AND target = 'wind_generation_off' THEN prediction * coff END) END AS f,
           CASE WHEN bool_or(no_on) THEN 0 ELSE max(CASE WHEN alpha IS NULL AND target = 'wind_generation_on' THEN prediction * con END) END AS n,
           max(CASE WHEN abs(alpha - 0.1) < 1e-9 THEN fleet END) AS q1,
           max(CASE WHEN abs(alpha - 0.5) < 1e-9 THEN fleet END) AS q5,
           max(CASE WHEN abs(alpha - 0.9) < 1e-9 THEN fleet END) AS q9
    FROM p GROUP BY hourly, country_code, m)
SELECT hourly AS time_stamp, country_code, m AS model, s AS solar_generation_pred,
       f AS wind_generation_off_pred, n AS wind_generation_on_pred,
       CASE WHEN q1 + q5 + q9 IS NULL THEN q1 ELSE least(q1, q5, q9) END AS quantile_10,
       CASE WHEN q1 + q5 + q9 IS NULL THEN q5 ELSE list_sort([q1, q5, q9])[2] END AS quantile_50,
       CASE WHEN q1 + q5 + q9 IS NULL THEN q9 ELSE greatest(q1, q5, q9) END AS quantile_90,
       CAST(NULL AS VARCHAR) AS situation
FROM g
