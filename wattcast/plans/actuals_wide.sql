-- uses: forecast_features, capacity_years
-- The 2024 feature rows with their four capacity-factor targets.
WITH w AS (
    SELECT f.country_code, f.hourly, f.solar_generation AS s, f.wind_generation_on AS won,
           f.wind_generation_off AS woff, c.solar_generation_capacity AS cs,
           c.wind_generation_on_capacity AS con, c.wind_generation_off_capacity AS coff
    FROM forecast_features f
    LEFT JOIN capacity_years c ON c.country_code = f.country_code AND c.year = year(f.hourly)
    WHERE year(f.hourly) = 2024)
SELECT country_code, hourly,
       s / nullif(cs, 0) AS solar_generation, won / nullif(con, 0) AS wind_generation_on,
       woff / nullif(coff, 0) AS wind_generation_off,
       ((CASE WHEN coalesce(cs, 0) <> 0 THEN s ELSE 0 END) + (CASE WHEN coalesce(con, 0) <> 0 THEN won ELSE 0 END)
        + (CASE WHEN coalesce(coff, 0) <> 0 THEN woff ELSE 0 END))
       / nullif((CASE WHEN coalesce(cs, 0) <> 0 THEN cs ELSE 0 END) + (CASE WHEN coalesce(con, 0) <> 0 THEN con ELSE 0 END)
                + (CASE WHEN coalesce(coff, 0) <> 0 THEN coff ELSE 0 END), 0) AS renewable_total_capacity_factor
FROM w
