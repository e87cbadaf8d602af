-- uses: forecast_features, capacity_years
-- Wide model rows of 2020-2024: split, the twelve features and the four targets.
WITH w AS (
    SELECT f.*, c.solar_generation_capacity AS cs, c.wind_generation_on_capacity AS con,
           c.wind_generation_off_capacity AS coff
    FROM forecast_features f
    LEFT JOIN capacity_years c ON c.country_code = f.country_code AND c.year = year(f.hourly)
    WHERE year(f.hourly) BETWEEN 2020 AND 2024)
SELECT country_code, hourly,
       CASE WHEN year(hourly) <= 2022 THEN 'train' WHEN year(hourly) = 2023 THEN 'valid' ELSE 'test' END AS split,
       sin(2 * pi() * month(hourly) / 12) AS months_sin, cos(2 * pi() * month(hourly) / 12) AS months_cos,
       sin(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))) AS day_of_year_sin,
       cos(2 * pi() * dayofyear(hourly) / dayofyear(make_date(year(hourly), 12, 31))) AS day_of_year_cos,
       sin(2 * pi() * hour(hourly) / 24) AS hour_sin, cos(2 * pi() * hour(hourly) / 24) AS hour_cos,
       avg_shortwave_radiation, avg_wind_speed_10m, avg_cloud_cover, avg_temperature_2m,
       avg_diffuse_radiation, avg_wind_speed_10m_off,
       solar_generation / nullif(cs, 0) AS t_solar_generation,
       wind_generation_on / nullif(con, 0) AS t_wind_generation_on,
       wind_generation_off / nullif(coff, 0) AS t_wind_generation_off,
       ((CASE WHEN coalesce(cs, 0) <> 0 THEN solar_generation ELSE 0 END)
        + (CASE WHEN coalesce(con, 0) <> 0 THEN wind_generation_on ELSE 0 END)
        + (CASE WHEN coalesce(coff, 0) <> 0 THEN wind_generation_off ELSE 0 END))
       / nullif((CASE WHEN coalesce(cs, 0) <> 0 THEN cs ELSE 0 END) + (CASE WHEN coalesce(con, 0) <> 0 THEN con ELSE 0 END)
                + (CASE WHEN coalesce(coff, 0) <> 0 THEN coff ELSE 0 END), 0) AS t_renewable_total_capacity_factor
FROM w
