-- uses: forecast_features, capacity_by_year
-- Fleet capacity factor over technologies of known, non-zero capacity.
SELECT f.country_code, f.hourly,
       ((CASE WHEN coalesce(c.solar_generation_capacity, 0) <> 0 THEN f.solar_generation ELSE 0 END)
      + (CASE WHEN coalesce(c.wind_generation_on_capacity, 0) <> 0 THEN f.wind_generation_on ELSE 0 END)
      + (CASE WHEN coalesce(c.wind_generation_off_capacity, 0) <> 0 THEN f.wind_generation_off ELSE 0 END))
     / nullif((CASE WHEN coalesce(c.solar_generation_capacity, 0) <> 0 THEN c.solar_generation_capacity ELSE 0 END)
            + (CASE WHEN coalesce(c.wind_generation_on_capacity, 0) <> 0 THEN c.wind_generation_on_capacity ELSE 0 END)
            + (CASE WHEN coalesce(c.wind_generation_off_capacity, 0) <> 0 THEN c.wind_generation_off_capacity ELSE 0 END), 0)
       AS renewable_total_capacity_factor
FROM forecast_features f JOIN capacity_by_year c ON c.country_code = f.country_code AND c.hourly = f.hourly
