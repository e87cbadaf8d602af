-- uses: forecast_features
-- Train 2020-2022, valid 2023, test 2024 by UTC year.
SELECT country_code, hourly, CAST(year(hourly) AS INTEGER) AS year,
       CASE WHEN year(hourly) BETWEEN 2020 AND 2022 THEN 'train'
            WHEN year(hourly) = 2023 THEN 'valid' ELSE 'test' END AS split
FROM forecast_features WHERE year(hourly) BETWEEN 2020 AND 2024
