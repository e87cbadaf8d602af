-- uses: calibrated_bands
-- Tested pairs with their adjusted bands.
SELECT model, country_code, hourly, target, actual, margin, lower, upper, covered FROM calibrated_bands
