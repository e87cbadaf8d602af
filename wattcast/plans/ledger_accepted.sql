-- uses: ledger_batches
-- Incoming ledger rows of accepted batches.
SELECT timezone('UTC', l.time_stamp) AS time_stamp, l.* EXCLUDE (time_stamp)
FROM forecast_ledger l JOIN ledger_batches b
  ON b.country_code = l.country_code AND b.model = l.model AND b.day = CAST(timezone('UTC', l.time_stamp) AS DATE)
WHERE b.accepted
