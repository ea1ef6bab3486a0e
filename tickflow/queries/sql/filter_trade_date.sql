-- Stored quotes of the date '2025-03-27' names.
SELECT * FROM eod_quotes WHERE trade_dt = TRY_CAST('2025-03-27' AS DATE)
