-- Stored trades of 2025-03-27, repeats and older versions included.
SELECT * FROM eod_trades WHERE trade_dt = DATE '2025-03-27'
