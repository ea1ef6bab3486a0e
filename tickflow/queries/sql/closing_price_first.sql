-- The original close per key and date: its earliest corrected trade, the
-- greatest sequence number among trades at that instant.
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
)
SELECT trade_dt, symbol, exchange, trade_pr AS closing_pr FROM t
QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm ASC, event_seq_nb DESC) = 1
