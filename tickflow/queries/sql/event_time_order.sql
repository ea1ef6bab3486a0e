-- Corrected trades numbered by (event_tm, event_seq_nb, trade_dt, symbol, exchange).
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
)
SELECT row_number() OVER (ORDER BY event_tm, event_seq_nb, trade_dt, symbol COLLATE "C", exchange COLLATE "C") AS position,
    trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr
FROM t
