-- Close of each key per date: the price of its last corrected trade that day.
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
)
SELECT trade_dt, symbol, exchange, trade_pr AS closing_pr FROM t
QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
