-- Each corrected trade with the mean of its price and the previous trade's
-- price of its key (itself for the key's first trade), across days.
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
    CAST((trade_pr + coalesce(lag(trade_pr) OVER (
        PARTITION BY symbol, exchange ORDER BY event_tm, event_seq_nb, trade_dt), trade_pr)) * 0.5
        AS DECIMAL(21, 18)) AS moving_avg
FROM t
