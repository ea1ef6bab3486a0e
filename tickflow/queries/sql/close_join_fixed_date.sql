-- Corrected quotes of every date with their key's close on 2025-03-27 (the
-- day's last trade), NULL when the key did not trade that day.
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), q AS (
    SELECT * FROM eod_quotes
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), c AS (
    SELECT symbol, exchange, trade_pr AS closing_pr FROM t
    WHERE trade_dt = DATE '2025-03-27'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
    q.bid_pr, q.bid_size, q.ask_pr, q.ask_size, c.closing_pr
FROM q LEFT JOIN c ON q.symbol = c.symbol AND q.exchange = c.exchange
