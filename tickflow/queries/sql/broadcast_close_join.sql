-- Each corrected quote with the close of its key on the latest trading date
-- before the quote date, NULL when the key has no earlier trade.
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
), closes AS (
    SELECT trade_dt, symbol, exchange, trade_pr AS closing_pr FROM t
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
), qc AS (
    SELECT q.*, c.closing_pr
    FROM q ASOF LEFT JOIN closes c
      ON q.symbol = c.symbol AND q.exchange = c.exchange AND q.trade_dt > c.trade_dt
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size, closing_pr
FROM qc
