-- For each key and corrected quote date: the key's latest earlier trading
-- date and its close (last trade of that day), NULL when there is none.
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
), qdays AS (
    SELECT DISTINCT symbol, exchange, trade_dt FROM q
)
SELECT d.symbol, d.exchange, d.trade_dt, c.trade_dt AS close_dt, c.closing_pr
FROM qdays d ASOF LEFT JOIN closes c
  ON d.symbol = c.symbol AND d.exchange = c.exchange AND d.trade_dt > c.trade_dt
