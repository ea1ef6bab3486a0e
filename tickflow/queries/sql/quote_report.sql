-- Quote report: each corrected quote with the last trade at or before it, that
-- trade's two-trade moving average, and bid/ask minus the key's close on its
-- latest earlier trading date. Written with ASOF joins as a cross-check.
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
), ma AS (
    SELECT symbol, exchange, event_tm, event_seq_nb, trade_dt, trade_pr,
        CAST((trade_pr + coalesce(lag(trade_pr) OVER (
            PARTITION BY symbol, exchange ORDER BY event_tm, event_seq_nb, trade_dt), trade_pr)) * 0.5
            AS DECIMAL(21, 18)) AS moving_avg
    FROM t
), last_at AS (
    SELECT * FROM ma
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, event_tm ORDER BY event_seq_nb DESC, trade_dt DESC) = 1
), closes AS (
    SELECT trade_dt, symbol, exchange, trade_pr AS closing_pr FROM t
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
), qdays AS (
    SELECT DISTINCT symbol, exchange, trade_dt FROM q
), prev AS (
    SELECT d.symbol, d.exchange, d.trade_dt, c.closing_pr
    FROM qdays d ASOF LEFT JOIN closes c
      ON d.symbol = c.symbol AND d.exchange = c.exchange AND d.trade_dt > c.trade_dt
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
    q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    CAST(l.trade_pr AS DECIMAL(17, 14)) AS last_trade_pr,
    CAST(l.moving_avg AS DECIMAL(21, 18)) AS last_moving_avg_pr,
    CAST(q.bid_pr - p.closing_pr AS DECIMAL(18, 14)) AS bid_pr_movement,
    CAST(q.ask_pr - p.closing_pr AS DECIMAL(18, 14)) AS ask_pr_movement
FROM q
ASOF LEFT JOIN last_at l
  ON q.symbol = l.symbol AND q.exchange = l.exchange AND q.event_tm >= l.event_tm
LEFT JOIN prev p
  ON q.symbol = p.symbol AND q.exchange = p.exchange AND q.trade_dt = p.trade_dt
