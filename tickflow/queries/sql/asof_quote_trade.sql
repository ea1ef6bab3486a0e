-- Each corrected quote with the latest trade of its key at or before it
-- (ties at one instant go to the greatest sequence number, then date) and
-- that trade's two-trade moving average.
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
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
    q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    CAST(l.trade_pr AS DECIMAL(17, 14)) AS last_trade_pr,
    CAST(l.moving_avg AS DECIMAL(21, 18)) AS last_moving_avg_pr
FROM q
ASOF LEFT JOIN last_at l
  ON q.symbol = l.symbol AND q.exchange = l.exchange AND q.event_tm >= l.event_tm
