-- Daily open, high, low, close, volume and volume-weighted price of the latest version of each trade.
WITH latest AS (
    SELECT * FROM tick_events
    WHERE partition IN ('T', 'Q') AND arrival_tm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC, trade_size DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), trades AS (
    SELECT *, row_number() OVER day AS nth, count(*) OVER (PARTITION BY trade_dt, symbol, exchange) AS n
    FROM latest
    WHERE rec_type = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL
        AND event_seq_nb IS NOT NULL AND trade_pr IS NOT NULL AND trade_size IS NOT NULL
    WINDOW day AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb)
)
SELECT trade_dt, symbol, exchange,
    max(trade_pr) FILTER (WHERE nth = 1) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
    max(trade_pr) FILTER (WHERE nth = n) AS close_pr,
    count(*) AS trades, sum(trade_size)::BIGINT AS volume,
    sum(trade_pr::DECIMAL(38,14) * trade_size)::DOUBLE / nullif(sum(trade_size), 0)::DOUBLE AS vwap_pr
FROM trades
GROUP BY trade_dt, symbol, exchange
