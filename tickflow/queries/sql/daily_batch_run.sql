-- Ingest the landing area, merge the staged rows into the stored tables, and
-- report on the merged tables.
WITH
csv_raw AS (
    SELECT file_path, line_no, line, string_split(line, ',') AS f
    FROM feed_lines WHERE starts_with(file_path, 'csv/')
), csv_p AS (
    SELECT file_path, line_no, line, f[3] AS rec_type,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS trade_dt,
        CASE WHEN regexp_full_match(f[2], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS arrival_tm,
        f[4] AS symbol,
        CASE WHEN regexp_full_match(f[5], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}') THEN TRY_CAST(f[5] AS TIMESTAMP) END AS event_tm,
        CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN TRY_CAST(f[6] AS INTEGER) END AS event_seq_nb,
        f[7] AS exchange,
        CASE WHEN regexp_full_match(f[8], '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(f[8] AS DECIMAL(17, 14)) END AS m1,
        CASE WHEN regexp_full_match(f[9], '[+-]?\d+') THEN TRY_CAST(f[9] AS INTEGER) END AS m2,
        CASE WHEN regexp_full_match(f[10], '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(f[10] AS DECIMAL(17, 14)) END AS m3,
        CASE WHEN regexp_full_match(f[11], '[+-]?\d+') THEN TRY_CAST(f[11] AS INTEGER) END AS m4
    FROM csv_raw
), csv_ev AS (
    SELECT file_path, line_no, line, rec_type, trade_dt, arrival_tm, symbol, event_tm, event_seq_nb, exchange,
        CASE WHEN rec_type = 'T' THEN m1 END AS trade_pr, CASE WHEN rec_type = 'T' THEN m2 END AS trade_size,
        CASE WHEN rec_type = 'Q' THEN m1 END AS bid_pr, CASE WHEN rec_type = 'Q' THEN m2 END AS bid_size,
        CASE WHEN rec_type = 'Q' THEN m3 END AS ask_pr, CASE WHEN rec_type = 'Q' THEN m4 END AS ask_size
    FROM csv_p
),
json_raw AS (
    SELECT file_path, line_no, line,
        CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
    FROM feed_lines WHERE starts_with(file_path, 'json/')
), json_kv AS (
    SELECT file_path, line_no, line,
        CASE WHEN is_obj THEN json_extract_string(line, '$.trade_dt') END AS s_trade_dt,
        CASE WHEN is_obj THEN json_extract_string(line, '$.file_tm') END AS s_file_tm,
        CASE WHEN is_obj THEN json_extract_string(line, '$.event_type') END AS rec_type,
        CASE WHEN is_obj THEN json_extract_string(line, '$.symbol') END AS symbol,
        CASE WHEN is_obj THEN json_extract_string(line, '$.event_tm') END AS s_event_tm,
        CASE WHEN is_obj THEN json_extract_string(line, '$.event_seq_nb') END AS s_seq,
        CASE WHEN is_obj THEN json_extract_string(line, '$.exchange') END AS exchange,
        CASE WHEN is_obj THEN json_extract_string(line, '$.price') END AS s_price,
        CASE WHEN is_obj THEN json_extract_string(line, '$.size') END AS s_size,
        CASE WHEN is_obj THEN json_extract_string(line, '$.bid_pr') END AS s_bid_pr,
        CASE WHEN is_obj THEN json_extract_string(line, '$.bid_size') END AS s_bid_size,
        CASE WHEN is_obj THEN json_extract_string(line, '$.ask_pr') END AS s_ask_pr,
        CASE WHEN is_obj THEN json_extract_string(line, '$.ask_size') END AS s_ask_size
    FROM json_raw
), json_ev AS (
    SELECT file_path, line_no, line, rec_type,
        CASE WHEN regexp_full_match(s_trade_dt, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(s_trade_dt, '%Y-%m-%d') AS DATE) END AS trade_dt,
        CASE WHEN regexp_full_match(s_file_tm, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}') THEN TRY_CAST(s_file_tm AS TIMESTAMP) END AS arrival_tm,
        symbol,
        CASE WHEN regexp_full_match(s_event_tm, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}') THEN TRY_CAST(s_event_tm AS TIMESTAMP) END AS event_tm,
        CASE WHEN regexp_full_match(s_seq, '[+-]?\d+') THEN TRY_CAST(s_seq AS INTEGER) END AS event_seq_nb,
        exchange,
        CASE WHEN rec_type = 'T' AND regexp_full_match(s_price, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(s_price AS DECIMAL(17, 14)) END AS trade_pr,
        CASE WHEN rec_type = 'T' AND regexp_full_match(s_size, '[+-]?\d+') THEN TRY_CAST(s_size AS INTEGER) END AS trade_size,
        CASE WHEN rec_type = 'Q' AND regexp_full_match(s_bid_pr, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(s_bid_pr AS DECIMAL(17, 14)) END AS bid_pr,
        CASE WHEN rec_type = 'Q' AND regexp_full_match(s_bid_size, '[+-]?\d+') THEN TRY_CAST(s_bid_size AS INTEGER) END AS bid_size,
        CASE WHEN rec_type = 'Q' AND regexp_full_match(s_ask_pr, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(s_ask_pr AS DECIMAL(17, 14)) END AS ask_pr,
        CASE WHEN rec_type = 'Q' AND regexp_full_match(s_ask_size, '[+-]?\d+') THEN TRY_CAST(s_ask_size AS INTEGER) END AS ask_size
    FROM json_kv
),
typed AS (
    SELECT *,
        coalesce(trade_dt IS NOT NULL AND arrival_tm IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
            AND event_seq_nb IS NOT NULL AND exchange IS NOT NULL
            AND ((rec_type = 'T' AND trade_pr IS NOT NULL AND trade_size IS NOT NULL)
              OR (rec_type = 'Q' AND bid_pr IS NOT NULL AND bid_size IS NOT NULL AND ask_pr IS NOT NULL AND ask_size IS NOT NULL)), false) AS good
    FROM (SELECT * FROM csv_ev UNION ALL SELECT * FROM json_ev)
), events AS (
    SELECT file_path, line_no,
        CASE WHEN good THEN trade_dt END AS trade_dt,
        CASE WHEN good THEN arrival_tm END AS arrival_tm,
        CASE WHEN good THEN rec_type END AS rec_type,
        CASE WHEN good THEN symbol END AS symbol,
        CASE WHEN good THEN event_tm END AS event_tm,
        CASE WHEN good THEN event_seq_nb END AS event_seq_nb,
        CASE WHEN good THEN exchange END AS exchange,
        CASE WHEN good THEN coalesce(trade_pr, 0) END AS trade_pr,
        CASE WHEN good THEN coalesce(trade_size, 0) END AS trade_size,
        CASE WHEN good THEN coalesce(bid_pr, 0) END AS bid_pr,
        CASE WHEN good THEN coalesce(bid_size, 0) END AS bid_size,
        CASE WHEN good THEN coalesce(ask_pr, 0) END AS ask_pr,
        CASE WHEN good THEN coalesce(ask_size, 0) END AS ask_size,
        CASE WHEN good THEN rec_type ELSE 'B' END AS partition,
        CASE WHEN good THEN '' ELSE line END AS bad_rec
    FROM typed
), b_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM events WHERE partition = 'T' AND arrival_tm IS NOT NULL
), b_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM events WHERE partition = 'Q' AND arrival_tm IS NOT NULL
), d_t AS (
    SELECT DISTINCT trade_dt FROM b_t WHERE trade_dt IS NOT NULL
), d_q AS (
    SELECT DISTINCT trade_dt FROM b_q WHERE trade_dt IS NOT NULL
), pool_t AS (
    SELECT * FROM b_t
    UNION ALL
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades WHERE trade_dt IN (SELECT trade_dt FROM d_t)
), pool_q AS (
    SELECT * FROM b_q
    UNION ALL
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes WHERE trade_dt IN (SELECT trade_dt FROM d_q)
), kept_t AS (
    SELECT * FROM pool_t
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), kept_q AS (
    SELECT * FROM pool_q
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), final_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades WHERE trade_dt NOT IN (SELECT trade_dt FROM d_t)
    UNION ALL
    SELECT * FROM kept_t
), final_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes WHERE trade_dt NOT IN (SELECT trade_dt FROM d_q)
    UNION ALL
    SELECT * FROM kept_q
), t AS (
    SELECT * FROM final_t
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), q AS (
    SELECT * FROM final_q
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
