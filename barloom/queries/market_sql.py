"""DuckDB SQL for the market reports and audits that have exact results."""

from barloom.queries.common_sql import (
    BARS,
    FINITE_PRICES,
    SECTORS,
    TICKER_WINDOW,
    indicators_sql,
    trailing_window_sql,
    macro_values_sql,
)
from barloom.queries.loads_sql import (
    COMPANY_RESPONSES,
    DATED_OBSERVATIONS,
    LATEST_STAGED_BARS,
)
from barloom.queries.models_sql import FCT_RETURNS, STG_MACRO
from barloom.queries.streams_sql import DELIVERED_BARS

MACRO_PIVOT = f"""
    SELECT date, max(value) FILTER (indicator = 'vix') AS vix_close,
           max(value) FILTER (indicator = 'treasury_10y') AS treasury_10y,
           max(value) FILTER (indicator = 'fed_rate') AS fed_rate
    FROM ({STG_MACRO}) GROUP BY date"""

SECTOR_RETURNS = f"""
    SELECT sector, date, count(*) AS n_tickers,
           avg(return_1d) AS sector_return_1d, avg(return_5d) AS sector_return_1w
    FROM ({FCT_RETURNS}) LEFT JOIN ({SECTORS}) USING (ticker) GROUP BY sector, date"""

INDICATOR_SIGNALS = f"""
    SELECT date, count(*) AS n_bars,
           count(*) FILTER (round(rsi_14, 6) <= 30) AS n_oversold,
           count(*) FILTER (round(rsi_14, 6) >= 70) AS n_overbought,
           count(*) FILTER (close > bb_upper + 1e-6) AS n_above_band,
           count(*) FILTER (close < bb_lower - 1e-6) AS n_below_band,
           count(*) FILTER (close = high_52w) AS n_at_high
    FROM ({indicators_sql(BARS)}) GROUP BY date"""

MONTHLY_BARS = f"""
    SELECT ticker, date_trunc('month', date)::DATE AS month, first(open ORDER BY date) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS n_bars
    FROM ({BARS}) GROUP BY 1, 2"""

DAILY_CLOSES_FILLED = f"""
    WITH bars AS ({BARS}),
    days AS (SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date_day
             FROM bars GROUP BY ticker)
    SELECT days.ticker, date_day, date AS bar_date, close, date < date_day AS is_filled
    FROM days ASOF JOIN bars ON days.ticker = bars.ticker AND date_day >= date"""

SINGLE_VALUE_LOOKUP = f"""
    SELECT ticker, close, date AS as_of, coalesce(vix.value, -1) AS vix_close, coalesce(rate.value, -1) AS fed_rate
    FROM ({BARS})
    LEFT JOIN ({macro_values_sql("vix")}) AS vix USING (date) LEFT JOIN ({macro_values_sql("fed_rate")}) AS rate USING (date)
    QUALIFY date = max(date) OVER ()"""

_NUMBERED_BARS = f"""
    SELECT ticker, date, close, row_number() OVER history AS n,
           greatest(close - lag(close) OVER history, 0) AS gain,
           greatest(lag(close) OVER history - close, 0) AS loss
    FROM ({BARS}) {TICKER_WINDOW}"""

MACD_EXPONENTIAL = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_NUMBERED_BARS}),
    walk(ticker, date, n, fast, slow, signal) AS (
        SELECT ticker, date, n, close, close, 0::DOUBLE FROM bars WHERE n = 1
        UNION ALL
        SELECT bars.ticker, bars.date, bars.n, fast + (close - fast) * 2 / 13 AS next_fast,
               slow + (close - slow) * 2 / 27 AS next_slow, signal + (next_fast - next_slow - signal) * 2 / 10
        FROM walk JOIN bars ON bars.ticker = walk.ticker AND bars.n = walk.n + 1)
    SELECT ticker, date, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal FROM walk"""

RSI_SMOOTHED = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_NUMBERED_BARS}),
    walk(ticker, date, n, avg_gain, avg_loss) AS (
        SELECT ticker, max(date), max(n), avg(gain), avg(loss) FROM bars WHERE n BETWEEN 2 AND 15
        GROUP BY ticker HAVING count(*) = 14
        UNION ALL
        SELECT bars.ticker, bars.date, bars.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
        FROM walk JOIN bars ON bars.ticker = walk.ticker AND bars.n = walk.n + 1)
    SELECT ticker, date, avg_gain, avg_loss,
           CASE WHEN avg_loss = 0 THEN 100 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi_14
    FROM walk"""

LONG_SERIES_INDICATORS = f"""
    SELECT event_type, ts, event_id, value,
           avg(value) {trailing_window_sql(20)} AS ma_20, avg(value) {trailing_window_sql(50)} AS ma_50,
           stddev_samp(value) {trailing_window_sql(20)} AS volatility_20, max(value) {trailing_window_sql(252)} AS high_252
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    WINDOW history AS (PARTITION BY event_type ORDER BY ts, event_id, value)"""

MISSING_TRADING_DAYS = f"""
    WITH bars AS ({BARS}),
    steps AS (SELECT ticker, date AS before, lead(date) OVER history AS after FROM bars {TICKER_WINDOW})
    SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
    FROM steps JOIN (SELECT DISTINCT date FROM bars) ON before < date AND date < after
    GROUP BY ticker, before"""

PRICE_RESTATEMENT_AUDIT = f"""
    WITH compared AS (
        SELECT new.ticker, new.date, count(old.ticker) = 0 AS is_new,
               bool_and(old.ticker IS NOT NULL AND (old.open, old.high, old.low, old.close, old.volume)
                        IS NOT DISTINCT FROM (new.open, new.high, new.low, new.close, new.volume)) AS is_same
        FROM ({LATEST_STAGED_BARS}) AS new
        LEFT JOIN (SELECT ticker, date, {FINITE_PRICES}, volume FROM stock_prices) AS old USING (ticker, date)
        GROUP BY new.ticker, new.date)
    SELECT ticker, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new AND NOT is_same) AS n_restated,
           count(*) FILTER (is_same) AS n_unchanged, min(date::DATE) FILTER (NOT is_same) AS first_changed_date
    FROM compared GROUP BY ticker"""

PRICE_ADJUSTMENTS = f"""
    WITH compared AS MATERIALIZED (
        SELECT ticker, date, ln(new.close / old.close) AS move
        FROM ({BARS}) AS old LEFT JOIN ({DELIVERED_BARS}) AS new USING (ticker, date)),
    typical AS (SELECT ticker, median(move) AS usual FROM compared WHERE move <> 0 GROUP BY ticker),
    rescaled AS (
        SELECT ticker, exp(usual) AS factor, max(date) AS rescaled_through, count(*) AS n_rescaled
        FROM compared JOIN typical USING (ticker) WHERE abs(move - usual) <= abs(usual) / 4 GROUP BY ticker, usual)
    SELECT ticker,
           CASE WHEN factor < 0.8 THEN 'split' WHEN factor > 1.25 THEN 'reverse_split'
                WHEN factor < 1 THEN 'dividend' ELSE 'rise' END AS kind,
           factor, rescaled_through, n_rescaled, count(*) - count(move) AS n_left_behind
    FROM rescaled JOIN compared USING (ticker) WHERE date <= rescaled_through
    GROUP BY ticker, factor, rescaled_through, n_rescaled
    HAVING 2 * n_rescaled > count(move)
       AND (n_rescaled >= 10 OR count(*) < 10 AND n_rescaled >= 2 AND 2 * n_rescaled > count(*))"""

MACRO_REVISIONS = f"""
    SELECT series_id, date,
           first(value ORDER BY fetched_at, payload_id) AS first_value, min(fetched_at) AS first_fetched_at,
           last(value ORDER BY fetched_at, payload_id) AS latest_value, max(fetched_at) AS latest_fetched_at,
           min(value) AS least_value, max(value) AS greatest_value, count(*) AS n_answers
    FROM (SELECT * FROM ({DATED_OBSERVATIONS}) WHERE value IS NOT NULL
          QUALIFY position = max(position) OVER (PARTITION BY payload_id, date))
    GROUP BY series_id, date HAVING count(DISTINCT value) > 1"""

BACKTEST_RSI_SIGNALS = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT ticker, row_number() OVER history AS n, round(rsi_14, 6) AS rsi, return_1d
        FROM ({indicators_sql(BARS)}) {TICKER_WINDOW}),
    replay(ticker, n, held, n_buys, n_bars_held, earned, total, peak, fall) AS (
        SELECT ticker, 0::BIGINT, false, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
        FROM bars WHERE n = 1
        UNION ALL
        SELECT bars.ticker, bars.n, CASE WHEN held THEN rsi < 70 ELSE rsi <= 30 END,
               n_buys + (NOT held AND rsi <= 30)::INT, n_bars_held + held::INT,
               earned + held::INT * return_1d AS now, total + return_1d, greatest(peak, now), greatest(fall, peak - now)
        FROM replay JOIN bars ON bars.ticker = replay.ticker AND bars.n = replay.n + 1)
    SELECT ticker, n_buys, n_bars_held, earned AS strategy_return, total AS hold_return, fall AS max_drawdown
    FROM replay QUALIFY n = max(n) OVER (PARTITION BY ticker)"""

CORRELATED_PEERS = f"""
    WITH returns AS MATERIALIZED ({FCT_RETURNS})
    SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer))::INT AS position,
           peer, n_days, correlation
    FROM (SELECT own.ticker, other.ticker AS peer, count(*) AS n_days,
                 corr(own.return_1d, other.return_1d) AS correlation
          FROM returns AS own JOIN returns AS other ON own.date = other.date AND own.ticker <> other.ticker
          GROUP BY 1, 2
          HAVING n_days >= 60 AND least(stddev_samp(own.return_1d), stddev_samp(other.return_1d)) > 1e-6)
    QUALIFY position <= 5"""

COMPANY_HISTORY = f"""
    WITH answers AS (
        SELECT symbol AS ticker, doc ->> 'Sector' AS sector, doc ->> 'Industry' AS industry,
               fetched_at AS valid_from
        FROM ({COMPANY_RESPONSES}) WHERE symbol IS NOT NULL AND NOT throttled
        QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol, fetched_at)),
    changes AS (
        SELECT * FROM answers WINDOW by_time AS (PARTITION BY ticker ORDER BY valid_from)
        QUALIFY row_number() OVER by_time = 1 OR sector IS DISTINCT FROM lag(sector) OVER by_time
                OR industry IS DISTINCT FROM lag(industry) OVER by_time)
    SELECT *, lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from) AS valid_to FROM changes"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM stock_prices_stage GROUP BY {name})) AS top_count,
           count({name}) / nullif(count(*), 0) AS not_null_proportion
    FROM stock_prices_stage"""
    for name in (
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "ingested_at",
    )
)
