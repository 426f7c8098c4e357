"""SQL queries that reproduce the final output tables of the streaming jobs."""

from tokentide.queries.common_sql import (
    LATEST_ISSUED_ORDER,
    LAST_SALES,
    TRADES,
    VALID_FORECASTS,
    utc_day,
    snap_to_zero,
)
from tokentide.queries.ingestion_sql import IS_VALID, TYPED_MESSAGES

CLOSED_DAYS = f"""{TRADES}, clocked AS (SELECT *, {utc_day("indexed_at - INTERVAL 1 HOUR")} AS open_day FROM trades),
closed AS (
    SELECT contract_id, day, count(*) AS n_tx, median(price) AS median_price FROM clocked
    WHERE day >= open_day AND day < (SELECT max(open_day) FROM clocked) GROUP BY ALL)"""

STREAM_DAILY_MEDIAN = f"WITH {CLOSED_DAYS} SELECT * FROM closed"

LATE_TRADE_CORRECTION = f"""WITH {CLOSED_DAYS}
SELECT contract_id, day, count(*) AS n_tx, count(*) FILTER (day < open_day) AS n_late,
    median(price) FILTER (day >= open_day) AS emitted_median, median(price) AS median_price
FROM clocked WHERE day < (SELECT max(open_day) FROM clocked) GROUP BY ALL"""

STREAM_DAILY_PRICE_RANGE = f"""WITH {TRADES},
counted AS (SELECT * FROM trades WHERE ts <= indexed_at AND {utc_day("indexed_at - INTERVAL 1 HOUR")} <= day)
SELECT contract_id, day, count(*) AS n_tx, sum(price) AS volume, min(price) AS min_price, max(price) AS max_price
FROM counted WHERE day < (SELECT {utc_day("max(ts) - INTERVAL 1 HOUR")} FROM counted) GROUP BY ALL"""

STREAM_INTRADAY_MEDIAN = f"""WITH {TRADES}
SELECT DISTINCT contract_id, day, hour_of_day, count(*) OVER so_far AS n_tx, median(price) OVER so_far AS running_median
FROM (SELECT *, CAST(hour(make_timestamp(epoch_us(indexed_at))) AS INTEGER) AS hour_of_day FROM trades
      WHERE {utc_day("indexed_at")} = day)
WINDOW so_far AS (PARTITION BY contract_id, day ORDER BY hour_of_day)"""

STREAM_TOKEN_MEDIAN = f"""WITH {TRADES}, {LAST_SALES}
SELECT contract_id, count(*) AS n_tokens, median(price) AS token_median, count(DISTINCT buyer) AS n_owners,
    max(ts) AS last_ts
FROM last_sales GROUP BY ALL"""

STREAM_INGEST_MESSAGES = f"""WITH {TYPED_MESSAGES}
SELECT tx_id, message_id, contract_id, token_id, ts, day, price, buyer FROM typed WHERE {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY received_at, message_id) = 1"""

STREAM_FORECAST_ERRORS = f"""WITH {CLOSED_DAYS}, {VALID_FORECASTS}
SELECT f.contract_id, target_day, model_name, forecast_id, predicted, median_price AS actual,
    {snap_to_zero("predicted - median_price")} AS error
FROM usable f JOIN closed c ON f.contract_id = c.contract_id AND target_day = day
WHERE {utc_day("issued_at")} <= target_day
QUALIFY row_number() OVER (PARTITION BY f.contract_id, target_day, model_name {LATEST_ISSUED_ORDER}) = 1"""

STREAM_PRICE_ALERTS = f"""WITH {TRADES}, {VALID_FORECASTS}, matched AS (
    SELECT tx_id, t.contract_id, ts, price, forecast_id, predicted
    FROM trades t JOIN usable f ON t.contract_id = f.contract_id AND day = target_day AND issued_at <= ts
    WHERE predicted > 0 QUALIFY row_number() OVER (PARTITION BY tx_id {LATEST_ISSUED_ORDER}) = 1)
SELECT *, if(price < predicted, 'low', 'high') AS side FROM matched
WHERE price < predicted / 2 OR price > predicted * 2"""
