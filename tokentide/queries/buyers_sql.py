"""Reference SQL for the buyer queries."""

from tokentide.queries.common_sql import (
    DAILY,
    LATEST_ISSUED_ORDER,
    TODAY,
    TRADES_BEFORE_TODAY,
    VALID_FORECASTS,
    utc_day,
)

BUYER_PRICE_GUIDE = f"""WITH {TRADES_BEFORE_TODAY}, {DAILY}, {VALID_FORECASTS},
levels AS (SELECT contract_id, arg_max(median_price, day) AS last_median FROM daily GROUP BY ALL),
ranges AS (
    SELECT contract_id, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM trades WHERE day >= {TODAY} - 7 GROUP BY ALL),
latest AS (
    SELECT contract_id, predicted FROM usable WHERE target_day = {TODAY}
    QUALIFY row_number() OVER (PARTITION BY contract_id {LATEST_ISSUED_ORDER}) = 1)
SELECT watcher, contract_id, title, currency, if(predicted IS NULL, 'last_median', 'forecast') AS basis,
    coalesce(predicted, last_median) AS expected_median, coalesce(n, 0) AS n_recent, q1, q3
FROM (SELECT DISTINCT watcher, contract_id FROM watchlist_entries) JOIN levels USING (contract_id)
LEFT JOIN ranges USING (contract_id) LEFT JOIN latest USING (contract_id)
LEFT JOIN token_contracts USING (contract_id)"""

LISTINGS_AGAINST_FORECAST = f"""WITH {VALID_FORECASTS}
SELECT listing_id, l.contract_id, ask_price, forecast_id, predicted,
    if(predicted > 0, ask_price / predicted, NULL) AS ask_ratio
FROM token_listings l LEFT JOIN usable f
    ON l.contract_id = f.contract_id AND target_day = {utc_day("listed_at")} AND issued_at <= listed_at
WHERE isfinite(ask_price) AND ask_price >= 0 QUALIFY row_number() OVER (PARTITION BY listing_id {LATEST_ISSUED_ORDER}) = 1"""

WATCHED_TRADE_HISTORY = f"""WITH {TRADES_BEFORE_TODAY}
SELECT tx_id, contract_id, token_id, ts, day, price, buyer FROM trades
WHERE price > 0 AND contract_id IN (SELECT contract_id FROM watchlist_entries)"""
