"""Common table expressions shared by the reference SQL queries."""


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def has_variation(value: str) -> str:
    return f"max({value}) - min({value}) > 1e-12 * max({value})"


def trades_cte(condition: str) -> str:
    return f"""trades AS (
    SELECT DISTINCT *, {utc_day("ts")} AS day FROM token_trades
    WHERE contract_id IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price >= 0 AND {condition})"""


def date_series(start: str, end: str) -> str:
    """Return a SQL expression that generates one row per day from `start` to `end`, inclusive."""
    return (
        f"({start}) + CAST(unnest(generate_series(0, ({end}) - ({start}))) AS INTEGER)"
    )


def filled_calendar_cte(end: str) -> str:
    return f"""filled AS (
    SELECT c.contract_id, c.day, c.day = d.day AS observed, if(observed, d.n_tx, 0) AS n_tx,
        if(observed, d.volume, 0) AS volume, if(observed, d.median_price, NULL) AS median_price,
        d.median_price AS filled_price
    FROM (SELECT contract_id, {date_series("first_day", end)} AS day
          FROM (SELECT contract_id, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY ALL)) c
    ASOF JOIN daily d ON c.contract_id = d.contract_id AND c.day >= d.day)"""


TODAY = "DATE '2024-06-30'"
TEST_CUTOFF = "DATE '2024-06-01'"

TRADES = trades_cte("true")
TRADES_BEFORE_TODAY = trades_cte(f"day < {TODAY}")

DAILY = """daily AS (
    SELECT contract_id, day, count(*) AS n_tx, median(price) AS median_price, sum(price) AS volume,
        count(DISTINCT token_id) AS n_tokens, count(DISTINCT buyer) AS n_buyers
    FROM trades GROUP BY ALL)"""

LAST_SALES = """last_sales AS (
    SELECT * FROM trades WHERE token_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id, token_id ORDER BY ts DESC, tx_id DESC) = 1)"""

VALID_FORECASTS = "usable AS (SELECT DISTINCT * FROM forecast_log WHERE isfinite(predicted) AND cutoff <= target_day)"

LATEST_ISSUED_ORDER = "ORDER BY issued_at DESC, forecast_id DESC"

FORECASTS = f"""{VALID_FORECASTS}, forecasts AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY contract_id, target_day, model_name {LATEST_ISSUED_ORDER}) = 1)"""
