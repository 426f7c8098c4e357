"""SQL equivalents of the price queries."""

from tokentide.queries.common_sql import DAILY, TRADES, date_series, snap_to_zero


def _variability_query(keys: str) -> str:
    return f"""WITH {TRADES}
SELECT {keys}, count(*) AS n_tx, min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
    median(price) AS median_price, quantile_cont(price, 0.75) AS q3, max(price) AS max_price, q3 - q1 AS iqr,
    if(n_tx > 1 AND min_price = max_price, 0, stddev_samp(price)) AS stddev,
    stddev / nullif(avg(price), 0) AS cv, median(abs(price - middle)) AS mad
FROM (SELECT *, median(price) OVER (PARTITION BY {keys}) AS middle FROM trades) GROUP BY {keys}"""


DAILY_MEDIAN_TABLE = (
    f"WITH {TRADES}, {DAILY} SELECT contract_id, day, n_tx, median_price FROM daily"
)

CONTRACT_PRICE_VARIABILITY = _variability_query("contract_id")

DAILY_PRICE_VARIABILITY = _variability_query("contract_id, day")

DAILY_ACTIVITY = f"""WITH {TRADES}, {DAILY}
SELECT contract_id, day, n_tx, volume, volume / n_tx AS mean_price, n_tokens, n_buyers FROM daily"""

PRICE_HISTOGRAM = f"""WITH {TRADES}
SELECT contract_id, bin, if(bin > 0, bin / 8, NULL) AS bin_low, if(bin < 65, (bin + 1) / 8, NULL) AS bin_high,
    count(*) AS n_tx, count(*) / sum(count(*)) OVER (PARTITION BY contract_id) AS share
FROM (SELECT contract_id, CAST(floor(least(price, 8.125) * 8) AS INTEGER) AS bin FROM trades)
GROUP BY contract_id, bin"""

PERIOD_MEDIANS = f"""WITH {TRADES}, periods AS (
    SELECT contract_id, grain, CAST(date_trunc(grain, day) AS DATE) AS period_start, count(*) AS n_tx,
        median(price) AS median_price
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM trades) GROUP BY ALL)
SELECT p.*, p.median_price / nullif(earlier.median_price, 0) AS ratio
FROM periods p LEFT JOIN periods earlier ON p.contract_id = earlier.contract_id AND p.grain = earlier.grain
    AND earlier.period_start = CAST(date_trunc(p.grain, p.period_start - 1) AS DATE)"""

HISTORY_TO_DATE_MEDIAN = f"""WITH {TRADES}
SELECT contract_id, seen_on AS day, count(*) AS n_tx, median(price) AS history_median
FROM (SELECT contract_id, price, {date_series("day + 1", "last_day + 1")} AS seen_on
      FROM (SELECT *, max(day) OVER (PARTITION BY contract_id) AS last_day FROM trades))
GROUP BY ALL"""

TRAILING_TRADE_QUARTILES = f"""WITH {TRADES}
SELECT contract_id, seen_on AS day, count(*) AS n_tx, quantile_cont(price, 0.25) AS q1,
    median(price) AS median_price, quantile_cont(price, 0.75) AS q3
FROM (SELECT contract_id, price, {date_series("day + 1", "day + 7")} AS seen_on FROM trades) GROUP BY ALL"""

OUTLIER_TRADES = f"""WITH {TRADES},
centred AS (SELECT *, median(price) OVER (PARTITION BY contract_id, day) AS median_price FROM trades),
spread AS (
    SELECT *, median(abs(price - median_price)) OVER same_day AS mad, count(*) OVER same_day AS n_tx
    FROM centred WINDOW same_day AS (PARTITION BY contract_id, day))
SELECT tx_id, contract_id, day, price, median_price, mad, 0.6745 * (price - median_price) / mad AS score
FROM spread WHERE n_tx >= 5 AND mad > 0 AND abs(score) > 3.5"""

ROLLING_VARIABILITY = f"""WITH {TRADES}, {DAILY}
SELECT d.contract_id, d.day, window_days, count(e.day) AS n_days, median(e.median_price) AS rolling_median,
    {snap_to_zero("stddev_samp(e.median_price)")} AS rolling_stddev
FROM (SELECT *, unnest([7, 30]) AS window_days FROM daily) d
LEFT JOIN daily e ON d.contract_id = e.contract_id AND e.day BETWEEN d.day - window_days AND d.day - 1
GROUP BY ALL"""

TOP_MEDIAN_MOVERS = f"""WITH {TRADES}, {DAILY}, moves AS (
    SELECT d.day, coalesce(c.category, 'unknown') AS category, d.contract_id, e.median_price AS previous_median,
        d.median_price, d.median_price / e.median_price - 1 AS move
    FROM daily d JOIN daily e ON d.contract_id = e.contract_id AND e.day = d.day - 1 AND e.median_price > 0
    LEFT JOIN token_contracts c ON d.contract_id = c.contract_id)
SELECT day, category,
    CAST(row_number() OVER (PARTITION BY day, category ORDER BY round(abs(move), 9) DESC, contract_id) AS INTEGER)
        AS place,
    contract_id, previous_median, median_price, {snap_to_zero("move")} AS change
FROM moves QUALIFY place <= 5"""

SELF_DEALING_MEDIANS = f"""WITH RECURSIVE {TRADES}, sales AS (
    SELECT *,
        if(token_id IS NULL, NULL, lag(buyer) OVER (PARTITION BY contract_id, token_id ORDER BY ts, tx_id))
            AS seller
    FROM trades),
links AS (
    SELECT contract_id, token_id, seller AS one, buyer AS other FROM sales WHERE seller <> buyer
    INTERSECT SELECT contract_id, token_id, buyer, seller FROM sales),
reached(address, origin) AS (
    SELECT one, one FROM links UNION SELECT other, origin FROM reached JOIN links ON one = address AND origin < other),
circles AS (SELECT address, min(origin) AS circle FROM reached GROUP BY ALL),
marked AS (
    SELECT sales.*, (seller = buyer OR s.circle = b.circle) IS TRUE AS is_internal
    FROM sales LEFT JOIN circles s ON s.address = seller LEFT JOIN circles b ON b.address = buyer)
SELECT contract_id, day, count(*) AS n_tx, count(*) FILTER (is_internal) AS n_internal, median(price) AS median_price,
    median(price) FILTER (NOT is_internal) AS market_median
FROM marked GROUP BY ALL"""
