"""Reference SQL for the feature queries."""

from tokentide.queries.common_sql import (
    DAILY,
    TEST_CUTOFF,
    TODAY,
    TRADES,
    TRADES_BEFORE_TODAY,
    filled_calendar_cte,
    has_variation,
    snap_to_zero,
)


def _correlation(min_pairs: int) -> str:
    return f"if(count(a) >= {min_pairs} AND {has_variation('a')} AND {has_variation('b')}, {snap_to_zero('corr(a, b)')}, NULL)"


def _min_max_range(value: str) -> str:
    return f"coalesce(nullif(max({value}) - min({value}), 0), 1)"


CALENDAR_FILLED_MEDIANS = f"""WITH {TRADES}, {DAILY}, {filled_calendar_cte(TODAY)}
SELECT contract_id, day, observed, n_tx, median_price, filled_price FROM filled"""

FIT_FEATURE_SCALERS = f"""WITH {TRADES}, {DAILY}, {filled_calendar_cte("SELECT max(cutoff) FROM backtest_cutoffs")}
SELECT contract_id, cutoff, feature, min(value) AS center, {_min_max_range("value")} AS spread
FROM (SELECT *, unnest(['filled_price', 'n_tx', 'volume']) AS feature, unnest([filled_price, n_tx, volume]) AS value
      FROM filled)
JOIN backtest_cutoffs ON day < cutoff GROUP BY ALL"""

SCALED_SEQUENCES = f"""WITH {TRADES}, {DAILY}, {filled_calendar_cte(TODAY)}, scalers AS (
    SELECT contract_id, min(filled_price) AS price_center, {_min_max_range("filled_price")} AS price_spread,
        min(n_tx) AS count_center, {_min_max_range("n_tx")} AS count_spread
    FROM filled WHERE day < {TEST_CUTOFF} GROUP BY ALL)
SELECT contract_id, day, if(day < {TEST_CUTOFF}, 'train', 'test') AS split,
    list([(filled_price - price_center) / price_spread, (n_tx - count_center) / count_spread])
        OVER (PARTITION BY contract_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS x,
    (median_price - price_center) / price_spread AS y
FROM filled JOIN scalers USING (contract_id) QUALIFY len(x) = 7"""

FEATURE_CORRELATION = f"""WITH {TRADES}, {DAILY}, features AS (
    SELECT d.contract_id, d.day,
        unnest(['median_price', 'n_tx', 'volume', 'n_tokens', 'n_buyers', 'next_median']) AS name,
        unnest([d.median_price, d.n_tx, d.volume, d.n_tokens, d.n_buyers, e.median_price]) AS value
    FROM daily d LEFT JOIN daily e ON d.contract_id = e.contract_id AND e.day = d.day + 1),
pairs AS (
    SELECT contract_id, f.name AS feature_a, g.name AS feature_b,
        if(g.value IS NULL, NULL, f.value) AS a, if(f.value IS NULL, NULL, g.value) AS b
    FROM features f JOIN features g USING (contract_id, day) WHERE f.name < g.name)
SELECT contract_id, feature_a, feature_b, count(a) AS n_days, {_correlation(2)} AS correlation
FROM pairs GROUP BY ALL"""

MEDIAN_AUTOCORRELATION = f"""WITH {TRADES}, {DAILY}, pairs AS (
    SELECT contract_id, CAST(d.day - e.day AS INTEGER) AS lag_days, e.median_price AS a, d.median_price AS b
    FROM daily d JOIN daily e USING (contract_id) WHERE lag_days BETWEEN 1 AND 14)
SELECT contract_id, lag_days, count(*) AS n_pairs, {_correlation(3)} AS correlation FROM pairs GROUP BY ALL"""

HISTORY_COVERAGE = f"""WITH {TRADES_BEFORE_TODAY}, {DAILY}, days AS (
    SELECT contract_id, day, day - lag(day) OVER in_time - 1 AS gap, day - min(day) OVER in_time AS age
    FROM daily WINDOW in_time AS (PARTITION BY contract_id ORDER BY day))
SELECT coalesce(d.contract_id, c.contract_id) AS contract_id, count(c.contract_id) > 0 AS listed,
    min(day) AS first_day, max(day) AS last_day, count(day) AS n_days,
    CAST(if(n_days > 0, coalesce(max(gap), 0), NULL) AS INTEGER) AS longest_gap,
    CAST({TODAY} - last_day - 1 AS INTEGER) AS idle_days, count(*) FILTER (age >= 7) AS n_examples,
    CASE WHEN n_examples > 0 THEN 'lstm' WHEN n_days > 0 THEN 'naive' ELSE 'none' END AS method
FROM days d FULL JOIN token_contracts c ON d.contract_id = c.contract_id GROUP BY 1"""
