"""Reference SQL for the baseline and forecast accuracy queries."""

from tokentide.queries.common_sql import (
    DAILY,
    FORECASTS,
    TODAY,
    TRADES,
    TRADES_BEFORE_TODAY,
    filled_calendar_cte,
    utc_day,
    has_variation,
    snap_to_zero,
)

ERROR = f"{snap_to_zero('predicted - actual')} AS error"

SCORED = f"""{TRADES}, {DAILY}, {FORECASTS}, scored AS (
    SELECT f.contract_id, target_day, model_name, predicted, coalesce(n_tx, 0) AS n_tx, median_price AS actual,
        abs(predicted - median_price) AS miss
    FROM forecasts f LEFT JOIN daily d ON f.contract_id = d.contract_id AND target_day = day)"""

NAIVE_FORECAST_ERRORS = f"""WITH {TRADES}, {DAILY}, {filled_calendar_cte("last_day")}
SELECT f.contract_id, f.day, e.filled_price AS predicted, f.median_price AS actual, {ERROR}
FROM filled f JOIN filled e ON f.contract_id = e.contract_id AND e.day = f.day - 1"""

BACKTEST_BASELINES = f"""WITH {TRADES}, {DAILY}, {filled_calendar_cte("SELECT max(cutoff) FROM backtest_cutoffs")},
rules AS (
    SELECT contract_id, cutoff, arg_max(filled_price, day) AS latest,
        coalesce(max(filled_price) FILTER (day = cutoff - 7), latest) AS week_ago,
        avg(filled_price) FILTER (day >= cutoff - 7) AS week_mean, avg(median_price) AS history_mean
    FROM filled JOIN backtest_cutoffs ON day < cutoff GROUP BY contract_id, cutoff),
guesses AS (
    SELECT contract_id, cutoff, unnest(['last', 'week_ago', 'week_mean', 'history_mean']) AS baseline,
        unnest([latest, week_ago, week_mean, history_mean]) AS predicted
    FROM rules)
SELECT g.*, median_price AS actual, {ERROR}
FROM guesses g LEFT JOIN daily d ON g.contract_id = d.contract_id AND cutoff = day"""

EXPONENTIAL_SMOOTHING_FORECAST = f"""WITH RECURSIVE {TRADES_BEFORE_TODAY}, {DAILY},
series AS (SELECT contract_id, count(*) AS n_days, list(median_price ORDER BY day) AS medians FROM daily GROUP BY ALL),
smoothed AS (
    SELECT contract_id, unnest(range(1, 11)) / 10 AS alpha, 1 AS seen, medians[1] AS level, 0::DOUBLE AS sse
    FROM series
    UNION ALL
    SELECT contract_id, alpha, seen + 1, level + alpha * (medians[seen + 1] - level),
        sse + (medians[seen + 1] - level) * (medians[seen + 1] - level)
    FROM smoothed JOIN series USING (contract_id) WHERE seen < n_days),
best AS (
    SELECT contract_id, n_days, alpha, sse, level AS predicted FROM smoothed JOIN series USING (contract_id)
    WHERE seen = n_days QUALIFY sse <= 1.000000001 * min(sse) OVER (PARTITION BY contract_id))
SELECT * FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY contract_id)"""

FORECASTS_WITH_ACTUALS = f"WITH {SCORED} SELECT * EXCLUDE (miss), {ERROR} FROM scored"

FORECAST_METRICS = f"""WITH {SCORED}
SELECT contract_id, model_name, count(*) AS n_days, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(miss / nullif(actual, 0)) AS mape, if({has_variation("actual")}, 1 - avg(miss * miss) / var_pop(actual), NULL) AS r2
FROM scored WHERE actual IS NOT NULL GROUP BY ALL"""

MODEL_SKILL_AGAINST_NAIVE = f"""WITH {SCORED}
SELECT s.contract_id, model_name, count(*) AS n_days, avg(miss) AS model_mae,
    avg(abs(median_price - actual)) AS naive_mae, if(naive_mae >= 1e-9, 1 - model_mae / naive_mae, NULL) AS skill,
    count(*) FILTER (abs(median_price - actual) - miss > 1e-9) AS n_wins
FROM scored s ASOF JOIN daily d ON s.contract_id = d.contract_id AND target_day > day
WHERE actual IS NOT NULL GROUP BY s.contract_id, model_name"""

BEST_MODEL_FORECAST = f"""WITH {SCORED}, rated AS (
    SELECT s.contract_id, s.target_day, s.model_name, s.predicted, count(e.miss) AS n_scored,
        avg(e.miss ORDER BY e.target_day) AS trailing_mae
    FROM scored s LEFT JOIN scored e ON s.contract_id = e.contract_id AND s.model_name = e.model_name
        AND e.target_day BETWEEN s.target_day - 28 AND s.target_day - 1
    GROUP BY ALL)
SELECT * FROM rated
QUALIFY row_number() OVER (PARTITION BY contract_id, target_day ORDER BY trailing_mae NULLS LAST, model_name) = 1"""

FORECAST_INTERVALS = f"""WITH {SCORED}, ranges AS (
    SELECT contract_id, target_day, model_name, predicted, count(actual) OVER earlier AS n_residuals,
        if(n_residuals >= 10, predicted + quantile_cont(actual - predicted, 0.1) OVER earlier, NULL) AS low,
        if(n_residuals >= 10, predicted + quantile_cont(actual - predicted, 0.9) OVER earlier, NULL) AS high, actual
    FROM scored WINDOW earlier AS (
        PARTITION BY contract_id, model_name ORDER BY target_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, actual BETWEEN low - 1e-9 AND high + 1e-9 AS covered FROM ranges"""

FORECAST_ERROR_DRIFT = f"""WITH {SCORED}
SELECT contract_id, model_name, count(*) FILTER (age <= 7) AS n_recent, count(*) FILTER (age > 7) AS n_base,
    avg(miss) FILTER (age <= 7) AS recent_mae, avg(miss) FILTER (age > 7) AS base_mae,
    n_recent >= 3 AND n_base >= 3 AND recent_mae > 2 * base_mae AS retrain
FROM (SELECT *, {TODAY} - target_day AS age FROM scored) WHERE actual IS NOT NULL AND age BETWEEN 1 AND 35
GROUP BY contract_id, model_name"""

FORECAST_LOOKAHEAD_AUDIT = f"""WITH {TRADES}
SELECT forecast_id, count(tx_id) AS n_visible,
    CASE WHEN cutoff IS NULL THEN 'no_cutoff' WHEN cutoff > target_day THEN 'future_cutoff'
        WHEN {utc_day("issued_at")} > target_day THEN 'issued_after_day'
        WHEN count(tx_id) > 0 THEN 'trades_visible' ELSE 'clean' END AS finding
FROM (SELECT DISTINCT * FROM forecast_log) f
LEFT JOIN trades t ON f.contract_id = t.contract_id AND target_day = day AND indexed_at < issued_at
GROUP BY forecast_id, cutoff, target_day, issued_at"""
