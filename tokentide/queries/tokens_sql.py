"""Token-level queries in plain SQL."""

from tokentide.queries.common_sql import DAILY, LAST_SALES, TRADES, TRADES_BEFORE_TODAY

TOKEN_SNAPSHOT = f"""WITH {TRADES_BEFORE_TODAY}, {LAST_SALES}
SELECT contract_id, token_id, tx_id, ts AS last_ts, price AS last_price, buyer AS owner, n_sales
FROM last_sales JOIN (SELECT contract_id, token_id, count(*) AS n_sales FROM trades GROUP BY ALL)
    USING (contract_id, token_id)"""

CONTRACT_TOKEN_MEDIAN = f"""WITH {TRADES_BEFORE_TODAY}, {LAST_SALES}
SELECT contract_id, count(price) AS n_tokens, median(price) AS token_median, count(*) - count(price) AS n_unsold
FROM last_sales FULL JOIN (SELECT DISTINCT contract_id, token_id FROM minted_tokens) USING (contract_id, token_id)
GROUP BY ALL HAVING count(price) > 0"""

DAILY_TOKEN_MEDIAN = f"""WITH {TRADES}, sales AS (
    SELECT *, lead(day, 1, DATE 'infinity') OVER (PARTITION BY contract_id, token_id ORDER BY ts, tx_id) AS resold
    FROM trades WHERE token_id IS NOT NULL)
SELECT d.contract_id, d.day, count(*) AS n_tokens, median(price) AS token_median
FROM (SELECT DISTINCT contract_id, day FROM sales) d
JOIN sales s ON d.contract_id = s.contract_id AND s.day <= d.day AND d.day < s.resold GROUP BY ALL"""

TOKEN_OWNERSHIP_HISTORY = f"""WITH {TRADES}
SELECT contract_id, token_id, row_number() OVER sales AS sale_no, tx_id, buyer AS owner, ts AS held_from,
    lead(ts) OVER sales AS held_until, price AS paid, lead(price) OVER sales AS sold_for,
    lead(price) OVER sales / nullif(price, 0) AS price_ratio
FROM trades WHERE token_id IS NOT NULL WINDOW sales AS (PARTITION BY contract_id, token_id ORDER BY ts, tx_id)"""

OWNER_HOLDINGS_VALUE = f"""WITH {TRADES_BEFORE_TODAY}, {LAST_SALES}
SELECT buyer AS owner, currency, count(*) AS n_tokens, count(DISTINCT contract_id) AS n_contracts,
    sum(price) AS paid, sum(token_median) AS median_value
FROM (SELECT *, median(price) OVER (PARTITION BY contract_id) AS token_median FROM last_sales)
JOIN token_contracts USING (contract_id) WHERE buyer IS NOT NULL AND currency IS NOT NULL GROUP BY ALL"""

TOKEN_PRICE_ESTIMATES = f"""WITH {TRADES_BEFORE_TODAY}, {DAILY}, premiums AS (
    SELECT contract_id, token_id, count(*) AS n, median(price / median_price) AS usual_ratio
    FROM trades JOIN daily USING (contract_id, day) WHERE median_price > 0 GROUP BY ALL),
levels AS (SELECT contract_id, arg_max(median_price, day) AS last_median FROM daily GROUP BY ALL)
SELECT contract_id, token_id, coalesce(n, 0) AS n_ratios, coalesce(usual_ratio, 1) AS premium, last_median,
    premium * last_median AS estimate
FROM (SELECT DISTINCT contract_id, token_id FROM minted_tokens)
LEFT JOIN premiums USING (contract_id, token_id) LEFT JOIN levels USING (contract_id)"""
