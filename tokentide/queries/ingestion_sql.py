"""SQL equivalents of the ingestion and update queries."""

from tokentide.queries.common_sql import FORECASTS, TRADES, utc_day

TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6)
FIELDS = ("tx_id", "contract_id", "token_id", "ts", "price", "buyer")
IS_VALID = (
    "tx_id IS NOT NULL AND contract_id IS NOT NULL AND ts IS NOT NULL AND price >= 0"
)


def _typed_cte(source: str, passthrough_columns: str, field_exprs: list[str]) -> str:
    """Build the `typed` CTE: select `passthrough_columns` from `source` and parse six `field_exprs` as trade fields."""
    trimmed = ", ".join(
        f"nullif(trim({expr}, ' '), '') AS {name}_text"
        for name, expr in zip(FIELDS, field_exprs)
    )
    return rf"""typed AS (
    SELECT {passthrough_columns}, tx_id_text AS tx_id, contract_id_text AS contract_id, token_id_text AS token_id,
        CASE WHEN regexp_full_match(ts_text, '\d{{4}}-\d\d-\d\d[ T]{TIME_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{TIME_PATTERN})?')
            THEN TRY_CAST(ts_text || if(regexp_matches(ts_text, '(Z|[+-]..:..)$'), '', 'Z') AS TIMESTAMPTZ) END AS ts,
        {utc_day("ts")} AS day,
        CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(price_text AS DOUBLE)) THEN TRY_CAST(price_text AS DOUBLE) END AS price,
        buyer_text AS buyer
    FROM (SELECT {passthrough_columns}, {trimmed} FROM {source}))"""


def _unquote(field: str) -> str:
    return (
        f"""if(starts_with({field}, '"'), replace({field}[2:-2], '""', '"'), {field})"""
    )


TYPED_RAW = _typed_cte(
    "raw_trades",
    "row_id",
    [
        "txn_hash",
        "contract_address",
        "token_number",
        "sold_at",
        "amount",
        "buyer_address",
    ],
)

TYPED_MESSAGES = _typed_cte(
    r"""(SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS document
        FROM trade_messages)""",
    "message_id, received_at, document",
    [f"json_extract_string(document, '$.{name}')" for name in FIELDS],
)

TYPED_LINES = _typed_cte(
    f"(SELECT *, regexp_extract(line_text, '^{CSV_RECORD_PATTERN}$', {list(FIELDS)}) AS cells FROM export_lines)",
    "line_id",
    [_unquote(f"cells.{name}") for name in FIELDS],
)

NORMALIZE_RAW_TRADES = f"WITH {TYPED_RAW} SELECT * FROM typed"

INGEST_RAW_TRADES = f"""WITH {TYPED_RAW}
SELECT row_id,
    CASE WHEN tx_id IS NULL THEN 'no_id' WHEN contract_id IS NULL THEN 'no_contract' WHEN ts IS NULL THEN 'bad_time'
        WHEN price IS NULL OR price < 0 THEN 'bad_price'
        WHEN row_id > min(row_id) OVER (PARTITION BY {", ".join(FIELDS)}) THEN 'duplicate' ELSE 'stored' END AS outcome,
    tx_id, contract_id, ts, price
FROM typed"""

INGEST_CSV_EXPORTS = f"WITH {TYPED_LINES} SELECT DISTINCT * EXCLUDE (line_id) FROM typed WHERE {IS_VALID}"

INGEST_JSON_LINES = f"""WITH {TYPED_MESSAGES}
SELECT message_id, CASE WHEN document IS NULL THEN 'corrupt' WHEN {IS_VALID} THEN 'valid' ELSE 'invalid' END AS status,
    {", ".join(FIELDS)}
FROM typed"""

MERGE_EXPORT_INTO_HISTORY = f"""WITH {TRADES}, {TYPED_RAW},
history AS (SELECT tx_id, contract_id, token_id, ts, day, price, buyer FROM trades),
winners AS (
    SELECT * EXCLUDE (row_id) FROM typed WHERE {IS_VALID} QUALIFY row_id = max(row_id) OVER (PARTITION BY tx_id)),
changes AS (SELECT * FROM winners EXCEPT SELECT * FROM history)
SELECT *, if(tx_id IN (SELECT tx_id FROM history), 'updated', 'inserted') AS change FROM changes
UNION ALL
SELECT *, 'kept' FROM history ANTI JOIN changes USING (tx_id)"""

CONSOLIDATE_TRADE_SOURCES = f"""WITH candidates AS (
    (WITH {TYPED_RAW} SELECT tx_id, contract_id, day, price, 1 AS source, NULL::TIMESTAMPTZ AS arrival, -row_id AS place
        FROM typed WHERE {IS_VALID})
    UNION ALL (WITH {TYPED_LINES} SELECT tx_id, contract_id, day, price, 2, NULL, -line_id FROM typed WHERE {IS_VALID})
    UNION ALL (WITH {TRADES} SELECT tx_id, contract_id, day, price, 3, NULL, 0 FROM trades)
    UNION ALL (WITH {TYPED_MESSAGES} SELECT tx_id, contract_id, day, price, 4, received_at, message_id
        FROM typed WHERE {IS_VALID})),
winners AS (
    SELECT *, count(DISTINCT price) OVER (PARTITION BY tx_id) > 1 AS disputed FROM candidates
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY source, arrival, place) = 1)
SELECT contract_id, day, count(*) AS n_tx, count(*) FILTER (source = 1) AS n_raw, count(*) FILTER (source = 2) AS n_csv,
    count(*) FILTER (source = 3) AS n_history, count(*) FILTER (source = 4) AS n_feed,
    count(*) FILTER (disputed) AS n_disputed, median(price) AS median_price
FROM winners GROUP BY ALL"""

REFRESH_DAILY_MEDIANS = f"""WITH {TRADES}
SELECT contract_id, day, count(*) AS n_tx, median(price) AS median_price, median(price) FILTER (is_old) AS old_median,
    CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS change
FROM (SELECT *, {utc_day("indexed_at")} < DATE '2024-06-24' AS is_old FROM trades) GROUP BY ALL"""

UPSERT_CURRENT_FORECASTS = f"""WITH {FORECASTS}
SELECT contract_id, target_day, model_name, forecast_id, cutoff, predicted, issued_at FROM forecasts"""

TRADE_QUALITY_REPORT = f"""WITH judged AS (
    SELECT *, count(*) AS deliveries, {utc_day("indexed_at")} AS indexed_day,
        CASE WHEN contract_id IS NULL THEN 'no_contract' WHEN ts IS NULL THEN 'no_time'
            WHEN isfinite(price) AND price >= 0 THEN 'valid' ELSE 'bad_price' END AS verdict
    FROM token_trades GROUP BY ALL)
SELECT indexed_day, CAST(sum(deliveries) AS BIGINT) AS n_rows, CAST(sum(deliveries - 1) AS BIGINT) AS n_copies,
    count(*) FILTER (verdict = 'no_contract') AS n_no_contract, count(*) FILTER (verdict = 'no_time') AS n_no_time,
    count(*) FILTER (verdict = 'bad_price') AS n_bad_price, count(*) FILTER (verdict = 'valid') AS n_valid,
    count(*) FILTER (verdict = 'valid' AND price = 0) AS n_zero_price,
    count(*) FILTER (verdict = 'valid' AND {utc_day("indexed_at - INTERVAL 1 HOUR")} > {utc_day("ts")}) AS n_late,
    count(*) FILTER (verdict = 'valid' AND token_id IS NOT NULL AND is_minted IS NULL) AS n_unminted
FROM judged LEFT JOIN (SELECT DISTINCT contract_id, token_id, true AS is_minted FROM minted_tokens)
    USING (contract_id, token_id)
GROUP BY ALL"""
