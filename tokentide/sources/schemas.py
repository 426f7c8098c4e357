"""Explicit schemas for the input tables, which avoid the extra scan required by schema inference."""

TRADE_FIELDS = ("tx_id", "contract_id", "token_id", "ts", "price", "buyer")

TRADE_SCHEMA = "tx_id string, contract_id string, token_id string, ts timestamp, price double, buyer string"

TABLE_SCHEMAS = {
    "token_trades": f"{TRADE_SCHEMA}, indexed_at timestamp",
    "raw_trades": """row_id bigint, txn_hash string, contract_address string, token_number string,
        sold_at string, amount string, buyer_address string""",
    "export_lines": "line_id bigint, file_name string, line_text string",
    "trade_messages": "message_id bigint, received_at timestamp, payload string",
    "token_contracts": """contract_id string, title string, category string, currency string,
        deployed_at timestamp, blurb string""",
    "minted_tokens": "contract_id string, token_id string, minted_at timestamp",
    "token_listings": """listing_id bigint, contract_id string, token_id string, listed_at timestamp,
        ask_price double""",
    "watchlist_entries": "entry_id bigint, watcher string, contract_id string, added_at timestamp",
    "forecast_log": """forecast_id bigint, contract_id string, target_day date, model_name string,
        cutoff date, predicted double, issued_at timestamp""",
    "stored_models": """model_id bigint, contract_id string, cutoff date, lookback int, hidden_units int,
        features array<string>, weights array<double>, saved_at timestamp, scaling string, in_force_from date""",
    "backtest_cutoffs": "cutoff date",
}

# Maps each trade field to its source column in raw_trades.
RAW_TRADE_COLUMNS = {
    "tx_id": "txn_hash",
    "contract_id": "contract_address",
    "token_id": "token_number",
    "ts": "sold_at",
    "price": "amount",
    "buyer": "buyer_address",
}
