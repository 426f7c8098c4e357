"""Jobs that ingest trades from external sources into typed tables and quarantine invalid records."""

import re
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tokentide.functions.days import is_in_days
from tokentide.operators.normalize import (
    normalize_trades,
    parse_csv_lines,
    parse_json_messages,
)
from tokentide.operators.ordered import keep_last
from tokentide.operators.screening import key_hashes, screen
from tokentide.operators.skew import materialize
from tokentide.operators.trades import (
    HISTORY_COLUMNS,
    clean_trades,
    distinct_days,
    find_existing_trades,
)
from tokentide.session import cached, run_concurrently, small_tasks
from tokentide.sources.files import Folder
from tokentide.sources.schemas import TRADE_FIELDS, TRADE_SCHEMA
from tokentide.sources.tables import HIGH_COMPRESSION_CODEC, Table


def validate_load_name(load_name: str) -> str:
    """Validate and return a load name. It is the batch's partition value, so reloading a batch overwrites it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_name, re.ASCII):
        raise ValueError(
            f"A load name consists of letters, digits, '_', '.' and '-', unlike {load_name!r}."
        )
    return load_name


def _is_same_trade(left: str, right: str) -> Column:
    return reduce(
        and_,
        [
            col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}"))
            for name in TRADE_FIELDS
        ],
    )


def ingest_text_export(
    raw: DataFrame, column_mapping: Mapping[str, str], output: str, load_name: str
) -> DataFrame:
    """Deduplicate and store a text export's valid trades, and quarantine all other rows with a reason.

    Writes `trades`, partitioned by load and day, and `rejected_rows`. A trade already present in an earlier
    row or another load is rejected as a 'duplicate'. Returns each `row_id`'s outcome, read back from the tables.
    """
    spark = raw.sparkSession
    load_name = validate_load_name(load_name)
    trades_folder = Folder(spark, f"{output}/trades")
    trades = Table(spark, trades_folder.path, f"load={load_name}", "day")
    quarantine = Table(spark, output, "rejected_rows", "load")
    valid = normalize_trades(raw, column_mapping, ["row_id"]).filter("fault IS NULL")
    new_trades = valid.groupBy(*HISTORY_COLUMNS).agg(F.min("row_id").alias("row_id"))
    if other_load_paths := [
        f"{trades_folder.path}/{name}"
        for name in trades_folder.names()
        if name != f"load={load_name}"
    ]:
        existing = find_existing_trades(
            spark.read.schema(TRADE_SCHEMA).parquet(
                *other_load_paths, recursiveFileLookup=True
            ),
            new_trades,
        )
        new_trades = new_trades.alias("new").join(
            existing.alias("old"), _is_same_trade("new", "old"), "left_anti"
        )
    with cached(new_trades):
        rejected_raw = raw.join(new_trades.select("row_id"), "row_id", "left_anti")
        normalized = normalize_trades(
            rejected_raw, column_mapping, ["row_id", struct("*").alias("original")]
        )
        rejected_rows = normalized.fillna({"fault": "duplicate"}).withColumnRenamed(
            "fault", "reason"
        )
        run_concurrently(
            spark,
            lambda: trades.rebuild(new_trades),
            lambda: quarantine.put(rejected_rows, load_name),
        )
    output_columns = ["tx_id", "contract_id", "ts", "price"]
    stored = trades.read().selectExpr("row_id", "'stored' AS outcome", *output_columns)
    return stored.unionByName(
        quarantine.get(load_name).selectExpr(
            "row_id", "reason AS outcome", *output_columns
        )
    )


def ingest_csv(lines: DataFrame, output: str, load_name: str) -> DataFrame:
    """Parse CSV lines, write the deduplicated trades to `csv_trades` and return them.

    Invalid records go to `rejected_lines` with their file name; headers and blank lines are skipped.
    """
    spark = lines.sparkSession
    load_name = validate_load_name(load_name)
    trades = Table(spark, output, "csv_trades", "load")
    quarantine = Table(spark, output, "rejected_lines", "load")
    parsed = parse_csv_lines(lines.select("file_name", "line_text"))
    with cached(
        parsed.withColumn("line_text", when(isnotnull("fault"), col("line_text")))
    ) as records:
        rejected_rows = records.filter("fault IS NOT NULL").selectExpr(
            "file_name", "line_text", "fault AS reason"
        )
        run_concurrently(
            spark,
            lambda: trades.put(
                records.filter("fault IS NULL").select(*HISTORY_COLUMNS).distinct(),
                load_name,
            ),
            lambda: quarantine.put(rejected_rows, load_name),
        )
    return trades.get(load_name).drop("load")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add a `status`. Payloads can be large, so only rejected messages keep theirs."""
    reason = col("reason")
    return (
        parse_json_messages(messages)
        .withColumnRenamed("fault", "reason")
        .withColumns(
            {
                "status": when(reason.isNull(), "valid")
                .when(reason == "corrupt", "corrupt")
                .otherwise("invalid"),
                "payload": when(reason.isNotNull(), col("payload")),
            }
        )
    )


def ingest_json(messages: DataFrame, output: str, load_name: str) -> DataFrame:
    """Load JSON messages into `json_trades` and write corrupt or invalid payloads unchanged to `rejected_payloads`.

    Returns every message's status and values, read back from the tables.
    """
    spark = messages.sparkSession
    load_name = validate_load_name(load_name)
    trades = Table(spark, output, "json_trades", "load")
    quarantine = Table(spark, output, "rejected_payloads", "load")
    with cached(
        validate_messages(messages.select("message_id", "payload"))
    ) as validated:
        run_concurrently(
            spark,
            lambda: trades.put(
                validated.filter("reason IS NULL").select(
                    "message_id", *HISTORY_COLUMNS
                ),
                load_name,
            ),
            lambda: quarantine.put(validated.filter("reason IS NOT NULL"), load_name),
        )
    output_columns = ["message_id", "status", *TRADE_FIELDS]
    valid = trades.get(load_name).withColumn("status", lit("valid"))
    return valid.select(*output_columns).unionByName(
        quarantine.get(load_name).select(*output_columns)
    )


def history_table(spark: SparkSession, output: str) -> Table:
    """Return the trade history table. `load` and `change` record which export last changed a trade, and how."""
    return Table(spark, output, "trade_history", "day", HIGH_COMPRESSION_CODEC)


def write_history(raw_trades: DataFrame, output: str) -> None:
    """Initialize the trade history table from raw trades."""
    null_audit_columns = {name: lit(None).cast("string") for name in ("load", "change")}
    trades = clean_trades(raw_trades, by_day=True).withColumns(null_audit_columns)
    with small_tasks(raw_trades.sparkSession):
        history_table(raw_trades.sparkSession, output).rebuild(trades, arranged=True)


def merge_export(
    raw: DataFrame, column_mapping: Mapping[str, str], output: str, load_name: str
) -> DataFrame:
    """Upsert an export into the trade history by `tx_id`, keeping the export's last valid row for each trade.

    Only day partitions that gain, change or lose a trade are rewritten; invalid rows go to `rejected_export_rows`.
    Returns the full history, with the `change` that this load made to each trade.
    """
    spark = raw.sparkSession
    load_name = validate_load_name(load_name)
    history = history_table(spark, output)
    if not history.recover():
        raise FileNotFoundError(
            f"There is no trade history to merge into below {output}."
        )
    normalized = normalize_trades(
        raw, column_mapping, ["row_id", struct("*").alias("original")]
    )
    deduplicated = keep_last(
        normalized.filter("fault IS NULL").select("row_id", *HISTORY_COLUMNS),
        ["tx_id"],
        ["row_id"],
    )
    rejected_rows = normalized.filter("fault IS NOT NULL").selectExpr(
        "original.*", "fault AS reason"
    )
    run_concurrently(
        spark,
        lambda: _upsert_trades(history, materialize(deduplicated, "export"), load_name),
        lambda: Table(spark, output, "rejected_export_rows", "load").put(
            rejected_rows, load_name
        ),
    )
    change = when(col("load") == load_name, col("change")).otherwise("kept")
    return history.read().select(*HISTORY_COLUMNS, change.alias("change"))


def _upsert_trades(history: Table, trades: DataFrame, load_name: str) -> None:
    stored = history.read()
    existing = find_existing_trades(stored, trades).alias("old")
    joined = trades.alias("new").join(
        existing, col("new.tx_id") == col("old.tx_id"), "left"
    )
    changed_rows = joined.filter(~_is_same_trade("new", "old")).select(
        *[f"new.{name}" for name in HISTORY_COLUMNS],
        lit(load_name).alias("load"),
        expr("nvl2(old.tx_id, 'updated', 'inserted')").alias("change"),
        col("old.day").alias("old_day"),
    )
    with cached(changed_rows) as changes:
        if affected_days := distinct_days(
            changes.select(explode(array("day", "old_day")).alias("day"))
        ):
            updated_ids = changes.filter("change = 'updated'").select("tx_id")
            possible_matches, unaffected = screen(
                stored.filter(is_in_days("day", affected_days)),
                "tx_id",
                key_hashes(updated_ids, "tx_id"),
            )
            upserted = possible_matches.join(
                updated_ids, "tx_id", "left_anti"
            ).unionByName(changes.drop("old_day"))
            # Unaffected trades are copied without a shuffle, so each merge adds a file to a day's
            # partition until a later merge compacts it.
            merged = unaffected.unionByName(upserted.hint("rebalance", "day"))
            history.rewrite(
                merged,
                covering=affected_days,
                arranged=history.is_compact(*affected_days),
            )
