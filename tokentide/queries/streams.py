"""Queries that replay the stored tables through the streaming jobs and return the final tables.

The input is split into `loads` incremental loads, and the job is stopped and resumed between them. To run
a job on a live source instead, use `tokentide.streaming` directly.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tokentide.operators.series import PRICE_ONLY
from tokentide.operators.stored_models import get_pooled_network
from tokentide.operators.trades import CONTRACT_DAY_KEY
from tokentide.operators.training import Training
from tokentide.queries.common import load_forecast_log, load_trades, output_folder
from tokentide.session import input_bytes, shuffle_partitions
from tokentide.sources.files import Folder
from tokentide.sources.readers import read_table
from tokentide.sources.tables import Table
from tokentide.streaming import activity, forecasts, ingestion, medians
from tokentide.streaming.batches import estimate_state_partitions
from tokentide.streaming.closing import closed_medians
from tokentide.streaming.correction import backfill_late_trades
from tokentide.streaming.replay import FileStreamReplay, Source, run_available_now

# Sets the initial shuffle partition count for each micro-batch, independent of the state partition count.
BATCH_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _trade_source(spark: SparkSession, data_dir: str, *columns: str) -> Source:
    trades = read_table(
        _stateful_session(spark, data_dir, "token_trades"), data_dir, "token_trades"
    )
    return (
        trades.select("tx_id", "contract_id", "ts", "price", "indexed_at", *columns),
        "indexed_at",
    )


def _replay(
    job: Callable[..., DataStreamWriter],
    *sources: Source,
    loads: int,
    output: str | None,
) -> str:
    """Replay `sources` through a streaming job and return its output folder."""
    spark = sources[0][0].sparkSession
    output_dir = output_folder(spark, output)
    if Folder(spark, output_dir).has("checkpoint"):
        raise FileExistsError(
            f"{output_dir} already belongs to a stream; a replay needs a new output folder."
        )
    FileStreamReplay(*sources, loads=loads).run(partial(job, output=output_dir))
    return output_dir


def _stateful_session(spark: SparkSession, data_dir: str, table: str) -> SparkSession:
    """Copy the caller's config to a new session to isolate state settings, sizing state partitions for `table`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    size_bytes = input_bytes(read_table(spark, data_dir, table))
    session.conf.set(
        "spark.sql.shuffle.partitions", estimate_state_partitions(spark, size_bytes)
    )
    session.conf.set(
        BATCH_PARTITIONS,
        spark.conf.get(BATCH_PARTITIONS, None) or shuffle_partitions(spark),
    )
    return session


def stream_daily_median(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Emit each contract's exact daily median from the trade stream once the day has closed."""
    output_dir = _replay(
        medians.daily_medians,
        _trade_source(spark, data_dir),
        loads=loads,
        output=output,
    )
    return (
        closed_medians(spark, output_dir)
        .read()
        .select(*CONTRACT_DAY_KEY, "n_tx", "median_price")
    )


def late_trade_correction(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Backfill late-arriving trades into the stream's closed daily medians so they match the batch medians.

    If `output` has a checkpoint, correct that stream's results. Otherwise, run a replay and backfill after each load.
    """
    output_dir = output_folder(spark, output)
    history = load_trades(spark, data_dir)
    if Folder(spark, output_dir).has("checkpoint"):
        backfill_late_trades(history, output_dir)
    else:
        replay = FileStreamReplay(_trade_source(spark, data_dir), loads=loads)
        for _ in replay.deliveries():
            run_available_now(medians.daily_medians(*replay.streams, output_dir))
            backfill_late_trades(history, output_dir)
    corrected_medians = closed_medians(spark, output_dir).read()
    return corrected_medians.select(
        *CONTRACT_DAY_KEY, "n_tx", "n_late", "emitted_median", "median_price"
    )


def stream_intraday_median(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Compute the running intraday median, updated hourly as trades arrive."""
    output_dir = _replay(
        medians.intraday_medians,
        _trade_source(spark, data_dir),
        loads=loads,
        output=output,
    )
    return medians.get_latest_intraday_medians(
        Table(spark, output_dir, "intraday_medians").read()
    )


def stream_token_median(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Track each token's current owner and latest price, and update each contract's median token price."""
    source = _trade_source(spark, data_dir, "token_id", "buyer")
    output_dir = _replay(medians.token_medians, source, loads=loads, output=output)
    return medians.get_latest_token_medians(
        Table(spark, output_dir, "token_medians").read()
    )


def stream_ingest_messages(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Parse and validate the JSON feed and write each trade exactly once."""
    messages = read_table(
        _stateful_session(spark, data_dir, "trade_messages"), data_dir, "trade_messages"
    )
    output_dir = _replay(
        ingestion.ingest_messages, (messages, "received_at"), loads=loads, output=output
    )
    trades = Table(spark, output_dir, "feed_trades").read()
    return trades.select(
        "tx_id", "message_id", "contract_id", "token_id", "ts", "day", "price", "buyer"
    )


def stream_next_day_forecast(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Emit the next day's forecast from the stored pooled LSTM as soon as a trading day closes."""
    network = get_pooled_network(
        read_table(spark, data_dir, "stored_models"), PRICE_ONLY
    )
    job = partial(forecasts.next_day_forecasts, network=network)
    output_dir = _replay(
        job, _trade_source(spark, data_dir), loads=loads, output=output
    )
    return Table(spark, output_dir, "next_day_forecasts").read().drop("batch")


def stream_retrain_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = 3,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Incrementally train each contract's LSTM as days close, so the open day always has a forecast."""
    job = partial(forecasts.retrained_forecasts, training=training)
    output_dir = _replay(
        job, _trade_source(spark, data_dir), loads=loads, output=output
    )
    return (
        Table(spark, output_dir, "current_forecasts")
        .read()
        .drop("n_tx", "unadjusted", "version")
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Evaluate the stream of issued forecasts against each day's actual median when the day closes."""
    log_source = read_table(spark, data_dir, "forecast_log"), "issued_at"
    output_dir = _replay(
        forecasts.forecast_errors,
        _trade_source(spark, data_dir),
        log_source,
        loads=loads,
        output=output,
    )
    return Table(spark, output_dir, "forecast_errors").read()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = 3,
    log: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Alert on trades priced below half or above twice the forecast median for their day."""
    job = partial(
        forecasts.alerts, read_log=partial(load_forecast_log, spark, data_dir, log)
    )
    output_dir = _replay(
        job, _trade_source(spark, data_dir), loads=loads, output=output
    )
    return Table(spark, output_dir, "price_alerts").read().drop("day", "batch")


def stream_daily_price_range(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Emit each contract's daily trade count, volume and price range once the watermark has passed the day."""
    output_dir = _replay(
        activity.daily_price_ranges,
        _trade_source(spark, data_dir),
        loads=loads,
        output=output,
    )
    return Table(spark, output_dir, "price_ranges").read().drop("batch")
