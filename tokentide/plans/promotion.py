"""Champion/challenger promotion: a retrained network replaces the stored one only if it has a lower error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
)

from tokentide.functions.days import ONE_DAY, day_start
from tokentide.operators.evaluation import miss
from tokentide.operators.ordered import keep_last
from tokentide.operators.prices import daily_median
from tokentide.operators.scoring import predict_medians
from tokentide.operators.series import (
    PRICE,
    PRICE_ONLY,
    at_cutoffs,
    before_cutoff,
    pack_series,
    scale_series,
    value_on,
)
from tokentide.operators.stored_models import (
    MODEL_PRECEDENCE,
    effective_start_day,
    forecast_with_contract_models,
    model_status,
    per_contract_models,
    with_defaults,
)
from tokentide.operators.trades import CONTRACT_KEY, CONTRACT_DAY_KEY, history_before
from tokentide.operators.training import Training, fit_networks
from tokentide.plans.model_store import model_rows
from tokentide.session import cached
from tokentide.sources.tables import Table


def store_snapshots_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of full model store snapshots, partitioned by promotion run date."""
    return Table(spark, folder, "model_store", "renewed_on")


def store_as_of(spark: SparkSession, folder: str, day: date) -> DataFrame | None:
    """Return the latest model store snapshot in `folder` on or before `day`, or None if there is none."""
    snapshots_table = store_snapshots_table(spark, folder)
    partitions = [
        partition
        for partition in snapshots_table.values()
        if date.fromisoformat(partition) <= day
    ]
    # A snapshot of an empty store creates the table but no partition.
    has_snapshot = snapshots_table.exists() and (
        partitions or not snapshots_table.values()
    )
    return (
        snapshots_table.get(*partitions[-1:]).drop("renewed_on")
        if has_snapshot
        else None
    )


def promote_models(
    trades: DataFrame,
    models: DataFrame,
    day: date,
    output: str,
    test_days: int = 14,
    training: Training = Training(),
) -> DataFrame:
    """Retrain each contract's network, holding out the last `test_days` to compare it with the stored one.

    A contract is eligible if it has enough history for one window and its label before its stored network's
    cutoff. Writes the `day` partition of `promotions` (each decision with its errors) and of `model_store` (all
    existing models, plus the promoted ones with their scalers and `in_force_from` set to `day`). The existing
    models are `models` and the previous snapshot in `output`, whose promoted models stay active unless
    outperformed. Returns the promotion decisions.
    """
    if test_days < 1 or training.features != PRICE_ONLY:
        raise ValueError(
            f"Promotion needs at least one test day, and networks that read only {PRICE}."
        )
    spark = trades.sparkSession
    test_start = day - test_days * ONE_DAY
    promotions_table = Table(spark, output, "promotions", "renewed_on")
    series = pack_series(daily_median(history_before(trades, day)), end=day - ONE_DAY)
    models = _existing_models(models, store_as_of(spark, output, day - ONE_DAY), day)
    # Exclude networks trained on the test days to avoid data leakage.
    latest_models = keep_last(
        per_contract_models(models, day).filter(col("cutoff") <= lit(test_start)),
        CONTRACT_KEY,
        MODEL_PRECEDENCE,
    )
    n_train_days = when(
        col("first_day") < col("cutoff"),
        size(array_compact(before_cutoff("median_price"))),
    )
    with (
        cached(
            series.join(latest_models, CONTRACT_KEY).filter(
                n_train_days > training.lookback
            )
        ) as champions,
        cached(
            fit_networks(
                at_cutoffs(champions.select(*series.columns), [test_start]), training
            )
        ) as challengers,
    ):
        champion_forecasts = predict_medians(
            scale_series(champions, method=col("scaling")), lit(test_start)
        )
        promotions_table.put(
            _decide_promotions(
                champion_forecasts, predict_medians(challengers, lit(test_start))
            ),
            day,
        )
        promoted_models = challengers.join(
            promotions_table.get(day).filter("promoted"), CONTRACT_KEY, "left_semi"
        )
        promoted_rows = model_rows(promoted_models, "scalers").withColumns(
            {"saved_at": day_start(day), "in_force_from": lit(day)}
        )
        store_snapshots_table(spark, output).put(
            _with_status_flags(
                models.unionByName(promoted_rows, allowMissingColumns=True), day
            ),
            day,
        )
    return promotions_table.get(day).drop("renewed_on")


def forecast_from_store(
    trades: DataFrame, store_path: str, day: date, output: str
) -> DataFrame:
    """Forecast with the store's active models, then overwrite and return the `day` partition of `store_forecasts`."""
    spark = trades.sparkSession
    if (models := store_as_of(spark, store_path, day)) is None:
        raise FileNotFoundError(
            f"No model store was renewed below {store_path} by {day}."
        )
    forecasts_table = Table(spark, output, "store_forecasts", "day")
    forecasts_table.put(
        forecast_with_contract_models(
            daily_median(history_before(trades, day)), models, day
        ),
        day,
    )
    return forecasts_table.get(day)


def _existing_models(
    input_models: DataFrame, snapshot: DataFrame | None, day: date
) -> DataFrame:
    """Merge both sets of models by `model_id`, excluding promotions dated `day`, which this run recomputes."""
    models = with_defaults(input_models)
    if snapshot is not None:
        models = snapshot.unionByName(
            models.join(snapshot, "model_id", "left_anti"), allowMissingColumns=True
        )
    return models.filter(~col("in_force_from").eqNullSafe(lit(day))).drop("in_force")


def _decide_promotions(champion_df: DataFrame, challenger_df: DataFrame) -> DataFrame:
    price_cols = {
        "actual": value_on("median_price", "day"),
        "last_median": value_on(PRICE, "day", days_before=1),
    }
    forecasts = champion_df.withColumns(price_cols).join(
        challenger_df.selectExpr(*CONTRACT_DAY_KEY, "predicted AS retrained"),
        CONTRACT_DAY_KEY,
    )
    errors = (
        forecasts.filter("actual IS NOT NULL")
        .groupBy("contract_id", "model_id")
        .agg(
            count("*").alias("n_test"),
            avg(miss("last_median")).alias("naive_mae"),
            avg(miss("predicted")).alias("old_mae"),
            avg(miss("retrained")).alias("new_mae"),
        )
    )
    return errors.withColumn("promoted", col("new_mae") < col("old_mae"))


def _with_status_flags(models: DataFrame, day: date) -> DataFrame:
    """Add the `promoted` and `in_force` (active on `day`) flags for downstream consumers."""
    models = models.withColumn("promoted", isnotnull("in_force_from"))
    eligible_models = models.filter(
        (model_status() == "sound") & (effective_start_day() <= lit(day))
    )
    group_keys = ["contract_id", "features"]
    active_models = keep_last(
        eligible_models.select(*group_keys, *MODEL_PRECEDENCE),
        group_keys,
        MODEL_PRECEDENCE,
    )
    active_flags = active_models.selectExpr("model_id", "true AS in_force")
    return models.join(active_flags, "model_id", "left").fillna({"in_force": False})
