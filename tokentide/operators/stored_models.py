"""Validation, selection and scoring of pretrained networks.

Input scalers are fitted on the days before each model's cutoff, regardless of the scoring date, using
the method in `scaling`. Min-max is the default if that column is null or missing.

A model becomes effective on its cutoff, or on its `in_force_from` if it was promoted. Among effective models,
the most recently promoted is active, falling back to the latest cutoff. Ties are broken by the highest id.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    greatest,
    least,
    lit,
    size,
    when,
)

from tokentide.functions.days import ONE_DAY
from tokentide.functions.numeric import is_finite
from tokentide.operators.ordered import keep_last
from tokentide.operators.scoring import Network, predict_day, predict_medians
from tokentide.operators.series import (
    MIN_MAX,
    PRICE,
    PRICE_AND_COUNT,
    PRICE_ONLY,
    SCALINGS,
    at_cutoffs,
    pack_series,
    scale_series,
)
from tokentide.operators.trades import CONTRACT_KEY
from tokentide.operators.training import Training
from tokentide.session import create_small_dataframe

# Training config for networks exchanged as stored models: min-max scaling and plain squared error loss.
EXCHANGE_TRAINING = Training(
    scaling=MIN_MAX, error_limit=np.inf, prior=0.0, epochs=40, learning_rate=0.03
)

MODEL_PRECEDENCE = ["in_force_from", "cutoff", "model_id"]
NETWORK_COLUMNS = ["lookback", "hidden_units", "scaling", "weights"]


def _has_features(features: Sequence[str]) -> Column:
    return col("features").eqNullSafe(lit(list(features)))


def with_defaults(models: DataFrame) -> DataFrame:
    """Fill in defaults for the optional columns `scaling` and `in_force_from`."""
    defaults = {"scaling": lit(MIN_MAX), "in_force_from": lit(None).cast("date")}
    return models.withColumns(
        {
            name: coalesce(name, default) if name in models.columns else default
            for name, default in defaults.items()
        }
    )


def effective_start_day() -> Column:
    return greatest("cutoff", "in_force_from")


def model_status() -> Column:
    """Return a stored model's first validation error, or 'sound' if it is valid."""
    # Use doubles, because the formula overflows even 64-bit integers for an extreme hidden_units.
    hidden_units = col("hidden_units").cast("double")
    n_weights = (
        4 * hidden_units * (size("features") + hidden_units + 1) + hidden_units + 1
    )
    checks = {
        "bad_shape": (col("lookback") >= 1) & (hidden_units >= 1),
        "bad_features": _has_features(PRICE_ONLY) | _has_features(PRICE_AND_COUNT),
        "bad_length": size("weights") == n_weights,
        "bad_values": forall("weights", is_finite),
        "bad_scaling": col("scaling").isin(*SCALINGS),
    }
    return coalesce(
        *[when(~passed.eqNullSafe(True), error) for error, passed in checks.items()],
        lit("sound"),
    )


def valid_models(models: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_defaults(models).filter(
        _has_features(features) & (model_status() == "sound")
    )


def invalid_models(models: DataFrame) -> DataFrame:
    """Return the models that fail validation, each with its `reason`."""
    return (
        with_defaults(models)
        .withColumn("reason", model_status())
        .filter("reason <> 'sound'")
    )


def flag_active_models(
    models: DataFrame, invalid_df: DataFrame, today: date
) -> DataFrame:
    """Return each model's `status` and whether it is the active valid model for its contract and features `today`.

    Takes the result of `invalid_models` to avoid reading the weights again.
    """
    validated = (
        with_defaults(models)
        .join(invalid_df.select("model_id", "reason"), "model_id", "left")
        .selectExpr(
            "contract_id",
            "features",
            *MODEL_PRECEDENCE,
            "coalesce(reason, 'sound') AS status",
        )
    )
    candidates = validated.filter(
        (col("status") == "sound") & (effective_start_day() <= lit(today))
    )
    active = keep_last(
        candidates, ["contract_id", "features"], MODEL_PRECEDENCE
    ).selectExpr("model_id", "true AS in_force")
    flagged = validated.select("model_id", "contract_id", "status").join(
        active, "model_id", "left"
    )
    return flagged.fillna({"in_force": False})


def get_pooled_network(
    models: DataFrame, features: Sequence[str], day: date | None = None
) -> Network | None:
    """Return the valid pooled network active on `day`, or the highest-precedence one if `day` is None."""
    candidates = valid_models(models.filter("contract_id IS NULL"), features)
    if day is not None:
        candidates = candidates.filter(effective_start_day() <= lit(day))
    row = candidates.orderBy(*map(desc, MODEL_PRECEDENCE)).first()
    if row is None:
        return None
    weights = np.array(row.weights)
    return Network(
        row.cutoff,
        row.lookback,
        row.hidden_units,
        tuple(features),
        row.scaling,
        weights,
        row.model_id,
    )


def score_with_pooled(
    daily: DataFrame,
    network: Network | None,
    first_day: date,
    last_day: date,
    horizon: int = 1,
) -> DataFrame:
    """Forecast `first_day` through `last_day` for every contract that traded before the cutoff."""
    schema = (
        "contract_id string, horizon int, day date, model_id bigint, predicted double"
    )
    if network is None or first_day > last_day:
        return create_small_dataframe(daily.sparkSession, [], schema)
    series = at_cutoffs(
        pack_series(daily, network.features, last_day), [network.cutoff]
    )
    scaled = scale_series(series, network.features, network.scaling)
    forecasts = predict_medians(scaled, lit(first_day), lit(last_day), network, horizon)
    model_id = lit(network.model_id).cast("long").alias("model_id")
    return forecasts.select("contract_id", "horizon", "day", model_id, "predicted")


def per_contract_models(models: DataFrame, day: date) -> DataFrame:
    """Return the valid, price-only, per-contract models that become effective on or before `day`."""
    contract_models = valid_models(models.filter("contract_id IS NOT NULL"), PRICE_ONLY)
    return contract_models.filter(effective_start_day() <= lit(day)).select(
        "contract_id", *MODEL_PRECEDENCE, *NETWORK_COLUMNS
    )


def model_effective_periods(
    models: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the `per_contract_models` active in a date range, with `term_start` and `term_end` clipped to it.

    A period ends when any higher-precedence model becomes effective. This matches each day to at most
    one model and keeps a single copy of each model's weights.
    """
    precedence_window = Window.partitionBy("contract_id").orderBy(
        *map(desc, MODEL_PRECEDENCE)
    )
    superseded_on = F.min(effective_start_day()).over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = greatest(effective_start_day(), lit(first_day))
    end = least(superseded_on - 1, lit(last_day))
    return (
        per_contract_models(models, last_day)
        .withColumns({"term_start": start, "term_end": end})
        .filter("term_start <= term_end")
    )


def score_with_contract_models(
    daily: DataFrame, models: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast `first_day` through `last_day`, using the contract's active model for each day."""
    series = pack_series(daily, end=last_day).join(
        model_effective_periods(models, first_day, last_day), CONTRACT_KEY
    )
    scaled = scale_series(series.filter("first_day < cutoff"), method=col("scaling"))
    forecasts = predict_medians(scaled, col("term_start"), col("term_end"))
    return forecasts.select(
        "contract_id", "day", "model_id", "scaled_output", "predicted"
    )


def forecast_with_contract_models(
    daily: DataFrame, models: DataFrame, day: date
) -> DataFrame:
    """Return one forecast for `day` per contract that traded before it, with the active model and its scaler.

    `basis` is 'promoted' or 'stored'. It falls back to 'naive', which repeats the last median, if the
    contract has no model, no trade before the model's cutoff or a history shorter than the lookback.
    """
    series = pack_series(daily, end=day - ONE_DAY).join(
        model_effective_periods(models, day, day), CONTRACT_KEY, "left"
    )
    can_score = (col("first_day") < col("cutoff")) & (size(PRICE) >= col("lookback"))
    inputs = series.withColumns(
        {
            name: when(can_score, col(name))
            for name in (*MODEL_PRECEDENCE, *NETWORK_COLUMNS)
        }
    )
    # Series without a model are scaled with a placeholder cutoff, so all contracts are processed in one pass.
    inputs = inputs.withColumns(
        {"cutoff": coalesce("cutoff", lit(day)), "used_weights": col("weights")}
    )
    scored = predict_day(scale_series(inputs, method=col("scaling")), lit(day))
    metadata_exprs = {
        "cutoff": "cutoff",
        "center": "scalers[0].center",
        "spread": "scalers[0].spread",
    }
    cutoff, *scaler = (
        f"nvl2(model_id, {expr}, NULL) AS {name}"
        for name, expr in metadata_exprs.items()
    )
    return scored.selectExpr(
        "contract_id",
        "day",
        "CASE WHEN model_id IS NULL THEN 'naive' WHEN in_force_from IS NULL THEN 'stored' ELSE 'promoted' END AS basis",
        "model_id",
        cutoff,
        "lookback",
        "hidden_units",
        "used_weights AS weights",
        *scaler,
        "last_median",
        "coalesce(learned, last_median) AS predicted",
    )
