"""Storage for trained networks and their scalers, partitioned by training cutoff."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    map_from_entries,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tokentide.operators.series import scaler_rows
from tokentide.operators.trades import CONTRACT_KEY
from tokentide.session import run_concurrently
from tokentide.sources.tables import Table

MODEL_ID_COLUMNS = [
    "contract_id",
    "cutoff",
    "lookback",
    "hidden_units",
    "features",
    "scaling",
]


def model_rows(networks: DataFrame, *extra_columns: str) -> DataFrame:
    """Project trained networks to the `models` table schema, with a deterministic `model_id`."""
    model_id = shiftrightunsigned(xxhash64(*MODEL_ID_COLUMNS), 1).alias("model_id")
    trained = networks.filter("weights IS NOT NULL")
    return trained.select(
        model_id, *MODEL_ID_COLUMNS, "weights", "n_train", "train_loss", *extra_columns
    )


class ModelStore:
    """Reads and writes the `models` and `scalers` tables under an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.models = Table(spark, output, "models", "cutoff")
        self.scalers = Table(spark, output, "scalers", "cutoff")

    def save(
        self,
        fitted: DataFrame,
        cutoff: date,
        *concurrent_actions: Callable[[], object],
        pooled: DataFrame | None = None
    ) -> None:
        """Overwrite only the `cutoff` partition of the models and scalers, while running `concurrent_actions`.

        Saves the shared `pooled` model if given, otherwise the per-contract models in `fitted`.
        """
        run_concurrently(
            fitted.sparkSession,
            lambda: self.models.put(
                model_rows(fitted if pooled is None else pooled), cutoff
            ),
            lambda: self.scalers.put(scaler_rows(fitted), cutoff),
            *concurrent_actions,
        )

    def load(self, cutoff: date, features: Sequence[str]) -> DataFrame:
        """Load the per-contract models for `cutoff`, each with its `scalers` in the order of `features`."""
        scaler = struct("feature", "center", "spread", "swing")
        scalers_by_feature = map_from_entries(collect_list(struct("feature", scaler)))
        ordered_scalers = array(*[scalers_by_feature[feature] for feature in features])
        scalers = (
            self.scalers.get(cutoff)
            .groupBy("contract_id")
            .agg(ordered_scalers.alias("scalers"))
        )
        return self.models.get(cutoff).join(scalers.hint("merge"), CONTRACT_KEY)
