"""Daily job that trains on all trades through yesterday and predicts each contract's median for today."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tokentide.functions.days import day_start, days_between
from tokentide.functions.numeric import array_sum
from tokentide.operators.ordered import keep_last
from tokentide.operators.pooled import fit_pooled, with_pooled_network
from tokentide.operators.scoring import forecast_cutoff_day
from tokentide.operators.series import daily_inputs, scale_series, series_before_cutoff
from tokentide.operators.trades import (
    CONTRACT_DAY_KEY,
    history_before,
    filter_to_affected_contract_days,
)
from tokentide.operators.training import Training, fit_networks
from tokentide.plans.model_store import ModelStore
from tokentide.plans.pooled_models import TrainingLog, pooled_model
from tokentide.session import cached, scratch_scope
from tokentide.sources.files import Folder
from tokentide.sources.tables import Table

# Maximum number of partitions in a series: one snapshot plus the deltas from later runs.
MAX_CUTOFFS = 7


def forecast_rows(
    fitted: DataFrame, model: str = "lstm", *extra_columns: str
) -> DataFrame:
    """Return the forecast to publish for each fitted `series_before_cutoff` row, with its input trade count."""
    forecasts = forecast_cutoff_day(fitted, model).withColumn(
        "n_tx", array_sum("n_tx").cast("long")
    )
    return forecasts.select(
        *CONTRACT_DAY_KEY,
        "model",
        "n_tx",
        "n_train",
        *extra_columns,
        "last_median",
        "predicted",
        "unadjusted",
    )


def to_forecast_log(forecasts: DataFrame, day: date) -> DataFrame:
    """Convert forecasts to the `forecast_log` schema, with deterministic ids and `issued_at` at the start of `day`."""
    return forecasts.select(
        shiftrightunsigned(xxhash64("contract_id", "day", "model"), 1).alias(
            "forecast_id"
        ),
        "contract_id",
        col("day").alias("target_day"),
        col("model").alias("model_name"),
        col("day").alias("cutoff"),
        "predicted",
        day_start(day).alias("issued_at"),
    )


class DailyForecast:
    """Runs the daily forecast job and manages its output folder.

    A run writes its day's partition of `daily_series`, `scalers`, `models` and `forecasts`, then a
    completion marker with its settings in `finished`. Other days' outputs are never modified. During a
    backfill (`catch_up`), each day stores only the series rows that changed since the previous run. These
    deltas are compacted weekly into a new snapshot, so the work does not grow with the number of earlier runs.

    With `pooled`, one network is trained on all contracts and also scores those without training examples.
    Its tables are written to the `pooled` subfolder, so both modes can share an output folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        training: Training = Training(),
        pooled: bool = False,
    ):
        self._output = output = f"{output}/pooled" if pooled else output
        self._training, self._pooled = training, pooled
        self._daily = Table(spark, output, "daily_series", "cutoff")
        self._store = ModelStore(spark, output)
        self._forecasts = Table(spark, output, "forecasts", "day")
        self._finished = Folder(spark, f"{output}/finished")

    def run(self, trades: DataFrame, day: date) -> DataFrame:
        """Forecast `day` from all earlier trades, overwriting any previous run for it. Returns the forecasts."""
        self._store_series(history_before(trades, day), day)
        self._finish([day], only_published=False)
        return self._forecasts.get(day).drop("unadjusted")

    def catch_up(self, trades: DataFrame, first_day: date, last_day: date) -> DataFrame:
        """Backfill a date range using only the trades published before each day. Returns the range's forecasts.

        Days already backfilled with the same settings are skipped. Any other day, including
        an interrupted one, is rerun from scratch.
        """
        days = days_between(first_day, last_day)
        for day in days:
            if not self._caught_up(day):
                with scratch_scope():
                    self._finish(
                        self.store_series_as_published(trades, day), only_published=True
                    )
        return self._forecasts.get(*days).drop("unadjusted")

    def store_series_as_published(self, trades: DataFrame, day: date) -> list[date]:
        """Store the series built from trades published before `day`. This is each day's first step in `catch_up`.

        Only contract-days with new trades since the last run are computed and stored.
        Returns the cutoff partitions that make up the series; later ones override earlier ones.
        """
        published_trades = history_before(trades, day).filter(
            col("indexed_at") < day_start(day)
        )
        base_cutoffs = self._series_to_build_on(day)
        if base_cutoffs:
            watermark = day_start(base_cutoffs[-1])
            published_trades = filter_to_affected_contract_days(
                published_trades,
                published_trades.filter(
                    (col("indexed_at") >= watermark) | (col("ts") >= watermark)
                ),
            )
        cutoffs_to_compact = base_cutoffs if len(base_cutoffs) >= MAX_CUTOFFS else []
        self._store_series(published_trades, day, *cutoffs_to_compact)
        return [day] if cutoffs_to_compact else [*base_cutoffs, day]

    def published(self) -> DataFrame:
        """Return the forecasts of all completed days."""
        return self._forecasts.get(*filter(self._record, self._begun_days())).drop(
            "unadjusted"
        )

    def _store_series(
        self, trades: DataFrame, day: date, *cutoffs_to_compact: date
    ) -> None:
        self._finished.write_json(f"{day}.json", None)
        daily = daily_inputs(trades, self._training.features).withColumn(
            "cutoff", lit(day)
        )
        self._daily.put(
            (
                _latest_daily_rows(
                    daily.unionByName(self._daily.get(*cutoffs_to_compact))
                )
                if cutoffs_to_compact
                else daily
            ),
            day,
        )

    def _finish(self, cutoffs: list[date], only_published: bool) -> None:
        """Train on the series stored under `cutoffs` and publish the forecasts for the last cutoff."""
        day = cutoffs[-1]
        daily = self._daily.get(*cutoffs)
        if len(cutoffs) > 1:
            daily = _latest_daily_rows(daily)
        publish = self._publish_pooled if self._pooled else self._publish_own
        publish(
            series_before_cutoff(daily.drop("cutoff"), day, self._training.features),
            day,
        )
        record = {
            "settings": self._settings(only_published),
            "series": list(map(str, cutoffs)),
        }
        self._finished.write_json(f"{day}.json", record)

    def _publish_own(self, series: DataFrame, day: date) -> None:
        with cached(fit_networks(series, self._training)) as fitted:
            self._store.save(
                fitted, day, lambda: self._forecasts.put(forecast_rows(fitted), day)
            )

    def _publish_pooled(self, series: DataFrame, day: date) -> None:
        spark = series.sparkSession
        training = self._training
        with cached(
            scale_series(series, training.features, training.scaling)
        ) as scaled:
            final_state = fit_pooled(
                scaled,
                training,
                TrainingLog(spark, self._output, f"{day}-fresh").append,
            )
            forecasts = forecast_rows(
                with_pooled_network(scaled, final_state, training), "pooled", "n_pooled"
            )
            model = pooled_model(spark, final_state, day, training)
            self._store.save(
                scaled, day, lambda: self._forecasts.put(forecasts, day), pooled=model
            )

    def _settings(self, only_published: bool) -> dict:
        return asdict(self._training) | {
            "features": list(self._training.features),
            "only_published": only_published,
        }

    def _series_to_build_on(self, day: date) -> list[date]:
        """Return the cutoffs of the last backfilled day before `day`, or [] if any of those runs was since overwritten."""
        previous_days = (
            run_day for run_day in reversed(self._begun_days()) if run_day < day
        )
        cutoffs = next(filter(None, map(self._caught_up, previous_days)), [])
        is_intact = all(
            self._caught_up(cutoff) == cutoffs[: index + 1]
            for index, cutoff in enumerate(cutoffs)
        )
        return cutoffs if is_intact else []

    def _caught_up(self, day: date) -> list[date]:
        """Return the cutoffs of a day's series if `catch_up` completed it with the current settings, otherwise []."""
        record = self._record(day)
        settings_match = record and record["settings"] == self._settings(
            only_published=True
        )
        return list(map(date.fromisoformat, record["series"])) if settings_match else []

    def _begun_days(self) -> list[date]:
        return [
            date.fromisoformat(name.removesuffix(".json"))
            for name in self._finished.names()
        ]

    def _record(self, day: date) -> dict | None:
        return self._finished.read_json(f"{day}.json")


def _latest_daily_rows(daily: DataFrame) -> DataFrame:
    return keep_last(daily, CONTRACT_DAY_KEY, ["cutoff"])
