"""Periodic retraining of the recommender alongside streaming scoring."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.functions.clock import SECONDS_PER_DAY, epoch_period
from tastewatch.operators.evaluation import rmse
from tastewatch.operators.model import FactorModel, ModelStore
from tastewatch.operators.ratings import PAIR_KEYS, filter_usable
from tastewatch.operators.splits import with_split
from tastewatch.operators.training import AlsSettings, TrainingSet
from tastewatch.streaming.job import MicroBatch, foreach_batch
from tastewatch.streaming.ratings import FeedJob
from tastewatch.streaming.state import MAX_WATERMARK, MIN_WATERMARK, get_watermark
from tastewatch.workspace import run_in_parallel, create_literal_df, scratch_scope

RETRAINING_SECONDS = 7 * SECONDS_PER_DAY
FIRST_VERSION = 1

RATING_COLUMNS = ("rating_id", *PAIR_KEYS, "rating")
SCORE_SCHEMA = "rating_id bigint, user_key string, item_key string, rating double, prediction double, model_version int"
EVALUATION_SCHEMA = (
    "period_end timestamp, n_trained bigint, n_held_out bigint, serving_rmse double, challenger_rmse double, "
    "promoted boolean, serving_version int"
)


class ModelRefresher(FeedJob):
    """Runs scoring and training as separate queries on the rating feed, so neither blocks the other.

    Predictions always come from the serving version and are written to ``scores``. Whenever ``received_at`` passes
    the end of a period, a challenger is trained on ``history`` and the feed up to that point, excluding a holdout
    set of that period's ratings that no model has seen. The challenger is promoted if its holdout RMSE is lower.
    Predictions for users or items without a factor vector fall back to the mean rating, so coverage affects the
    result. ``contests`` logs each evaluation, and every version is retained under ``models/<version>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        period_seconds: int = RETRAINING_SECONDS,
        settings: AlsSettings = AlsSettings(),
        holdout_fraction: float = 0.25,
    ):
        if period_seconds < 1:
            raise ValueError(
                f"the time between retrainings must be positive, got {period_seconds}"
            )
        super().__init__(spark, output)
        self.history = filter_usable(history).select(*RATING_COLUMNS)
        self.period_seconds = period_seconds
        self.settings = settings
        self.held_out_share = holdout_fraction
        self.scores = self.log("scores", SCORE_SCHEMA)
        self.contests = self.log("contests", EVALUATION_SCHEMA)
        self._progress = self.snapshots("_periods")

    def start_from(self, model: FactorModel) -> None:
        """Save ``model`` as the initial serving version, unless one already exists."""
        if not self.store(FIRST_VERSION).table.exists():
            self.store(FIRST_VERSION).save(model)

    def store(self, version: int) -> ModelStore:
        return ModelStore(self.spark, f"{self.output.path}/models/{version}")

    def serving_version(self) -> int:
        periods = self.contests.batch_ids()
        return (
            self.contests.notes(periods[-1])["serving_version"]
            if periods
            else FIRST_VERSION
        )

    def finish(self) -> DataFrame:
        """Stop the job at the end of a replay, evaluate the final period, and return all evaluations."""
        self.stop()
        self._hold_contests(before_period=MAX_WATERMARK)
        return self.contests.read()

    def consumers(self, ratings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "scoring": foreach_batch(
                filter_usable(ratings).select(*RATING_COLUMNS), self._score
            ),
            "training": foreach_batch(
                ratings.select("received_at"), self._train, "received_at"
            ),
        }

    def _score(self, batch: MicroBatch) -> None:
        version = self.serving_version()
        scored_df = self.store(version).load().predict(batch.rows)
        self.scores.write(
            scored_df.withColumn("model_version", F.lit(version)), batch.id
        )

    def _train(self, batch: MicroBatch) -> None:
        period = batch.newest_second // self.period_seconds
        if period > get_watermark(self._progress.before(batch.id)):
            self._hold_contests(before_period=period)
            self._progress.write(None, batch.id, {"clock": period})

    def _hold_contests(self, before_period: int) -> None:
        """Evaluate a challenger for each pending period with holdout ratings, logging the period as the batch ID."""
        feed_df = with_split(
            filter_usable(self.accepted.read()), 1 - self.held_out_share
        )
        period_col = epoch_period("received_at", self.period_seconds)
        is_test = F.col("split") == "test"
        is_pending = (
            period_col > max(self.contests.batch_ids(), default=MIN_WATERMARK)
        ) & (period_col < before_period)
        for period, n_held_out in sorted(
            feed_df.filter(is_pending & is_test).groupBy(period_col).count().collect()
        ):
            is_holdout = (period_col == period) & is_test
            train_df = self.history.union(
                feed_df.filter((period_col <= period) & ~is_holdout).select(
                    *RATING_COLUMNS
                )
            )
            with scratch_scope():
                self._contest(
                    TrainingSet.of(train_df),
                    feed_df.filter(is_holdout).select(*RATING_COLUMNS),
                    n_held_out,
                    period,
                )

    def _contest(
        self,
        training_set: TrainingSet,
        holdout_df: DataFrame,
        n_held_out: int,
        period: int,
    ) -> None:
        version = self.serving_version()
        serving_model = self.store(version).load()
        challenger_model = training_set.fit(self.settings)
        mean_rating = training_set.rows.agg(F.zeroifnull(F.avg("rating"))).first()[0]

        def compute_rmse(model: FactorModel) -> float:
            return (
                model.predict(holdout_df)
                .fillna({"prediction": mean_rating})
                .agg(rmse())
                .first()[0]
            )

        serving_rmse, challenger_rmse = run_in_parallel(
            self.spark,
            [
                partial(compute_rmse, serving_model),
                partial(compute_rmse, challenger_model),
            ],
        )
        if promoted := challenger_rmse < serving_rmse:
            version += 1
            self.store(version).save(
                challenger_model, {"settings": asdict(self.settings)}
            )
        period_end = F.timestamp_seconds(F.lit((period + 1) * self.period_seconds))
        evaluation_row = (
            period_end,
            training_set.n_ratings,
            n_held_out,
            serving_rmse,
            challenger_rmse,
            promoted,
            version,
        )
        self.contests.write(
            create_literal_df(self.spark, [evaluation_row], EVALUATION_SCHEMA),
            period,
            {"serving_version": version},
        )
