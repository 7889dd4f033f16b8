"""Streaming jobs that ingest rating files and incrementally update item summaries and model error metrics."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.functions.clock import utc_date
from tastewatch.functions.numbers import is_finite
from tastewatch.operators.evaluation import squared_error
from tastewatch.operators.model import FactorModel
from tastewatch.operators.ratings import filter_usable
from tastewatch.sources.batches import OPENING_BATCH
from tastewatch.sources.tables import SCHEMAS
from tastewatch.sources.text import (
    IMPORTED_SCHEMA,
    REJECTED_SCHEMA,
    select_valid_ratings,
    parse_lines,
    select_rejected_lines,
)
from tastewatch.streaming.copies import deduplicate_stream
from tastewatch.streaming.job import MicroBatch, StreamJob, foreach_batch, upsert_writer
from tastewatch.workspace import run_in_parallel

FILE_STATS_SCHEMA = "file_name string, n_lines bigint, n_loaded bigint, total double"
ITEM_TOTALS_SCHEMA = "item_key string, num_ratings bigint, total double"
ITEM_SUMMARY_SCHEMA = (
    "item_key string, avg_rating double, num_ratings bigint, num_new bigint"
)
DAILY_TOTALS_SCHEMA = (
    "day date, n_ratings bigint, n_scored bigint, squares double, is_changed boolean"
)
DAILY_ERROR_SCHEMA = "day date, n_ratings bigint, n_scored bigint, rmse double"


def _sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


class RatingFileLoader(StreamJob):
    """Ingests lines from new text files into ``ratings`` or ``quarantine`` and records per-file counts."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ratings = self.log("ratings", IMPORTED_SCHEMA)
        self.quarantine = self.log("quarantine", REJECTED_SCHEMA)
        self.files = self.log("files", FILE_STATS_SCHEMA)

    def load_log(self) -> DataFrame:
        """Return per-file ingestion statistics, aggregated across batches since a large file may span several."""
        file_stats_df = (
            self.files.read()
            .groupBy("file_name")
            .agg(*_sum_columns("n_lines", "n_loaded", "total"))
        )
        return file_stats_df.selectExpr(
            "* EXCEPT (total)",
            "n_lines - n_loaded AS n_rejected",
            "try_divide(total, n_loaded) AS avg_rating",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"loader": foreach_batch(parse_lines(stream), self._process)}

    def _process(self, batch: MicroBatch) -> None:
        parsed_df = batch.rows
        valid_rating = F.when(F.isnull("reason"), F.col("rating"))
        file_stats_df = parsed_df.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count(valid_rating).alias("n_loaded"),
            F.sum(valid_rating).alias("total"),
        )
        outputs = {
            self.ratings: select_valid_ratings(parsed_df),
            self.quarantine: select_rejected_lines(parsed_df),
            self.files: file_stats_df,
        }
        run_in_parallel(
            self.spark,
            [partial(log.write, df, batch.id) for log, df in outputs.items()],
        )


class FeedJob(StreamJob):
    """Base class for rating feed jobs. Deduplicates ratings into ``accepted``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.accepted = self.log("accepted", SCHEMAS["new_ratings"])

    @abstractmethod
    def consumers(self, ratings_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers that consume the deduplicated rating stream, by query name."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        dedup_writer = deduplicate_stream(
            stream, self.accepted, ["rating_id"], "received_at"
        )
        return {"accepted": dedup_writer, **self.consumers(self.accepted.watch())}


class ItemSummaryJob(FeedJob):
    """Maintains each item's mean rating and count. Sums are held in Spark state, and changed items are upserted."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.past = self.log("past", ITEM_TOTALS_SCHEMA)
        self.items = self.log("items", ITEM_SUMMARY_SCHEMA, key=["item_key"])

    def start_from(self, ratings_df: DataFrame) -> None:
        """Initialize the summaries from historical ratings. Does nothing if already initialized."""
        self.past.write(
            self._singles(ratings_df)
            .groupBy("item_key")
            .agg(*_sum_columns("num_ratings", "total")),
            OPENING_BATCH,
        )
        self.items.write(
            self._summarised(self.past.read().withColumn("num_new", F.lit(0))),
            OPENING_BATCH,
        )

    def summaries(self) -> DataFrame:
        """Return each item's mean rating, total rating count and count of ratings from the feed."""
        return self.items.read()

    def consumers(self, ratings_df: DataFrame) -> dict[str, DataStreamWriter]:
        increments_df = self._singles(ratings_df).withColumn("num_new", F.lit(1))
        totals_df = increments_df.unionByName(
            self.past.watch().withColumn("num_new", F.lit(0))
        )
        return {"summaries": upsert_writer(self._summarised(totals_df), self.items)}

    @staticmethod
    def _singles(ratings_df: DataFrame) -> DataFrame:
        valid_df = ratings_df.filter(F.isnotnull("item_key") & is_finite("rating"))
        return valid_df.selectExpr("item_key", "1L AS num_ratings", "rating AS total")

    @staticmethod
    def _summarised(totals_df: DataFrame) -> DataFrame:
        avg_rating = F.sum("total") / F.sum("num_ratings")
        return totals_df.groupBy("item_key").agg(
            avg_rating.alias("avg_rating"), *_sum_columns("num_ratings", "num_new")
        )


class ModelErrorTracker(FeedJob):
    """Scores the feed with ``model`` and tracks RMSE by rating date. Late ratings update their original date."""

    def __init__(self, spark: SparkSession, output: str, model: FactorModel):
        super().__init__(spark, output)
        self.model = model
        self.totals = self.snapshots("day_totals", DAILY_TOTALS_SCHEMA)
        self.days = self.log("days", DAILY_ERROR_SCHEMA, key=["day"])

    def daily_errors(self) -> DataFrame:
        """Return each day's rating count, scored rating count and RMSE over the scored ratings."""
        return self.days.read()

    def consumers(self, ratings_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"errors": foreach_batch(filter_usable(ratings_df), self._process)}

    def _process(self, batch: MicroBatch) -> None:
        increments_df = self.model.predict(batch.rows).select(
            utc_date(F.coalesce("rated_at", "received_at")).alias("day"),
            F.lit(1).alias("n_ratings"),
            F.isnotnull("prediction").cast("int").alias("n_scored"),
            squared_error().alias("squares"),
            F.lit(True).alias("is_changed"),
        )
        combined_df = increments_df.unionByName(
            self.totals.before(batch.id).rows.withColumn("is_changed", F.lit(False))
        )
        sum_exprs = _sum_columns("n_ratings", "n_scored", "squares")
        self.totals.write(
            combined_df.groupBy("day").agg(
                *sum_exprs, F.max("is_changed").alias("is_changed")
            ),
            batch.id,
        )
        changed_df = self.totals.rows_of([batch.id]).filter("is_changed")
        rmse = F.sqrt(F.try_divide("squares", "n_scored"))
        self.days.write(
            changed_df.select("day", "n_ratings", "n_scored", rmse.alias("rmse")),
            batch.id,
        )
