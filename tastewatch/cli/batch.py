"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tastewatch.cli import options
from tastewatch.cli.options import (
    ALS_OPTIONS,
    INPUT_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    COLUMN_OPTIONS,
    ALERT_RULE_OPTIONS,
    TEXT_INPUT_OPTIONS,
    TOPIC_OPTIONS,
    Command,
    Options,
)
from tastewatch.operators.clustering import N_CLUSTERS
from tastewatch.operators.matching import APPROXIMATE, EXACT
from tastewatch.operators.ratings import SIDES
from tastewatch.operators.recommend import LIST_LENGTH, most_similar
from tastewatch.operators.splits import N_FOLDS
from tastewatch.operators.training import AlsSettings, TrainingSet
from tastewatch.operators.tuning import (
    FITS_AT_ONCE,
    RANKS,
    REGULARISATIONS,
    settings_grid,
)
from tastewatch.operators.vector_index import Vectors
from tastewatch.plans import end_to_end, latencies, ratings, recommender
from tastewatch.queries.catalogue import QUERIES
from tastewatch.sources.external import Connector
from tastewatch.sources.store import Table
from tastewatch.sources.topics import MESSAGES_PER_BATCH
from tastewatch.streaming.board import query_monitor

ROWS_OPTIONS: Options = options.number("--rows", 20, "how many rows to print")
BUCKET_OPTIONS: Options = options.number(
    "--bucket-width", ratings.BUCKET_WIDTH, "the width of a histogram's buckets"
)
CROSS_VALIDATION_OPTIONS: Options = {
    **options.number("--folds", N_FOLDS, "the number of cross-validation folds"),
    **options.number("--fits-at-once", FITS_AT_ONCE, "how many fits run side by side"),
}
ID_OPTIONS: Options = {
    "--ids": {
        "choices": ("dense", "hashed", "given"),
        "default": "dense",
        "help": "number the keys, hash them unless some collide, or take integer columns as they are",
    }
}
CLUSTER_OPTIONS: Options = options.number(
    "--clusters", N_CLUSTERS, "the number of clusters"
)
GRID_OPTIONS: Options = {
    "--ranks": {
        "type": int,
        "nargs": "+",
        "default": RANKS,
        "help": "vector lengths to try",
    },
    "--regs": {
        "type": float,
        "nargs": "+",
        "default": REGULARISATIONS,
        "help": "regularisations to try",
    },
    "--iterations": {
        "type": int,
        "nargs": "+",
        "default": [AlsSettings.iterations],
        "help": "iterations to try",
    },
}
TOP_K_OPTIONS: Options = {
    **options.number("--length", LIST_LENGTH, "entries per list"),
    **options.number(
        "--pruning",
        EXACT,
        f"{EXACT} is exact; {APPROXIMATE} is quicker and misses a few matches",
    ),
}
SEEN_OPTIONS: Options = {
    "--seen": {"help": "a table of user_key and item_key pairs to leave out"}
}
SIDE_OPTIONS: Options = {"side": {"choices": SIDES}}
DESTINATION_OPTIONS: Options = {
    "destination": {
        "nargs": "?",
        "help": "a path or catalog table, where the format needs one",
    },
    "--to-format": {
        "default": Connector.format,
        "help": "the Spark data source to write with, such as jdbc",
    },
    **options.key_value_option("--to-option", "an option of that data source"),
}
APPEND_OPTIONS: Options = {
    "--append": {
        "action": "store_true",
        "help": "add to the destination instead of replacing it",
    }
}
SIMULATION_OPTIONS: Options = {
    "--lags": {
        "type": int,
        "nargs": "+",
        "default": [0, 0],
        "help": "per partition, the seconds that it lags",
    },
    **options.number(
        "--messages-per-batch",
        MESSAGES_PER_BATCH,
        "about how many messages a batch takes",
    ),
}
MONITOR_SQL_OPTIONS: Options = {
    "monitor": {"help": "the output folder of a monitor, which may be running"},
    "sql": {"help": "a statement on the views sensor_data, alerts and status_board"},
}
QUERY_OPTIONS: Options = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "tables": {"help": "the folder that holds the shop's tables"},
    "--output": {"help": "write the result to this table instead of printing it"},
}


def _build_param_grid(args: Namespace) -> tuple[AlsSettings, ...]:
    return settings_grid(args.ranks, args.regs, args.iterations)


def _load_training_set(
    spark: SparkSession, args: Namespace, hashed: bool = False
) -> TrainingSet:
    return TrainingSet.of(
        options.get_rating_columns(args).select(options.read_input_table(spark, args)),
        hashed,
    )


def import_text(spark: SparkSession, args: Namespace) -> None:
    """Load rating text files into a typed table and quarantine bad lines."""
    ratings.import_text(spark, args.input, args.output).read().show(args.rows)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile a ratings table: schema, statistics, per-key summaries and histograms."""
    ratings_df = options.read_input_table(spark, args)
    histograms = ratings.explore(
        ratings_df, args.output, options.get_rating_columns(args), args.bucket_width
    ).read()
    for side in SIDES:
        histograms.filter(histograms["side"] == side).orderBy("bucket").select(
            "side", "label", "n_keys"
        ).show(args.rows)


def train(spark: SparkSession, args: Namespace) -> None:
    """Select recommender hyperparameters by cross-validation and evaluate them on a hold-out set."""
    result = recommender.tune(
        _load_training_set(spark, args),
        args.output,
        _build_param_grid(args),
        args.folds,
        args.fits_at_once,
    )
    print(
        f"rank {result.best.rank}, regularisation {result.best.reg}: hold-out RMSE {result.test_rmse}"
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate recommender hyperparameters on all ratings, then fit and save the best model."""
    training_set = _load_training_set(spark, args)
    leaderboard = recommender.tune_and_export(
        training_set,
        args.output,
        _build_param_grid(args),
        args.folds,
        args.fits_at_once,
    )
    leaderboard.read().orderBy("mean_rmse").show(args.rows)


def export_model(spark: SparkSession, args: Namespace) -> None:
    """Train on all ratings and save the factor vectors with their ID mappings."""
    settings = options.settings(args)
    if args.ids == "given":
        recommender.export_on_ids(
            options.read_input_table(spark, args),
            args.output,
            options.get_rating_columns(args),
            settings,
        )
    else:
        recommender.export(
            _load_training_set(spark, args, hashed=args.ids == "hashed"),
            args.output,
            settings,
        )


def export_serving(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model and its recommendations to a catalog database or directory, replacing the last export."""
    if not args.destination:
        raise ValueError("name a database or a folder as the destination")
    connector = Connector(args.to_format, dict(args.to_option))
    recommender.export_for_serving(
        options.load_model(spark, args), connector, args.destination
    )


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Write the top-k recommendations for each user from a saved model."""
    recommendations = recommender.RecommendationLists(
        spark, args.output, args.length, args.pruning
    )
    recommendations.publish(
        options.load_model(spark, args),
        Connector().read(spark, args.seen) if args.seen else None,
    )


def similar(spark: SparkSession, args: Namespace) -> None:
    """Write the nearest neighbours of each user or item in a saved model."""
    vectors = Vectors.of(options.load_model(spark, args), args.side)
    key_col = f"{args.side}_key"
    Table(spark, args.output, [key_col]).replace(
        most_similar(vectors, key_col, args.length, args.pruning)
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the users or items of a saved model."""
    recommender.segment(
        Vectors.of(options.load_model(spark, args), args.side),
        args.output,
        args.clusters,
    )


def recommend_from_text(spark: SparkSession, args: Namespace) -> None:
    """Build a tuned model and recommendations from rating text files; resumes after an interruption."""
    recommendations = end_to_end.recommend_from_text(
        spark, args.input, args.output, _build_param_grid(args)
    )
    recommendations.read().show(args.rows)


def publish_messages(spark: SparkSession, args: Namespace) -> None:
    """Publish recorded latencies to a topic and write records that cannot be encoded to the output."""
    latencies.publish_readings(
        options.read_input_table(spark, args), options.topics(args), args.output
    )


def backfill_alerts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the alert table from recorded latencies."""
    latencies.backfill_alerts(
        options.read_input_table(spark, args), args.output, options.rule(args)
    )


def notify(spark: SparkSession, args: Namespace) -> None:
    """Replay recorded latencies through a topic and the monitor to fill an outbox; resumes after an interruption."""
    readings = options.read_input_table(spark, args)
    rule = options.rule(args)
    latencies.notify_from_readings(
        readings, args.output, rule, args.lags, args.messages_per_batch
    )


def ask(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on a monitor's dashboard rows, alerts and status board."""
    query_monitor(spark, args.monitor, args.sql).show(args.rows, truncate=False)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the schema and the first rows of a table."""
    df = options.read_input_table(spark, args)
    df.printSchema()
    df.show(args.rows)


def copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a table, such as a model or its recommendations, to plain files, the catalog or an external store."""
    connector = Connector(args.to_format, dict(args.to_option))
    (connector.append if args.append else connector.replace)(
        options.read_input_table(spark, args), args.destination
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the shop's tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(args.rows)


COMMANDS = (
    Command("import", import_text, TEXT_INPUT_OPTIONS | OUTPUT_OPTIONS | ROWS_OPTIONS),
    Command(
        "explore",
        explore,
        INPUT_OPTIONS | OUTPUT_OPTIONS | COLUMN_OPTIONS | BUCKET_OPTIONS | ROWS_OPTIONS,
    ),
    Command(
        "train",
        train,
        INPUT_OPTIONS
        | OUTPUT_OPTIONS
        | COLUMN_OPTIONS
        | GRID_OPTIONS
        | CROSS_VALIDATION_OPTIONS,
    ),
    Command(
        "tune",
        tune,
        INPUT_OPTIONS
        | OUTPUT_OPTIONS
        | COLUMN_OPTIONS
        | GRID_OPTIONS
        | CROSS_VALIDATION_OPTIONS
        | ROWS_OPTIONS,
    ),
    Command(
        "export-model",
        export_model,
        INPUT_OPTIONS | OUTPUT_OPTIONS | COLUMN_OPTIONS | ALS_OPTIONS | ID_OPTIONS,
    ),
    Command("export-serving", export_serving, DESTINATION_OPTIONS | MODEL_OPTIONS),
    Command(
        "recommend",
        recommend,
        OUTPUT_OPTIONS | MODEL_OPTIONS | TOP_K_OPTIONS | SEEN_OPTIONS,
    ),
    Command(
        "similar",
        similar,
        SIDE_OPTIONS | OUTPUT_OPTIONS | MODEL_OPTIONS | TOP_K_OPTIONS,
    ),
    Command(
        "cluster",
        cluster,
        SIDE_OPTIONS | OUTPUT_OPTIONS | MODEL_OPTIONS | CLUSTER_OPTIONS,
    ),
    Command(
        "end-to-end",
        recommend_from_text,
        TEXT_INPUT_OPTIONS | OUTPUT_OPTIONS | GRID_OPTIONS | ROWS_OPTIONS,
    ),
    Command(
        "publish-messages",
        publish_messages,
        INPUT_OPTIONS | OUTPUT_OPTIONS | TOPIC_OPTIONS,
    ),
    Command(
        "backfill-alerts",
        backfill_alerts,
        INPUT_OPTIONS | OUTPUT_OPTIONS | ALERT_RULE_OPTIONS,
    ),
    Command(
        "notify",
        notify,
        INPUT_OPTIONS | OUTPUT_OPTIONS | ALERT_RULE_OPTIONS | SIMULATION_OPTIONS,
    ),
    Command("ask", ask, MONITOR_SQL_OPTIONS | ROWS_OPTIONS),
    Command("show", show, INPUT_OPTIONS | ROWS_OPTIONS),
    Command("copy", copy, INPUT_OPTIONS | DESTINATION_OPTIONS | APPEND_OPTIONS),
    Command("query", query, QUERY_OPTIONS | ROWS_OPTIONS),
)
