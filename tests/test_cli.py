import os
import signal
from threading import Thread

import pytest

from tastewatch.cli import main
from tastewatch.sources.external import Connector
from tastewatch.sources.store import Table
from tastewatch.streaming.ratings import RatingFileLoader
from tests.compare import assert_same_rows, wait_until
from tests.shop import timestamp_at, deliver, make_latent_factor_ratings, make_readings

RATINGS = make_latent_factor_ratings(12, 8, filled=1)


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Create a directory with raw rating text, the imported ratings table and a model trained on it."""
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "text").mkdir()
    lines = (f"{user}::{item}::{rating:.0f}" for _, user, item, rating, _ in RATINGS)
    (base_dir / "text" / "all.txt").write_text("\n".join(lines))
    run("import", base_dir / "text", base_dir)
    run(
        "export-model",
        base_dir / "ratings",
        base_dir / "model",
        "--rank",
        2,
        "--iterations",
        2,
    )
    return base_dir


def test_explore_prints_histogram_for_imported_table(shop, tmp_path, capsys):
    run("explore", shop / "ratings", tmp_path, "--bucket-width", 1)
    assert "3.0 - 4.0" in capsys.readouterr().out


def test_saved_model_produces_recommendations_neighbours_and_clusters(
    spark, shop, tmp_path
):
    run("recommend", tmp_path / "lists", "--model", shop / "model", "--length", 3)
    run(
        "similar",
        "item",
        tmp_path / "similar",
        "--model",
        shop / "model",
        "--length",
        2,
    )
    run("cluster", "user", tmp_path, "--model", shop / "model", "--clusters", 4)
    row_counts = {
        name: Table(spark, tmp_path / name).read().count()
        for name in ("lists", "similar", "centres", "members")
    }
    assert row_counts == {
        "lists": 12 * 3,
        "similar": 8 * 2,
        "centres": 4,
        "members": 12,
    }


def test_export_serving_writes_plain_parquet(spark, shop, tmp_path):
    run("export-serving", tmp_path, "--model", shop / "model")
    row_counts = {
        table_dir.name: spark.read.parquet(str(table_dir)).count()
        for table_dir in tmp_path.iterdir()
    }
    assert row_counts == {"user_vectors": 12, "item_vectors": 8, "top_items": 12}


def test_copy_converts_saved_model_to_orc(spark, shop, tmp_path):
    run(
        "copy",
        shop / "model",
        tmp_path / "orc",
        "--to-format",
        "orc",
        "--to-option",
        "compression=zlib",
    )
    assert_same_rows(
        spark.read.orc(str(tmp_path / "orc")).drop("table_version"),
        Table(spark, shop / "model").read(),
    )


def test_copy_and_show_support_catalog_tables(spark, shop, capsys):
    for _ in range(2):
        run("copy", shop / "ratings", "copied_ratings", "--to-format", "table")
    assert_same_rows(
        spark.table("copied_ratings"), Table(spark, shop / "ratings").read()
    )
    run("show", "copied_ratings", "--format", "table", "--rows", 2)
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_watch_model_replays_recorded_feed(spark, shop, tmp_path):
    deliver(
        tmp_path / "feed",
        [(*row, timestamp_at(-row[0])) for row in RATINGS],
        "new_ratings",
    )
    run(
        "watch-model",
        tmp_path / "feed",
        tmp_path,
        "--model",
        shop / "model",
        "--replay",
    )
    assert_same_rows(
        Connector().read(spark, tmp_path / "days").select("n_ratings", "n_scored"),
        [(96, 96)],
    )


def test_monitor_consumes_published_messages(spark, tmp_path, capsys):
    deliver(
        tmp_path / "readings", make_readings([5.0] * 40, sensor=3), "sensor_readings"
    )
    topic_args = ("--topics", "sensor", "--folder", tmp_path / "log")
    run("publish-messages", tmp_path / "readings", tmp_path / "aside", *topic_args)
    run("monitor", tmp_path / "monitor", *topic_args, "--threshold", 9, "--once")
    alerts = Connector().read(spark, tmp_path / "monitor" / "alerts").collect()
    assert len(alerts) == 19 and {
        (alert.sensor, alert.n_abnormal) for alert in alerts
    } == {(3, 10)}
    run(
        "ask",
        tmp_path / "monitor",
        "SELECT concat(count_if(alerting), ' alerting seconds') FROM status_board",
    )
    assert "20 alerting seconds" in capsys.readouterr().out


def test_sigint_stops_streaming_command_gracefully(spark, shop, tmp_path):
    ratings_table = RatingFileLoader(spark, tmp_path).ratings

    def interrupt_after_first_batch():
        try:
            wait_until(ratings_table.batch_ids)
        finally:
            os.kill(os.getpid(), signal.SIGINT)

    Thread(target=interrupt_after_first_batch).start()
    run("watch-files", shop / "text", tmp_path)
    assert not spark.streams.active and ratings_table.read().count() == len(RATINGS)


def test_query_prints_results(spark, awkward_dir, capsys):
    run("query", "hash_collision_check", awkward_dir)
    assert "n_collisions" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "options", "message"),
    [
        ("monitor", ("--topics", "sensor"), "give either brokers or a folder"),
        (
            "recommend",
            ("--model", "no-such-model"),
            "nothing has been written to no-such-model",
        ),
        ("show", ("--option", "header"), "expected NAME=VALUE"),
    ],
)
def test_invalid_options_exit_with_error_message(
    spark, tmp_path, capsys, command, options, message
):
    with pytest.raises(SystemExit):
        run(command, tmp_path, *options)
    assert message in capsys.readouterr().err
