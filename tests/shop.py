"""Synthetic test datasets. All rows are generated, including the deliberately malformed lines and messages."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastewatch.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double",
}

# Two minutes before midnight UTC.
START_TIME = datetime(2025, 1, 14, 23, 58, tzinfo=UTC)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
# Keys that have hash collisions, differ only in case, padding or Unicode normalization, or sort differently in UTF-16.
EDGE_CASE_KEYS = (
    *("Aa", "BB", "", "ann", "Ann", "ann ", "007", "7"),
    *("caf\xe9", "cafe\u0301", "x\U0001f33f", "x\uff7e", "k" * 700),
)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Sequence], ddl_schema: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    return spark.createDataFrame(
        create_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_test_dataset(
    output_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write every table in ``TABLE_SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def deliver(source_dir: Path, rows: Iterable[Sequence], table_name: str) -> None:
    """Atomically add one Parquet file of rows to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, TABLE_SCHEMAS[table_name]), source_dir / ".draft"
    )
    (source_dir / ".draft").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def make_readings(
    latencies: Sequence[float], sensor: int = 1, step: float = 1.0, first_id: int = 0
) -> list[tuple]:
    """Generate one reading every ``step`` seconds, with no arrival delay."""
    return [
        (
            first_id + n,
            sensor,
            float(value),
            timestamp_at(n * step),
            timestamp_at(n * step),
        )
        for n, value in enumerate(latencies)
    ]


def make_latent_factor_ratings(
    n_users: int = 120, n_items: int = 60, filled: float = 0.5, seed: int = 1
) -> list[tuple]:
    """Generate ratings centred on 3 stars from two latent factors plus a little Gaussian noise."""
    rng = np.random.default_rng(seed)
    affinity = rng.normal(size=(n_users, 2)) @ rng.normal(scale=0.8, size=(2, n_items))
    ratings = 3 + affinity + rng.normal(scale=0.1, size=affinity.shape)
    pairs = np.argwhere(rng.random(affinity.shape) < filled)
    return [
        (n, f"u{user}", f"i{item}", float(ratings[user, item]), timestamp_at(n))
        for n, (user, item) in enumerate(pairs)
    ]


def make_edge_case_dataset() -> dict[str, list[tuple]]:
    """Generate a dataset with nulls, ties, duplicates, hot keys and boundary values for each rule."""
    rng = Random(7)
    users = [*EDGE_CASE_KEYS, *(f"u{n}" for n in range(40))]
    items = [*EDGE_CASE_KEYS, *(f"i{n}" for n in range(110))]
    readings = _make_edge_case_readings(rng)
    return {
        "rating_lines": _make_edge_case_lines(rng),
        "ratings": _make_edge_case_ratings(rng, users, items),
        "new_ratings": _make_edge_case_feed(rng, users, items),
        "user_factors": _make_edge_case_factors(rng, ["guest", *users[4:]], n_copies=3),
        "item_factors": _make_edge_case_factors(rng, items[2:], n_copies=70),
        "sensor_readings": readings,
        "sensor_messages": _make_edge_case_messages(rng, readings),
        "orders": [(order, None if order == 5 else order % 7) for order in range(20)],
        "lineitem": [
            (
                rng.choice([0, rng.randrange(22)]),
                n,
                rng.choice([None, *range(30)]),
                quantity,
            )
            for n, quantity in enumerate(
                [*NON_FINITE_VALUES, *(float(rng.randint(2, 12)) for _ in range(150))]
            )
        ],
    }


def _generate_rating(rng: Random) -> float | None:
    return (
        rng.choice([*NON_FINITE_VALUES, -0.0, 0.0, 9.5])
        if rng.random() < 0.05
        else rng.randint(2, 10) / 2
    )


def _make_edge_case_ratings(
    rng: Random, users: list[str], items: list[str]
) -> list[tuple]:
    ratings = [
        (
            rng.choice([None, *users]),
            rng.choice([None, *items[:45]]),
            _generate_rating(rng),
        )
        for _ in range(900)
    ]
    ratings += [("guest", item, _generate_rating(rng)) for item in items[:-3] * 3]
    ratings += [("guest", items[0], 5.0)] * 120
    ratings += [
        (f"chain{n + offset}", f"link{n}", 3.0) for n in range(40) for offset in (0, 1)
    ]
    ratings += [("hermit", "hermit", 1.0), ("undecided", "unloved", math.nan)]
    return [
        (
            3 * n,
            *row,
            rng.choice([None, timestamp_at(0), timestamp_at(-86_400 * (n % 70))]),
        )
        for n, row in enumerate(ratings)
    ]


def _make_edge_case_feed(
    rng: Random, users: list[str], items: list[str]
) -> list[tuple]:
    pairs = [
        (rng.choice([None, "newcomer", *users]), rng.choice([None, "novelty", *items]))
        for _ in range(300)
    ]
    pairs += [("guest", item) for item in items[-3:] + items[:1] * 60] + [
        ("newcomer", "novelty")
    ]
    feed = [
        (
            n,
            *pair,
            _generate_rating(rng),
            rng.choice(
                [None, timestamp_at(0), timestamp_at(-9e6), timestamp_at(n * 900)]
            ),
            timestamp_at(n // 3 * 2_700),
        )
        for n, pair in enumerate(pairs)
    ]
    return feed + feed[::7] + feed[:1] * 50


def _make_edge_case_factors(rng: Random, keys: list[str], n_copies: int) -> list[tuple]:
    vectors = [[rng.randint(-8, 8) / 4 for _ in range(10)] for _ in keys]
    vectors[:3] = [[0.0] * 10, [-0.0] * 10, [3 * value for value in vectors[-1]]]
    vectors[3:9] = [[8.0, float(step), *[0.0] * 8] for step in range(6)]
    vectors[-n_copies:] = vectors[-1:] * n_copies
    return list(zip(rng.sample(range(-50, 2**40), len(keys)), keys, vectors))


def _make_edge_case_lines(rng: Random) -> list[tuple]:
    lines = [
        *(
            "",
            " ",
            "::",
            "::::",
            ":::",
            "a",
            "a::b",
            "a::b::",
            "a::b:: ",
            "a::b::3::",
            "a::b::3::::",
            "a::b::3:::",
        ),
        *(
            "a::b::3::4",
            "a::b::3:: ",
            "a:::b::3",
            "::::3",
            "a::::3",
            "user::item::rating",
            "a,b,3",
            "a\tb\t3",
        ),
        *(
            f"a::b::{rating}"
            for rating in (
                "NaN",
                "Infinity",
                "3,5",
                "1e999",
                "1e-999",
                "0x10",
                "3d",
                "\uff14",
                "3\t",
            )
        ),
        *(
            f"a::b::{rating}"
            for rating in (
                " 4 ",
                "+4.",
                "-.5",
                ".",
                "1E2",
                "1e",
                "-0",
                "9" * 400,
                "1_0",
            )
        ),
        *(f"{key}::{key}::2.5" for key in (*EDGE_CASE_KEYS, "\ufeffmarked")),
    ]
    file_names = (
        "plain.txt",
        "with space+plus%20.txt",
        "_hidden",
        "sub/dir=1:a*[b].txt",
        "caf\xe9.txt.gz",
        "",
    )
    return [(rng.choice(file_names), line) for line in lines * 2] + [("blank.txt", "")]


def _make_edge_case_readings(rng: Random) -> list[tuple]:
    events = []
    for sensor, step in ((1, 0.25), (2, 1.0), (7, 1.0), (-3, 1.5), (None, 9.0)):
        for n in range(int(200 / step)):
            second = n * step
            in_burst = any(start <= second < start + 8 for start in (60, 78, 116, 193))
            latency = rng.gauss(10, 1) + (
                second * rng.uniform(1, 1.2) if in_burst else 0
            )
            delay = (
                rng.choice([0, 0, 0, 0.5, 2, 10, -10])
                if n % 11
                else rng.choice([10.000001, 60, -60, 61])
            )
            events.append(
                (
                    sensor,
                    rng.choice(NON_FINITE_VALUES) if n % 41 == 5 else latency,
                    second,
                    second + delay,
                )
            )
    events += [(3, 0.1, second, second) for second in range(30)]
    events += [(4, rng.gauss(5, 2), 100, 100) for _ in range(150)]
    events += [
        (5, 1.0 + second, second, second)
        for second in (0, 10, 20.000001, 50.000001, 80.000002, 140.000002)
    ]
    events += [(6, 30_000.0, 7, 7)] + events[::17]
    rng.shuffle(events)
    return [
        (
            2 * n,
            sensor,
            latency,
            None if n % 97 == 0 else timestamp_at(event_time),
            timestamp_at(arrival_time),
        )
        for n, (sensor, latency, event_time, arrival_time) in enumerate(events)
    ]


def _make_edge_case_messages(rng: Random, readings: list[tuple]) -> list[tuple]:
    keys = (
        None,
        "",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "0000000000007",
        "7.0",
        "web-1",
        "2147483647",
        "2147483648",
        "\u0667",
    )
    values = (
        None,
        "",
        " 9.5 ",
        "NaN",
        "9ms",
        "9,5",
        "1e999",
        '{"latency": 9}',
        "9\n",
        "failed\n  twice",
        "-1E-1",
    )
    records = [
        (str(sensor), str(latency), event_time or arrival_time)
        for _, sensor, latency, event_time, arrival_time in readings
    ]
    records += (
        [(key, "10", timestamp_at(30)) for key in keys]
        + [("2", value, timestamp_at(31)) for value in values]
        + [("?", "?", timestamp_at(900))]
    )
    offsets = {("a", 0): -70, ("a", 1): 3_000_000_000, ("A", 0): 0}
    messages = [(63, "lonely", 0, "x", "1", timestamp_at(0))]
    for key, value, append_time in sorted(records, key=lambda record: record[2]):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 65])
        messages.append((offsets[partition], *partition, key, value, append_time))
    return messages
