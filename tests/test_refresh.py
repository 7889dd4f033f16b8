from tastewatch.operators.model import FactorModel
from tastewatch.queries import streams
from tastewatch.streaming.refresh import ModelRefresher
from tests.shop import (
    timestamp_at,
    deliver,
    create_df,
    make_latent_factor_ratings,
    write_test_dataset,
)

RATINGS = make_latent_factor_ratings()
STALE_FACTORS = {"user_factors": [(0, "u0", [1.0])], "item_factors": [(0, "i0", [9.0])]}


def make_per_minute_refresher(spark, output_dir, settings):
    refresher = ModelRefresher(
        spark,
        output_dir,
        create_df(spark, RATINGS, "ratings").filter("rating_id % 8 > 2"),
        60,
        settings,
    )
    refresher.start_from(
        FactorModel.of(
            *(create_df(spark, rows, name) for name, rows in STALE_FACTORS.items())
        )
    )
    return refresher


def test_stream_refresh_replaces_stale_model_with_more_accurate_model(spark, tmp_path):
    new_ratings = [(*row, timestamp_at(row[0] % 3 * 86_400)) for row in RATINGS[::4]]
    tables = {
        "ratings": [row for row in RATINGS if row[0] % 4]
        + [(-1, None, "i0", 3.0, None)],
        "new_ratings": new_ratings
        + new_ratings[::3]
        + [(-2, "u0", "i0", None, None, timestamp_at(0))],
    }
    first_refresh, last_refresh = sorted(
        streams.stream_model_refresh(
            spark, write_test_dataset(tmp_path, tables | STALE_FACTORS)
        ).collect()
    )
    assert (
        first_refresh.promoted
        and first_refresh.challenger_rmse < 0.5 * first_refresh.serving_rmse
    )
    assert last_refresh.n_trained + last_refresh.n_held_out == len(RATINGS)
