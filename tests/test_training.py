"""Test the recommender using holdout accuracy and a NumPy reference for its least-squares steps."""

import math
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from tastewatch.operators.model import FactorModel
from tastewatch.queries.ratings_sql import IMPORT_RATINGS
from tastewatch.queries.recommendations import text_to_recommendations
from tastewatch.sources.store import Table
from tests.compare import rows_of, run_sql
from tests.shop import (
    timestamp_at,
    create_df,
    make_latent_factor_ratings,
    write_test_dataset,
)

ALL_RATINGS = make_latent_factor_ratings()
HISTORICAL_RATINGS = [row for row in ALL_RATINGS if row[0] % 10] + [
    (-1, "hermit", "rarity", 2.0, None),
    (-2, "", "i1", 3.0, None),
]
INVALID_RATINGS = [
    (-3, None, "i1", 3.0, None),
    (-4, "u1", "unloved", math.nan, None),
    (-5, "u1", "i1", math.inf, None),
]
HOLDOUT_RATINGS = [(*row, timestamp_at(0)) for row in ALL_RATINGS[::10]]
COLD_START_RATINGS = [
    (-1, "new", "i1", 4.0, None, timestamp_at(0)),
    (-2, "u1", "unloved", None, None, timestamp_at(0)),
    (-3, "new", "novelty", 4.0, None, timestamp_at(0)),
    (-4, None, "i1", 4.0, None, timestamp_at(0)),
]
RATING_STDDEV = pstdev(row[3] for row in HISTORICAL_RATINGS)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    tables = {
        "ratings": HISTORICAL_RATINGS + INVALID_RATINGS,
        "new_ratings": HOLDOUT_RATINGS + HOLDOUT_RATINGS[:5] + COLD_START_RATINGS,
    }
    return write_test_dataset(tmp_path_factory.mktemp("tastes"), tables)


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def solve_least_squares(observations, reg=0.1):
    """Solve ridge regression using the augmented system rather than the normal equations the library aggregates."""
    features, ratings = (np.array(column, dtype=float) for column in zip(*observations))
    penalty = math.sqrt(reg * len(ratings)) * np.eye(features.shape[1])
    return np.linalg.lstsq(
        np.vstack([features, penalty]), np.append(ratings, np.zeros(len(penalty)))
    )[0]


def assert_factors_match_least_squares(factor_rows, ratings):
    vectors = {
        (row.side, row.entity_key): np.array(row.features) for row in factor_rows
    }
    assert set(vectors) == {
        key for _, user, item, *_ in ratings for key in (("user", user), ("item", item))
    }
    errors = (
        vectors["user", user] @ vectors["item", item] - rating
        for _, user, item, rating, _ in ratings
    )
    assert root_mean_square(errors) <= 0.6 * RATING_STDDEV
    observations_by_user = defaultdict(list)
    for _, user, item, rating, _ in ratings:
        observations_by_user[user].append((vectors["item", item], rating))
    for user, observations in observations_by_user.items():
        assert vectors["user", user] == pytest.approx(
            solve_least_squares(observations), abs=1e-4
        )


def test_rejects_factor_vectors_of_different_lengths(spark):
    user_factors_df = create_df(spark, [(1, "ann", [1.0, 2.0])], "user_factors")
    item_factors_df = create_df(spark, [(1, "tea", [1.0])], "item_factors")
    with pytest.raises(ValueError, match="1 to 2"):
        FactorModel.of(user_factors_df, item_factors_df)


def test_edge_case_text_yields_ten_ranked_recommendations_per_user(spark, awkward_dir):
    recommendations_by_user = defaultdict(list)
    for user, position, item, score in sorted(
        rows_of(text_to_recommendations(spark, awkward_dir))
    ):
        recommendations_by_user[user].append((position, item, score))
    users, items, _ = map(set, zip(*rows_of(run_sql(awkward_dir, IMPORT_RATINGS))))
    assert set(recommendations_by_user) == users
    for positions, recommended_items, scores in (
        zip(*entries) for entries in recommendations_by_user.values()
    ):
        assert (
            positions == tuple(range(1, 11))
            and len(items.intersection(recommended_items)) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
