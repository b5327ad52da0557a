"""Tests that compare query results on a small ratings dataset with hand-computed values.

The training ratings for movies A, B and C give the deviations A - B = 0.5 (two pairs), C - B = 0.5
(two pairs) and A - C = 3 (one pair), which yield the predictions below. Movie D and Eve have no training ratings.

            train            predicted        test
            A    B    C      A    B    C      A    C    D
    Ann     5    3    2      4    3    3
    Bob     3    4           4.5  2.5  3           4
    Cal          2    4      4    3.5  2.5    4
    Dee          3           3.5       3.5    2.5  4.5  5
    Eve                                       4
"""

from datetime import UTC, date, datetime
from hashlib import md5
from itertools import count
from math import log2, sqrt

import pytest

from stardelta.operators.evaluation.experiments import compare_history_caps
from stardelta.plans.inputs import load_standard_holdout
from stardelta.plans.registry import all_queries
from tests.support.compare import assert_same_rows
from tests.support.tables import timestamp_at, write_tables

A, B, C, D = 10, 20, 30, 40
TEST_FOLD = 4
# Ratings in fold 0 are timestamped in 2022; folds 1-4 are timestamped at the exact start of each quarter of 2023.
QUARTERS = [date(2023, month, 1) for month in (1, 4, 7, 10)]
FOLD_TIMES = [
    int(datetime(day.year, day.month, 1, tzinfo=UTC).timestamp())
    for day in (date(2022, 6, 1), *QUARTERS)
]
CANDIDATE_USER_IDS = count(1)


def make_user_with_folds(
    ratings: dict[int, tuple[float, int]],
) -> tuple[int, list[tuple]]:
    """Return a user ID that hashes each movie into its requested fold, plus the user's rating rows.

    ``ratings`` maps each movie ID to ``(rating, fold)``.
    """

    def compute_fold(user_id: int, movie: int) -> int:
        return (
            int(md5(f"{user_id}|{movie}|42".encode()).hexdigest()[:8], 16)
            % 10_000
            // 2_000
        )

    matching_id = next(
        candidate_id
        for candidate_id in CANDIDATE_USER_IDS
        if all(
            compute_fold(candidate_id, movie) == fold
            for movie, (_, fold) in ratings.items()
        )
    )
    return matching_id, [
        (matching_id, movie, rating, FOLD_TIMES[fold])
        for movie, (rating, fold) in ratings.items()
    ]


(ANN, BOB, CAL, DEE, EVE, FAY, GUS, HAL), ROWS = zip(
    make_user_with_folds({A: (5, 0), B: (3, 0), C: (2, 1)}),
    make_user_with_folds({A: (3, 0), B: (4, 2), C: (4, TEST_FOLD)}),
    make_user_with_folds({B: (2, 0), C: (4, 3), A: (4, TEST_FOLD)}),
    make_user_with_folds(
        {B: (3, 0), A: (2.5, TEST_FOLD), C: (4.5, TEST_FOLD), D: (5, TEST_FOLD)}
    ),
    make_user_with_folds({A: (4, TEST_FOLD)}),
    make_user_with_folds({A: (5, 0), B: (2, 0), C: (1, TEST_FOLD)}),
    make_user_with_folds({A: (5, 0), B: (3, TEST_FOLD)}),
    make_user_with_folds({B: (1, 0)}),
)
COLD_START_USER = -1
SPLIT_TABLES = {
    "ratings": [row for rows in ROWS[:5] for row in rows],
    "movies": [(A, "A", "Drama| WAR "), (B, "B", "Drama"), (C, "C", "drama|")],
    "viewers": [
        (ANN, "M", 30, timestamp_at()),
        (BOB, " f ", 25),
        (CAL, "F", 999),
        (COLD_START_USER,),
    ],
    "score_requests": [
        (request_id, 7, DEE, movie, timestamp_at())
        for request_id, movie in enumerate([C, A, A, B, D, None])
    ],
}
TRAINING_TABLES = SPLIT_TABLES | {
    "ratings": [
        *(row for row in SPLIT_TABLES["ratings"] if row[3] < FOLD_TIMES[TEST_FOLD]),
        (EVE, D, 1),
    ]
}
ERRORS = (6, 4, sqrt(3 / 4))
UNCOVERED = (1, 0, None)
COS_AB = 27 / sqrt(34 * 38)
COS_AC = 10 / sqrt(34 * 20)
COS_BC = 14 / sqrt(38 * 20)
EARLY, LATE = FOLD_TIMES[1] - 1, FOLD_TIMES[1]


def test_history_cap_keeps_latest_ratings_and_breaks_ties_by_lowest_movie_id(
    spark, tmp_path
):
    report_df = compare_history_caps(
        load_standard_holdout(spark, write_tables(tmp_path, **SPLIT_TABLES)), [2, 3]
    )
    assert_same_rows(report_df, [(2, 7, 6, 6, 4, sqrt(1.5 / 4)), (3, 8, 10, *ERRORS)])
