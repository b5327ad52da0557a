"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

from datetime import timedelta
from random import Random

from tests.support.tables import timestamp_at

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
USERS = [*range(1, 41), 0, -7, 2**53 + 1, LARGEST_ID, SMALLEST_ID]
MOVIES = [*range(10, 310, 10), 0, -3, 2**53 + 1, LARGEST_ID, SMALLEST_ID]
HOT_USER, HOT_MOVIE = 2, 10
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.25, 3.5, 4.0, 4.5, 5.0]
INVALID_RATINGS = [None, float("nan"), float("inf"), 0.0, -1.0, 5.5]
START_OF_2023, DAY = 1_672_531_200, 86_400

TITLES = [
    "Amélie (2001)",
    'The "Best", Part 2',
    " padded ",
    None,
    "",
    "Twin",
    "Twin",
    "A: B",
    "long " * 500,
]
GENRES = [
    "Drama",
    "Drama|Comedy",
    " COMEDY |comedy|",
    None,
    "",
    "|",
    "Sci-Fi|Drama|War",
]
MALFORMED_RATING_FIELDS = [
    [""],
    ["   "],
    ["1"],
    ["1", "20"],
    ["u7", "20", "4", "5"],
    ["1", "", "4", "5"],
    ["1", "20", "NaN", "5"],
    ["1", "20", "4d", "5"],
    ["1", "20", "1e999", "5"],
    ["1", "20", "99", "5"],
    ["1.0", "20", "4", "5"],
    ["9223372036854775808", "20", "4", "5"],
    [" +003 ", "020 ", " 4.", "yesterday"],
    ["3", "30", ".5e1", "5", "surplus", "x" * 5_000],
    ["3", "40", "3"],
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        "ratings": _ratings(rng),
        "movies": [
            (movie_id, rng.choice(TITLES), rng.choice(GENRES))
            for movie_id in [*MOVIES[:4], *MOVIES[6:], 999]
        ],
        "viewers": _generate_viewers(rng),
        "rating_feed": _generate_feed_events(rng),
        "score_requests": _generate_requests(rng),
        "rating_dat_lines": _generate_rating_lines(
            rng, "dat", "::", [], ["1,20,4,5", "1:::20::4"]
        ),
        "rating_csv_lines": _generate_rating_lines(
            rng, "csv", ",", ["userId,movieId,rating,timestamp"], ['"4","20","2.5"']
        ),
        "movie_dat_lines": [
            (line_id, line.encode("latin-1"))
            for line_id, line in enumerate(_movie_dat_lines())
        ],
        "movie_csv_lines": list(enumerate(_movie_csv_lines())),
    }


def _ratings(rng: Random) -> list[tuple]:
    def make_rating(
        user_id: int | None, movie_id: int | None, rating_choices: list = VALID_RATINGS
    ) -> tuple:
        typical_timestamp = START_OF_2023 + rng.randrange(-400, 400) * DAY
        return (
            user_id,
            movie_id,
            rng.choice(rating_choices),
            rng.choice([*[typical_timestamp] * 12, START_OF_2023, 0, -5, None]),
        )

    rows = [make_rating(rng.choice(USERS), rng.choice(MOVIES)) for _ in range(260)]
    rows += [make_rating(HOT_USER, rng.choice(MOVIES)) for _ in range(200)]
    rows += [make_rating(rng.choice(USERS), HOT_MOVIE) for _ in range(200)]
    rows += [
        make_rating(user_id, movie_id)
        for user_id in (101, 102, 103)
        for movie_id in (501, 502, 503)
    ]
    rows += [make_rating(user_id, 500 + user_id) for user_id in range(110, 120)]
    rows += [
        make_rating(None, 20),
        make_rating(1, None),
        *(make_rating(1, 20, [rating]) for rating in INVALID_RATINGS),
    ]
    return rows + rng.sample(rows, 30)


def _generate_viewers(rng: Random) -> list[tuple]:
    genders = ["F", "M", "X", " f ", "", "other", None]
    ages = [9, 10, 19, 35, 99, 100, -1, None]
    return [
        (
            user_id,
            rng.choice(genders),
            rng.choice(ages),
            timestamp_at(days=3) if user_id in (HOT_USER, 5, 101, 901) else None,
        )
        for user_id in [*USERS[:30], *USERS[35:], 101, 102, 110, 900, 901]
    ]


def _generate_feed_events(rng: Random) -> list[tuple]:
    change_kinds = [*["rate"] * 12, *["withdraw"] * 3, "dismiss", "RATE", None]
    rows = []
    for event_id in rng.sample(range(1_000), 300):
        arrived_at = timestamp_at(
            hours=12 * rng.randrange(12), microseconds=rng.choice([0, 0, 400_000])
        )
        occurred_at = arrived_at - timedelta(
            hours=rng.choice([0, 0, 0, 12, 24, 72, 73, -36, 9_000, 500_000])
        )
        user_id, movie_id = rng.choice(
            [*USERS[:8], *USERS[-2:], 700, None]
        ), rng.choice([*MOVIES[:7], 800, None])
        rating = rng.choice(VALID_RATINGS * 4 + INVALID_RATINGS)
        event_time = rng.choice([*[occurred_at] * 20, None])
        rows.append(
            (
                event_id,
                user_id,
                movie_id,
                rng.choice(change_kinds),
                rating,
                event_time,
                arrived_at,
            )
        )
    rows += [
        (
            2_000 + user_id,
            user_id,
            501,
            "withdraw",
            None,
            timestamp_at(days=1),
            timestamp_at(days=1),
        )
        for user_id in (101, 102, 103)
    ]
    rows += [
        (
            3_000 + user_id,
            user_id,
            20,
            "rate",
            4.0,
            timestamp_at(days=20),
            timestamp_at(days=21),
        )
        for user_id in (1, 2, 3, 700, 701)
    ]
    return rows + rng.sample(rows, 40)


def _generate_requests(rng: Random) -> list[tuple]:
    rows = []
    for slate_id in range(40):
        user_id = rng.choice([*USERS[:8], *USERS[-2:], 101, 110, 700, None])
        requested_at = timestamp_at(
            hours=12 * rng.randrange(12), microseconds=rng.choice([0, 0, 700_000])
        )
        movie_ids = rng.choices(
            [*MOVIES[:7], *MOVIES, 501, 800, None], k=rng.randint(1, 12)
        )
        rows += [
            (100 * slate_id + position, slate_id, user_id, movie_id, requested_at)
            for position, movie_id in enumerate(movie_ids)
        ]
    return rows + rng.sample(rows, 20)


def _generate_rating_lines(
    rng: Random,
    extension: str,
    separator: str,
    header: list[str],
    extra_lines: list[str],
) -> list[tuple]:
    lines = []
    for file_index in range(3):
        records = [
            [rng.choice(pool) for pool in (USERS, MOVIES, VALID_RATINGS, range(DAY))]
            for _ in range(120)
        ]
        data_lines = [
            separator.join(map(str, record))
            for record in records + records[:5] + MALFORMED_RATING_FIELDS
        ]
        lines += [
            (f"ratings-{file_index}.{extension}", text)
            for text in header + data_lines + header + extra_lines
        ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _movie_dat_lines() -> list[str]:
    return [
        "10::Amélie (2001)::Comedy|Romance",
        "20::First title::Drama",
        "20::Second title::Drama",
        " 030 ::A: B::C::Drama",
        '40:: "Quoted", padded ::',
        "50",
        "",
        "x::No id::Drama",
        f"{LARGEST_ID}::Über ÿ::War",
    ]


def _movie_csv_lines() -> list[str]:
    return [
        "movieId,title,genres",
        '10,"The ""Best"", Part 2",Drama|Comedy',
        "20,First title,Drama",
        "20,東京の夜 (1999),",
        " 030 , padded ,Drama,surplus",
        "40",
        "50,Back\\slash,War",
        "",
        "  ",
        ",No id,Drama",
        "movieId,title,genres",
        "777,New release,Drama",
    ]
