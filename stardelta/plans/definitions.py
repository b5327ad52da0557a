"""DuckDB SQL fragments shared by the reference queries."""

VALID_RATING_CONDITION = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)
ERROR_METRICS = """count(*) AS n_test, count(predicted_rating) AS n_covered,
    sqrt(avg(pow(rating - predicted_rating, 2))) AS rmse"""


def bucket_sql(salt: str = "42") -> str:
    """Return SQL for the hash bucket of a row's (user, movie) pair."""
    return f"(('0x' || left(md5(concat_ws('|', user_id, movie_id, '{salt}')), 8))::BIGINT % 10000)"


def clip_sql(value: str) -> str:
    """Return SQL that clips a value to the rating range, preserving nulls."""
    return f"CASE WHEN {value} < 0.5 THEN 0.5 WHEN {value} > 5 THEN 5 ELSE {value} END"


def matrix_sql(ratings: str) -> str:
    """Return SQL that builds the full deviation matrix by self-joining ratings on user ID."""
    return f"""(
    SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating - b.rating) AS diff_sum,
        count(*) AS cardinality, diff_sum / count(*) AS deviation
    FROM {ratings} a JOIN {ratings} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2)"""


def predictions_sql(ratings: str, matrix: str, pairs: str | None = None) -> str:
    """Return SQL for all computable predictions, optionally restricted to the ``pairs`` table."""
    pairs_join = (
        f"JOIN (SELECT DISTINCT user_id, movie_id FROM {pairs}) p ON p.user_id = r.user_id"
        if pairs
        else ""
    )
    return f"""(
    SELECT r.user_id, m.movie_i AS movie_id, sum(m.cardinality)::BIGINT AS support,
        sum(m.diff_sum + r.rating * m.cardinality) / sum(m.cardinality) AS unclipped,
        {clip_sql("unclipped")} AS predicted_rating
    FROM {ratings} r {pairs_join} JOIN {matrix} m ON m.movie_j = r.movie_id {"AND m.movie_i = p.movie_id" if pairs else ""}
    GROUP BY 1, 2)"""


def unseen_predictions_sql(ratings: str, matrix: str) -> str:
    """Return SQL for predictions on movies the user has not rated."""
    return f"(SELECT * FROM {predictions_sql(ratings, matrix)} ANTI JOIN {ratings} USING (user_id, movie_id))"


def top_n_sql(ratings: str, matrix: str, n: int = 10) -> str:
    """Return SQL for each user's top ``n`` unrated movies by predicted rating."""
    return f"""(
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id)::INT AS rank,
        movie_id, predicted_rating
    FROM {unseen_predictions_sql(ratings, matrix)} QUALIFY rank <= {n})"""


def scored_sql(test: str, train: str, matrix: str) -> str:
    """Return SQL that left-joins each test row to its prediction, which is null if unavailable."""
    return f"""(
    SELECT t.*, p.predicted_rating
    FROM {test} t LEFT JOIN {predictions_sql(train, matrix, test)} p USING (user_id, movie_id))"""


def precision_recall_sql(scored: str, k: int) -> str:
    """Return SQL for one row of mean precision@k and recall@k, ranking each user's scored test movies."""
    return f"""(
    SELECT count(*) AS n_users, avg(coalesce(hits / nullif(listed, 0), 0)) AS precision_at_k,
        avg(hits / liked) AS recall_at_k
    FROM (
        SELECT count(*) FILTER (is_listed) AS listed, count(*) FILTER (is_listed AND is_liked) AS hits,
            count(*) FILTER (is_liked) AS liked
        FROM (
            SELECT user_id, max(rating) >= 3.5 AS is_liked, predicted_rating IS NOT NULL AND row_number() OVER (
                PARTITION BY user_id ORDER BY predicted_rating DESC NULLS LAST, movie_id) <= {k} AS is_listed
            FROM {scored} GROUP BY user_id, movie_id, predicted_rating)
        GROUP BY user_id)
    WHERE liked > 0)"""


def with_holdout(ratings: str = "ratings") -> str:
    """Return a WITH clause defining the ``valid``, ``train``, ``test``, ``matrix`` and ``scored`` CTEs."""
    return f"""
WITH valid AS (SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at FROM {ratings} WHERE {VALID_RATING_CONDITION}),
train AS (SELECT * FROM valid WHERE {bucket_sql()} < 8000),
test AS (SELECT * FROM valid WHERE {bucket_sql()} >= 8000),
matrix AS {matrix_sql("train")},
scored AS {scored_sql("test", "train", "matrix")}"""


def parse_integer_sql(field: str) -> str:
    """Return SQL that parses a text field as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({field} AS BIGINT) END"


def rating_fields_sql(fields: str) -> str:
    """Return SQL that parses a rating line's field list into typed columns."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    rating_expr = f"TRY_CAST({fields}[3] AS DOUBLE)"
    return f"""{parse_integer_sql(f"{fields}[1]")} AS user_id, {parse_integer_sql(f"{fields}[2]")} AS movie_id,
    CASE WHEN regexp_full_match({fields}[3], '{number_pattern}') AND isfinite({rating_expr}) THEN {rating_expr} END AS rating,
    {parse_integer_sql(f"{fields}[4]")} AS rated_at"""


def movie_fields_sql(fields: str) -> str:
    """Return SQL that parses a movie line's field list into typed columns."""
    return f"{parse_integer_sql(f'{fields}[1]')} AS movie_id, nullif({fields}[2], '') AS title, nullif({fields}[3], '') AS genres"


CSV_FIELDS = """[
    CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
LATIN_1_TEXT = """coalesce(array_to_string(
    [chr(('0x' || digits)::INT) FOR digits IN regexp_extract_all(hex(line_bytes), '..')], ''), '')"""

DAT_RATINGS = f"""(
    SELECT *, {rating_fields_sql("fields")}, trim(line_text, ' ') = '' AS skipped
    FROM (SELECT *, string_split(line_text, '::') AS fields FROM rating_dat_lines))"""
CSV_RATINGS = f"""(
    SELECT *, {rating_fields_sql("fields")},
        trim(line_text, ' ') = '' OR line_text = 'userId,movieId,rating,timestamp' AS skipped
    FROM (SELECT *, {CSV_FIELDS} AS fields FROM rating_csv_lines))"""
DAT_MOVIES = f"""(
    SELECT {movie_fields_sql("fields")} FROM (SELECT string_split({LATIN_1_TEXT}, '::') AS fields FROM movie_dat_lines))"""
CSV_MOVIES = f"""(
    SELECT line_id, {movie_fields_sql("fields")} FROM (SELECT *, {CSV_FIELDS} AS fields FROM movie_csv_lines)
    WHERE trim(line_text, ' ') <> '' AND line_text <> 'movieId,title,genres')"""

MOVIE_GENRES = """(
    SELECT DISTINCT movie_id, lower(trim(name, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies) WHERE trim(name, ' ') <> '')"""
FEED_RATINGS = f"""(
    SELECT DISTINCT * REPLACE (rating::DOUBLE AS rating) FROM rating_feed WHERE change_kind = 'rate' AND {VALID_RATING_CONDITION})"""
USABLE_EVENTS = """(
    SELECT user_id, movie_id, event_id, event_time, floor(epoch_us(event_time) / 1e6)::BIGINT AS rated_at,
        CASE WHEN change_kind = 'rate' THEN rating::DOUBLE END AS rating
    FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL
        AND (change_kind = 'withdraw' OR change_kind = 'rate' AND rating BETWEEN 0.5 AND 5))"""
LATEST_EVENTS = f"""(
    SELECT * FROM {USABLE_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_id DESC) = 1)"""

WITH_HOLDOUT = with_holdout()
# WITH clause defining the ``valid`` and ``matrix`` CTEs over all valid ratings, with no holdout split.
WITH_ALL_RATINGS = f"""
WITH valid AS (SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at FROM ratings WHERE {VALID_RATING_CONDITION}),
matrix AS {matrix_sql("valid")}"""
