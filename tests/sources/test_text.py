"""Test reading text exports and publishing recommendations. The malformed lines are synthetic."""

import gzip

import pytest

from stardelta.sources import archive
from stardelta.sources.folder import detect_format, load_dataset, load_folder
from stardelta.sources.results import (
    RECOMMENDATIONS_FILE_NAME,
    RECOMMENDATIONS_SCHEMA,
    publish_recommendations,
    read_published_recommendations,
)
from stardelta.sources.text import MOVIES, RATINGS, read_export
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import table


@pytest.fixture
def load(spark, tmp_path):
    def write_and_load(
        file_name: str, content: str, encoding: str = "utf-8", **options
    ):
        (tmp_path / file_name).write_bytes(content.encode(encoding))
        return load_dataset(
            spark,
            tmp_path.as_uri(),
            RATINGS if file_name.startswith("ratings") else MOVIES,
            **options,
        )

    return write_and_load


def test_malformed_field_becomes_null_without_affecting_other_fields(load):
    expected = {
        "1::10::5::978300760": (1, 10, 5.0, 978300760),
        " +01 ::-2:: 99 ::7::surplus": (1, -2, 99.0, 7),
        "x::10::NaN::1": (None, 10, None, 1),
        "9223372036854775808::1.0::4d::": (None, None, None, None),
        "1::10": (1, 10, None, None),
        "": (None, None, None, None),
    }
    assert_same_rows(
        load("ratings.dat", "".join(f"{line}\n" for line in expected)),
        expected.values(),
    )


def test_latin_1_titles_preserve_accents(load):
    movies_df = load("movies.dat", '1::Amélie: "Le Film"::Comedy|Romance\n', "latin-1")
    assert rows_of(movies_df) == [(1, 'Amélie: "Le Film"', "Comedy|Romance")]


def test_quoted_csv_fields_are_parsed_with_bom_and_crlf(load):
    movies_df = load(
        "movies.csv",
        'movieId,title,genres\r\n1,"東京, ""Night""",\r\n\r\n2, a\\b ,War\r\n',
        "utf-8-sig",
    )
    assert rows_of(movies_df) == [(1, '東京, "Night"', None), (2, " a\\b ", "War")]


def test_csv_line_supports_any_number_of_commas(load):
    title = 'a,"' * 50_000
    assert rows_of(load("movies.csv", '1,"' + title.replace('"', '""') + '"\n')) == [
        (1, title, None)
    ]
    assert rows_of(load("ratings.csv", f"1,10,4.5,7{',x' * 100_000}\n")) == [
        (1, 10, 4.5, 7)
    ]


def test_bare_carriage_return_is_not_a_line_separator(load):
    assert rows_of(load("movies.dat", "1::Caf\ré::War\r\n", "latin-1")) == [
        (1, "Caf\ré", "War")
    ]
    assert rows_of(load("ratings.csv", "1,10,4.5,7,a\rb\n2,\r,3,8\n")) == [
        (1, 10, 4.5, 7),
        (2, None, 3.0, 8),
    ]


def test_csv_columns_are_mapped_by_header_when_enabled(load):
    ratings_df = load(
        "ratings.csv", '"rating",device,movieId,userId\n4.5,tv,10,1\n', by_headings=True
    )
    assert rows_of(ratings_df) == [(1, 10, 4.5, None)]


def test_unrecognised_header_is_read_as_record_without_reordering_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("movieId,userId,rating,timestamp\n1,10,4,6\n")
    (tmp_path / "b.csv").write_text(
        '"userId","movieId","rating","timestamp"\n2,20,3,7\n'
    )
    expected = [(1, 10, 4.0, 6), (2, 20, 3.0, 7), *[(None, None, None, None)] * 2]
    assert rows_of(read_export(spark, str(tmp_path), RATINGS, "csv")) == expected
    with pytest.raises(ValueError, match="different headers"):
        read_export(spark, str(tmp_path), RATINGS, "csv", by_headings=True)


def test_every_restored_part_file_starts_with_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "LINES_PER_PART", 5)
    header = RATINGS.headers[0]
    records = [f"{user},10,4,7" for user in range(18)]
    lines_df = table(
        spark,
        "rating_csv_lines",
        [
            (line_number, "a.csv", text)
            for line_number, text in enumerate([header, *records])
        ],
    )
    archive.restore_lines(lines_df.repartition(4), str(tmp_path), header)
    parts = [part.read_text().splitlines() for part in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == [header] * 4
    assert [line for part in parts for line in part[1:]] == records


def test_headerless_csv_uses_default_column_order(load):
    assert rows_of(load("ratings.csv", "1,10,4.5,7\n")) == [(1, 10, 4.5, 7)]


def test_loads_folder_of_compressed_part_files(spark, tmp_path):
    (tmp_path / "ratings.csv").mkdir()
    for user in (1, 2):
        content = f"userId,movieId,rating,timestamp\n{user},10,3,5\n".encode()
        (tmp_path / "ratings.csv" / f"part-{user}.gz").write_bytes(
            gzip.compress(content)
        )
    assert rows_of(load_dataset(spark, str(tmp_path), RATINGS)) == [
        (1, 10, 3.0, 5),
        (2, 10, 3.0, 5),
    ]


def test_format_is_detected_per_dataset_and_dat_takes_precedence(spark, tmp_path):
    for file_name in ("ratings.dat", "ratings.csv", "movies.csv"):
        (tmp_path / file_name).touch()
    assert [
        detect_format(spark, str(tmp_path), layout) for layout in (RATINGS, MOVIES)
    ] == ["dat", "csv"]


def test_missing_dataset_error_includes_folder_path(spark, tmp_path):
    (tmp_path / "ratings.dat").touch()
    with pytest.raises(
        FileNotFoundError, match=f"{tmp_path} holds neither movies.dat nor movies.csv"
    ):
        load_folder(spark, str(tmp_path))


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown file format"):
        read_export(spark, str(tmp_path), RATINGS, "tsv")


def test_published_recommendations_overwrite_previous_output_and_round_trip(
    spark, tmp_path
):
    titles = ['A, "B"', "東京", " padded ", "two\nlines", "back\\slash", "", None]
    rows = [
        (user, 1, 10, title, "Drama|War", 10 / 3) for user, title in enumerate(titles)
    ]
    publish_recommendations(
        spark.createDataFrame([(99, 1, 1, "Old", None, 1.0)], RECOMMENDATIONS_SCHEMA),
        str(tmp_path),
    )
    publish_recommendations(
        spark.createDataFrame(rows, RECOMMENDATIONS_SCHEMA), str(tmp_path)
    )
    assert rows_of(read_published_recommendations(spark, str(tmp_path))) == rows


def test_published_part_files_have_headers_and_are_globally_sorted(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (user, rank, 10, "Title", "Drama", 5.0)
        for user in range(40)
        for rank in range(1, 12)
    ]
    publish_recommendations(
        session.createDataFrame(rows[::-1], RECOMMENDATIONS_SCHEMA), str(tmp_path)
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / RECOMMENDATIONS_FILE_NAME).glob("part-*"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {
        "user_id,rank,movie_id,title,genres,predicted_rating"
    }
    assert [line for part in parts for line in part[1:]] == [
        ",".join(map(str, row)) for row in rows
    ]
