"""Read rating and movie text exports, either '::'-delimited ('dat') or comma-separated ('csv').

Files are read line by line and each field is parsed independently. A malformed field becomes null
without affecting the rest of its line, and the raw line remains available for quarantining.
"""

import csv
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    from_csv,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    when,
)

from stardelta.functions.parsing import (
    empty_to_null,
    is_blank,
    parse_decimal,
    parse_integer,
)

FILE_FORMATS = ("dat", "csv")
LINE_END = "\n"
DAT_SEPARATOR = "::"
DAT_ENCODING = "ISO-8859-1"
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Regex for one CSV field, quoted or unquoted, and the field count per line at which Spark's parser fails the job.
CSV_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
CSV_FIELD_LIMIT = 20_480


class Field(NamedTuple):
    """A field's column name, CSV header name and parser, and whether a header may omit it."""

    name: str
    heading: str
    parse: Callable[[Column], Column]
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema of an export: its file name without extension, and its fields in default order."""

    name: str
    fields: tuple[Field, ...]
    own_header: str | None = None

    @property
    def headers(self) -> list[str]:
        """The lines recognized as CSV headers. The first determines the column order."""
        default_header = ",".join(field.heading for field in self.fields)
        return (
            [self.own_header, default_header] if self.own_header else [default_header]
        )

    @property
    def headings(self) -> list[str]:
        """The column names in the header."""
        return [heading.strip() for heading in next(csv.reader(self.headers[:1]))]

    def under_header_of(self, lines_df: DataFrame) -> Self:
        """Return a layout that uses the CSV header found in ``lines_df``, or this layout if there is none.

        Raises:
            ValueError: if there are conflicting headers, since no single layout then fits all lines.
        """
        required_patterns = (
            rf'(^|,) *"?{field.heading}"? *(,|$)'
            for field in self.fields
            if not field.optional
        )
        headers = (
            lines_df.where(reduce(and_, map(col("line_text").rlike, required_patterns)))
            .distinct()
            .head(2)
        )
        if len(headers) > 1:
            raise ValueError(
                f"The {self.name} have different headers: {sorted(row.line_text for row in headers)}"
            )
        return replace(self, own_header=headers[0].line_text) if headers else self


# The fields of the two exports, in file order, with their CSV header names.
RATINGS = Layout(
    "ratings",
    (
        Field("user_id", "userId", parse_integer),
        Field("movie_id", "movieId", parse_integer),
        Field("rating", "rating", parse_decimal),
        Field("rated_at", "timestamp", parse_integer, optional=True),
    ),
)
MOVIES = Layout(
    "movies",
    (
        Field("movie_id", "movieId", parse_integer),
        Field("title", "title", empty_to_null),
        Field("genres", "genres", empty_to_null),
    ),
)


def is_blank_or_header(layout: Layout, file_format: str) -> Column:
    """Check whether ``line_text`` is blank or a CSV header. Concatenated exports can repeat the header anywhere."""
    line = col("line_text")
    return (
        is_blank(line) | line.isin(layout.headers)
        if file_format == "csv"
        else is_blank(line)
    )


def parse_lines(lines_df: DataFrame, layout: Layout, file_format: str) -> DataFrame:
    """Parse ``line_text`` and add the layout's fields as typed columns. Extra fields are ignored."""
    if file_format == "dat":
        split_expr = split("line_text", DAT_SEPARATOR, len(layout.fields) + 1)
        raw_fields = {
            field.heading: get("split", position)
            for position, field in enumerate(layout.fields)
        }
    elif file_format == "csv":
        split_expr = _parse_csv_fields(col("line_text"), len(layout.headings))
        raw_fields = {
            heading: col(f"split.field_{position}")
            for position, heading in enumerate(layout.headings)
        }
    else:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {FILE_FORMATS}"
        )
    null_string = lit(None).cast("string")
    parsed_fields = {
        field.name: field.parse(raw_fields.get(field.heading, null_string))
        for field in layout.fields
    }
    return (
        lines_df.withColumn("split", split_expr)
        .withColumns(parsed_fields)
        .drop("split")
    )


def line_text(file_format: str) -> Column:
    """Decode the newline-delimited ``value`` column and strip a trailing carriage return."""
    line = (
        decode(col("value").cast("binary"), DAT_ENCODING)
        if file_format == "dat"
        else col("value")
    )
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )


def read_lines(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file, or all files under a folder, as ``line_text``. 'dat' files are Latin-1 and 'csv' files UTF-8."""
    return spark.read.text(path, lineSep=LINE_END, recursiveFileLookup=True).select(
        line_text(file_format)
    )


def read_export(
    spark: SparkSession,
    path: str,
    layout: Layout,
    file_format: str,
    by_headings: bool = False,
) -> DataFrame:
    """Read a file, or all files under a folder, into typed rows.

    Every line of a 'dat' file produces a row, while headers and blank lines are skipped in 'csv' files.
    Fields are read in default order or, with ``by_headings``, in that of the CSV header, which all files must share.
    """
    lines_df = read_lines(spark, path, file_format)
    if file_format == "csv":
        layout = layout.under_header_of(lines_df) if by_headings else layout
        lines_df = lines_df.where(~is_blank_or_header(layout, file_format))
    return parse_lines(lines_df, layout, file_format).select(
        *(field.name for field in layout.fields)
    )


def _parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Parse the first ``n_fields`` fields into a struct of strings, truncating lines that may hit the field limit."""
    truncated_line = regexp_replace(
        line, rf"(?s)\A((?:{CSV_FIELD},){{{n_fields}}}).*", "$1"
    )
    record = when(octet_length(line) < CSV_FIELD_LIMIT, line).otherwise(truncated_line)
    return from_csv(
        record,
        ", ".join(f"field_{position} string" for position in range(n_fields)),
        CSV_DIALECT,
    )
