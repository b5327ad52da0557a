"""URL canonicalisation: normalise equivalent URLs to a single form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

# Captures the scheme, host, port, path and query; credentials and the fragment are not captured.
URL_PATTERN = r"(?i)^(https?)://(?:[^/?#]*@)?(\[[^\]]+\]|[^/?#:\s]+?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
DEFAULT_PORTS = {"http": "80", "https": "443"}
# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Percent-encodings of the unreserved characters: digits, letters and "-._~".
UNRESERVED_ESCAPE_PATTERN = r"^(2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)$"


def with_canonical_url(
    df: DataFrame, url_col: str = "url", output_col: str = "canonical_url"
) -> DataFrame:
    """Add a canonical URL column, which is null unless the input is an absolute HTTP or HTTPS URL.

    The scheme and host are lower-cased. Credentials, default ports, dot segments, tracking parameters and the
    fragment are removed. Percent-encoding is normalised per RFC 3986, and query parameters are sorted by name.
    Parts that may identify a different resource are preserved: the scheme, "www.", path case and a trailing slash.
    """
    # Delimit the capture groups with newlines to avoid matching the pattern separately for each one.
    is_http_url = col(url_col).rlike(URL_PATTERN) & ~col(url_col).contains("\n")
    parts = when(
        is_http_url,
        split(
            regexp_replace(
                _normalise_escapes(url_col), URL_PATTERN, "$1\n$2\n$3\n$4\n$5"
            ),
            "\n",
        ),
    )
    scheme, host, port, path, query = (get(output_col, index) for index in range(5))
    scheme = lower(scheme)
    default_port = when(scheme == "http", DEFAULT_PORTS["http"]).otherwise(
        DEFAULT_PORTS["https"]
    )
    authority = concat_ws(
        ":", lower(host), when((port != "") & (port != default_port), port)
    )
    resource = concat_ws(
        "?", _remove_dot_segments(path), nullif(_normalise_query(query), lit(""))
    )
    return df.withColumn(output_col, parts).withColumn(
        output_col, concat(scheme, lit("://"), authority, resource)
    )


def _normalise_escapes(url_col: str) -> Column:
    def normalise_part(part: Column, index: Column) -> Column:
        hex_code = upper(left(part, lit(2)))
        suffix = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                hex_code.rlike(UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), suffix),
            )
            .when(hex_code.rlike(r"^[\dA-F]{2}$"), concat(lit("%"), hex_code, suffix))
            .otherwise(concat(lit("%"), part))
        )

    return array_join(transform(split(url_col, "%"), normalise_part), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
        ),
    )


def _normalise_query(query: Column) -> Column:
    """Drop empty and tracking parameters and sort by name. Repeated parameters keep their order, which may matter."""
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    keyed_params = transform(
        params,
        lambda param, index: struct(
            substring_index(param, "=", 1), index, param.alias("whole")
        ),
    )
    return array_join(sort_array(keyed_params)["whole"], "&")
