"""Column helpers for splitting, joining and validating strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_VISIBLE_CHARACTER = r"[^\x00-\x20]"

# Catalogue identifier formats.
_ARTIST_ID = r"\A[0-9A-Za-z]{22}\z"
_PLAYLIST_URI = r"\Aspotify:playlist:[0-9A-Za-z]{22}\z"


def is_filled(text: Column) -> Column:
    """Check whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_artist_id(text: Column) -> Column:
    """Check whether the entire string matches the artist id format."""
    return text.rlike(_ARTIST_ID)


def is_playlist_uri(text: Column) -> Column:
    """Check whether the entire string matches the playlist URI format."""
    return text.rlike(_PLAYLIST_URI)


def split_trim_list(text: Column) -> Column:
    """Split on commas and trim each token. Null or empty input yields null."""
    tokens = F.split(null_if_empty(text), ",")
    return F.transform(
        tokens, lambda token: F.regexp_replace(token, _OUTER_WHITE_SPACE, "")
    )


def unwrap_split_list(text: Column) -> Column:
    """Split a quoted list such as ``"a, b"`` into untrimmed tokens. An empty list yields null."""
    return F.split(null_if_empty(F.btrim(text, F.lit('"'))), ", ")


def quoted(text: Column) -> Column:
    """Wrap the string in double quotes without escaping it."""
    return F.concat(F.lit('"'), text, F.lit('"'))


def quote_join_ids(ids: Column) -> Column:
    """Format ids for a graph lookup: double-quoted and space-separated."""
    return F.array_join(F.transform(ids, quoted), " ")


def non_blank(values: Column) -> Column:
    """Keep the values that contain a character above U+0020, without trimming them."""
    return F.filter(values, lambda value: value.rlike(_VISIBLE_CHARACTER))


def join_non_blank(values: Column, separator: str) -> Column:
    """Join the non-null, non-blank values, returning an empty string if there are none."""
    return F.array_join(non_blank(values), separator)
