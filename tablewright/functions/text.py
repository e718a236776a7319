"""Trimming, matching and parsing of text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substr, substring, when

# Strings that represent a missing value in delimited files.
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "None", "none", "-")

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex patterns for matching entire values.
NUMBER_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
EMAIL_PATTERN = r"[^@ ]+@[^@ ]+\.[A-Za-z]{2,}"
IDENTIFIER_PATTERN = r"[A-Z][A-Z-]*[0-9]+"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` keeps."""
    return when(_has_visible_ascii_ends(text), text).otherwise(_btrim_whitespace(text))


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return ~_has_visible_ascii_ends(text) & (_btrim_whitespace(text) != text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_suffix(file_name: Column, *suffixes: str, any_case: bool = True) -> Column:
    """Return whether a file name has one of the extensions, given without the leading dot."""
    return file_name.rlike(rf"{'(?i)' if any_case else ''}\.(?:{'|'.join(suffixes)})\z")


def strip_bom(text: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM), if present."""
    return when(text.startswith(chr(0xFEFF)), substr(text, lit(2))).otherwise(text)


def replace_null_tokens(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, or return null. A plain cast would also accept '3d' and 'NaN'."""
    return when(
        starts_like_number(text) & is_full_match(text, NUMBER_PATTERN),
        text.try_cast("double"),
    )


def starts_like_number(text: Column) -> Column:
    """Cheaply rule out most non-numeric text: signs, the decimal point and digits all sort between '+' and ':'."""
    return text.between("+", ":")


def _btrim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def _has_visible_ascii_ends(text: Column) -> Column:
    """Return whether the first and last bytes are visible ASCII. Most values pass, at a tenth of the cost of a trim."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")
