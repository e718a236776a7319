"""ASCII-safe encoding for JSON stored in a variant.

Spark 4.1 decodes a variant's strings with the JVM's default charset. On Java 17 under a POSIX locale that is
ASCII, so non-ASCII characters are silently corrupted. As a workaround, each one is encoded before parsing as
a sentinel followed by the four hex digits of its JSON escape, and strings are decoded on extraction.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get_json_object,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    to_json,
    when,
)

# DEL is ASCII and is valid unescaped in a JSON string.
_SENTINEL = "\x7f"
_UNICODE_ESCAPE_PREFIX = "\\u"

# Matches a Unicode escape for DEL or above whose backslash is not itself escaped.
_NON_ASCII_ESCAPE_PATTERN = (
    r"\\(?<!\\\\)((?:\\\\)*+)u(?!00[0-6]|007[^fF])(?=\p{XDigit}{4})"
)


def encode_non_ascii(json_text: Column) -> Column:
    """Sentinel-encode non-ASCII characters and their escapes in JSON text, without changing its validity."""

    def encode_escapes(text: Column) -> Column:
        return regexp_replace(text, _NON_ASCII_ESCAPE_PATTERN, f"$1{_SENTINEL}")

    partially_encoded = encode_escapes(
        replace(json_text, lit(_SENTINEL), lit(f"{_SENTINEL}007f"))
    )
    # Quoting the whole text as a JSON string escapes the remaining characters, and reading it back unquotes it.
    quoted = to_json(
        array(partially_encoded), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    is_ascii = length(json_text) == octet_length(json_text)
    needs_encoding = (
        ~is_ascii
        | json_text.contains(_UNICODE_ESCAPE_PREFIX)
        | json_text.contains(_SENTINEL)
    )
    return when(
        needs_encoding, get_json_object(encode_escapes(quoted), "$[0]")
    ).otherwise(json_text)


def to_escaped_json(encoded_json: Column) -> Column:
    """Convert sentinel-encoded JSON to standard JSON with Unicode escapes."""
    return replace(encoded_json, lit(_SENTINEL), lit(_UNICODE_ESCAPE_PREFIX))


def decode_non_ascii(marked: Column) -> Column:
    """Decode a string extracted from sentinel-encoded JSON."""
    decoded = get_json_object(to_escaped_json(to_json(array(marked))), "$[0]")
    return when(marked.contains(_SENTINEL), decoded).otherwise(marked)


def encoded_key_variants(key: str) -> list[str]:
    """Return an object key's uppercase and lowercase hex encodings, since escapes keep their original case."""

    def encode_char(char: str) -> str:
        return _SENTINEL + char.encode("utf-16-be").hex(_SENTINEL, 2)

    variants = (
        "".join(c if c < _SENTINEL else case(encode_char(c)) for c in key)
        for case in (str.upper, str.lower)
    )
    return list(dict.fromkeys(variants))
