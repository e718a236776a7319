"""URL parsing and lexical feature extraction."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    when,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_extract_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, excluding the query and fragment; empty if the URL is null or has no ``://``."""
    return _extract_part(url, 2)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return non-null lexical features: lengths, depths, digit ratios, entropies and parameter counts."""
    url = coalesce(url, lit(""))
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "url_digit_ratio": _count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count_matches(_extract_part(url, 3), "[^&]+"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def suffixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the top-level domain, the domain (the host's last two labels) and the file extension."""
    return {
        "top_level": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of a text, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(split(text, ""))
    return when(
        length(text) > 0, aggregate(characters, lit(0.0), add_entropy_term)
    ).otherwise(0.0)


def _extract_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
