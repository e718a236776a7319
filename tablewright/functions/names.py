"""Column name normalization to snake_case, so that differently formatted headers can be matched."""

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from tablewright.functions.columns import evaluate_once

_SEPARATOR_PATTERN = "[^a-z0-9]+"


def snake_case_names(names: Iterable[str]) -> list[str]:
    """Convert column names to unique snake_case names.

    A name without ASCII letters or digits becomes ``col_<position>``. A duplicate gets the first suffix (``_2``,
    ``_3``, ...) that does not collide with an existing or assigned name, so a, a, a_2 become a, a_3, a_2.
    """
    cleaned = [re.sub(_SEPARATOR_PATTERN, " ", name.lower()) for name in names]
    base_names = [
        "_".join(name.split()) or f"col_{position}"
        for position, name in enumerate(cleaned)
    ]
    assigned: list[str] = []
    for base in base_names:
        candidates = (
            name
            for n in count(2)
            if (name := f"{base}_{n}") not in base_names and name not in assigned
        )
        assigned.append(next(candidates) if base in assigned else base)
    return assigned


def snake_case_header(header: Column) -> Column:
    """Apply the :func:`snake_case_names` rules to an array column of raw header names."""

    def normalize_name(name: Column, position: Column) -> Column:
        cleaned = btrim(regexp_replace(lower(name), _SEPARATOR_PATTERN, "_"), lit("_"))
        return coalesce(
            nullif(cleaned, lit("")), concat(lit("col_"), position.cast("string"))
        )

    def suffix_duplicates(base_names: Column) -> Column:
        def append_unique(assigned: Column, name: Column) -> Column:
            suffixes = sequence(lit(2), size(base_names) + 1)
            candidates = transform(
                suffixes, lambda n: concat_ws("_", name, n.cast("string"))
            )
            unused_name = get(array_except(candidates, concat(base_names, assigned)), 0)
            return array_append(
                assigned,
                when(array_contains(assigned, name), unused_name).otherwise(name),
            )

        return aggregate(base_names, array().cast("array<string>"), append_unique)

    return evaluate_once(transform(header, normalize_name), suffix_duplicates)
