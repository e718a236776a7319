"""Column profiling: exact and approximate statistics, quality scores, sample values and semantic types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sort_array,
    stack,
    stddev_samp,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tablewright.frames import create_small_df
from tablewright.functions.columns import (
    column,
    to_orderable,
    finite_or_null,
    literal_at,
    typed_null,
    numeric_columns,
    string_columns,
)
from tablewright.functions.dates import parse_date
from tablewright.functions.text import (
    EMAIL_PATTERN,
    IDENTIFIER_PATTERN,
    NUMBER_PATTERN,
    is_full_match,
    trim_whitespace,
)
from tablewright.operators.cells import value_counts
from tablewright.operators.statistics import SKETCH_ACCURACY

# Maps a null percentage threshold to the score penalty for a column that exceeds it.
NULL_PENALTIES = {50: 30, 20: 15, 5: 5}
LOW_CARDINALITY_PENALTY = 10

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

_KEY_BUCKETS = 256


def profile_columns(
    df: DataFrame, range_stats_df: DataFrame | None = None
) -> DataFrame:
    """Profile every column exactly. Pass precomputed :func:`range_aggregates` as ``range_stats_df`` to skip a scan.

    Returns the :func:`score_columns` output plus min_value, max_value, mean_value and std_value, computed over
    the finite values of numeric columns. For string columns, min_value and max_value are lengths in UTF-8 bytes.
    """
    range_stats_df = (
        df.agg(*range_aggregates(df)) if range_stats_df is None else range_stats_df
    )
    profile_df = score_columns(df).join(
        range_stats_df.select(inline("ranges")), "column_name", "left"
    )
    return profile_df.select(*profile_df.drop("quality_score").columns, "quality_score")


def range_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregate expressions for the min, max, mean and standard deviation of every column."""
    stats_schema = "struct<column_name: string, min_value: double, max_value: double, mean_value: double, std_value: double>"
    numeric_names = numeric_columns(df)
    string_names = string_columns(df)
    ranges = []
    for name in df.columns:
        numeric_value = (
            finite_or_null(column(name))
            if name in numeric_names
            else typed_null("double")
        )
        range_value = (
            octet_length(column(name)).cast("double")
            if name in string_names
            else numeric_value
        )
        ranges.append(
            struct(
                lit(name),
                F.min(range_value),
                F.max(range_value),
                avg(numeric_value),
                stddev_samp(numeric_value),
            )
        )
    return [array(*[stats.cast(stats_schema) for stats in ranges]).alias("ranges")]


def score_columns(df: DataFrame) -> DataFrame:
    """Return each column's data_type, row_count, null and distinct counts and percentages, and quality_score.

    Null counts as one distinct value. All columns are counted in a single :func:`value_counts` call.
    """
    is_null = isnull("text_value") & isnull("whole_value") & isnull("real_value")
    null_count = when(is_null, col("count")).otherwise(0)
    counts_df = value_counts(df, df.columns).select(
        "column_no", "count", null_count, lit(1)
    )
    # Seed each column with zero counts so it appears in the profile even when the table is empty.
    zero_rows = [(column_no, 0, 0, 0) for column_no in range(len(df.columns))]
    totals_df = (
        create_small_df(
            df.sparkSession,
            zero_rows,
            "column_no int, row_count long, null_count long, unique_count long",
        )
        .union(counts_df)
        .groupBy("column_no")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "unique_count")
            ]
        )
    )
    return totals_df.select(
        literal_at(df.columns, col("column_no")).alias("column_name"),
        literal_at([data_type for _, data_type in df.dtypes], col("column_no")).alias(
            "data_type"
        ),
        "row_count",
        "null_count",
        _percent_of_rows("null_count").alias("null_pct"),
        "unique_count",
        _percent_of_rows("unique_count").alias("unique_pct"),
        _column_score().alias("quality_score"),
    )


def score_dataset(column_scores_df: DataFrame) -> DataFrame:
    """Summarize a profile in one row: table size, mean column score and lowest-scoring column."""
    lowest_scoring = F.min(struct("quality_score", "column_name"))
    return column_scores_df.agg(
        F.max("row_count").alias("row_count"),
        count("*").cast("int").alias("column_count"),
        expr("sum(quality_score) div count(*)").cast("int").alias("overall_score"),
        lowest_scoring["column_name"].alias("weakest_column"),
        lowest_scoring["quality_score"].alias("weakest_score"),
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan using fixed-size sketches, without shuffling raw values.

    row_count and null_count are exact. approx_unique has a standard error of 0.8%. p50 and p99 are
    actual column values with a rank error of at most 0.01% of the finite value count.
    """
    numeric_names = numeric_columns(df)
    aggregates = []
    for name in df.columns:
        value = column(name)
        # Hash first so null and the empty string each count as a value; the sketch would otherwise skip both.
        distinct_count = hll_sketch_estimate(
            hll_sketch_agg(xxhash64(to_orderable(df, name)), SKETCH_BITS)
        )
        percentile_array = (
            percentile_approx(finite_or_null(value), [0.5, 0.99], SKETCH_ACCURACY)
            if name in numeric_names
            else None
        )
        percentiles = (
            [typed_null("double")] * 2
            if percentile_array is None
            else [get(percentile_array, 0), get(percentile_array, 1)]
        )
        aggregates += [
            lit(name),
            count("*"),
            count_if(isnull(value)),
            distinct_count,
            *percentiles,
        ]
    return _aggregate_per_column(
        df,
        aggregates,
        ("column_name", "row_count", "null_count", "approx_unique", "p50", "p99"),
    )


def sample_values(df: DataFrame, key: str, sample_size: int = 5) -> DataFrame:
    """Return the first non-null values of every column, ordered by ``key``. Duplicate rows count once.

    Output columns are column_name, sample_no, the key and sample_value (as a string). The first scan finds
    the minimum key per hash bucket. The ``sample_size``-th smallest of these is an upper bound on the keys
    needed, so the second scan passes only a few rows to the ranking window.
    """
    keyed_df = df.filter(column(key).isNotNull())
    # Spark uses a sort aggregate for min() on strings, so first reduce each row to its key and a non-null mask.
    non_null_mask = concat(
        *[when(isnotnull(column(name)), "1").otherwise("0") for name in df.columns]
    )
    projected_df = keyed_df.select(
        column(key).alias("key"), non_null_mask.alias("filled")
    )
    bucket = pmod(xxhash64("key"), lit(_KEY_BUCKETS * sample_size)).alias("bucket")
    buckets = (
        projected_df.groupBy(bucket, "filled")
        .agg(F.min("key").alias("key"))
        .groupBy("bucket")
    )
    min_key_exprs = [
        F.min(when(substring("filled", index + 1, 1) == "1", col("key")))
        for index in range(len(df.columns))
    ]
    min_keys_df = buckets.agg(array(*min_key_exprs).alias("least")).select(
        posexplode("least")
    )
    cutoffs_df = min_keys_df.groupBy("pos").agg(
        get(sort_array(collect_list("col")), sample_size - 1)
    )
    cutoff_keys = {
        index: cutoff for index, cutoff in cutoffs_df.collect() if cutoff is not None
    }
    if len(cutoff_keys) == len(df.columns):
        keyed_df = keyed_df.filter(column(key) <= max(cutoff_keys.values()))

    stack_args = []
    for index, name in enumerate(df.columns):
        within_cutoff = (
            column(key) <= cutoff_keys[index] if index in cutoff_keys else lit(True)
        )
        stack_args += [lit(name), when(within_cutoff, column(name).cast("string"))]
    unpivot_expr = stack(lit(len(df.columns)), *stack_args).alias(
        "column_name", "sample_value"
    )
    candidates_df = keyed_df.select(column(key), unpivot_expr)
    rank_window = Window.partitionBy("column_name").orderBy(column(key), "sample_value")
    return (
        candidates_df.filter(isnotnull("sample_value"))
        .distinct()
        .select(
            "column_name",
            row_number().over(rank_window).alias("sample_no"),
            column(key),
            "sample_value",
        )
        .filter(col("sample_no") <= sample_size)
    )


def infer_semantic_types(
    df: DataFrame, min_percent: int = 90, max_categories: int = 200
) -> DataFrame:
    """Infer each string column's semantic type from its trimmed, non-empty values, ignoring column names.

    semantic_type is the first of email, date, number and id to match at least ``min_percent`` of the
    values. Otherwise it is category or free_text depending on cardinality, or empty if there are no
    values. Type checks run once per distinct value.
    """
    string_names = string_columns(df)
    value = col("value")
    type_checks = {
        "email": is_full_match(value, EMAIL_PATTERN),
        "date": parse_date(value).isNotNull(),
        "number": is_full_match(value, NUMBER_PATTERN),
        "id": is_full_match(value, IDENTIFIER_PATTERN),
    }
    count_columns = [
        "value_count",
        "distinct_count",
        *[f"{type_name}_count" for type_name in type_checks],
    ]
    zero_rows = [
        (column_no, *[0] * len(count_columns)) for column_no in range(len(string_names))
    ]
    counts_df = create_small_df(
        df.sparkSession,
        zero_rows,
        "column_no int, " + ", ".join(f"{name} long" for name in count_columns),
    )
    if string_names:
        counts_df = counts_df.union(
            value_counts(
                df.select(
                    *[
                        trim_whitespace(column(name)).alias(name)
                        for name in string_names
                    ]
                ),
                string_names,
            )
            .withColumnRenamed("text_value", "value")
            .filter(value != "")
            .select(
                "column_no",
                "count",
                lit(1),
                *[when(is_match, col("count")) for is_match in type_checks.values()],
            )
        )
    semantic_type = when(col("value_count") == 0, "empty")
    for type_name in type_checks:
        semantic_type = semantic_type.when(
            col(f"{type_name}_count") * 100 >= col("value_count") * min_percent,
            type_name,
        )
    semantic_type = semantic_type.when(
        col("distinct_count") <= max_categories, "category"
    ).otherwise("free_text")
    totals_df = counts_df.groupBy("column_no").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return totals_df.select(
        literal_at(string_names, col("column_no")).alias("column_name"),
        semantic_type.alias("semantic_type"),
        *count_columns,
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value frequencies for low-cardinality columns: dimension, label, row_count, share and rank_no."""
    labels_df = df.select(
        *[column(name).cast("string").alias(name) for name in columns]
    )
    counts_df = (
        labels_df.unpivot([], None, "dimension", "label")
        .groupBy("dimension", "label")
        .count()
    )
    dimension_window = Window.partitionBy("dimension")
    return counts_df.select(
        "dimension",
        "label",
        col("count").alias("row_count"),
        (col("count") / F.sum("count").over(dimension_window)).alias("share"),
        row_number()
        .over(dimension_window.orderBy(desc("count"), "label"))
        .alias("rank_no"),
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: list[Column], output_columns: tuple[str, ...]
) -> DataFrame:
    """Compute all aggregates in one scan and unpivot them to one row per column."""
    aliases = [f"figure_{index}" for index in range(len(aggregates))]
    wide_df = df.agg(*aggregates).toDF(*aliases)
    return wide_df.select(
        stack(lit(len(aggregates) // len(output_columns)), *aliases).alias(
            *output_columns
        )
    )


def _percent_of_rows(count_column: str) -> Column:
    return coalesce(try_divide(col(count_column) * 100.0, "row_count"), lit(0.0))


def _column_score() -> Column:
    row_count = col("row_count")
    null_penalties = [
        when(col("null_count") * 100 > row_count * threshold, penalty)
        for threshold, penalty in NULL_PENALTIES.items()
    ]
    is_low_cardinality = (row_count > 100) & (col("unique_count") * 100 < row_count)
    return (
        100
        - coalesce(*null_penalties, lit(0))
        - when(is_low_cardinality, LOW_CARDINALITY_PENALTY).otherwise(0)
    )
