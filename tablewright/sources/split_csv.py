"""Read a large CSV file in parallel, even if its quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside quotes. Here, a first pass computes each split's quote state transition, and chaining the transitions gives
each split's initial state. A second pass assembles the records. Only the fragments of the few records that cross
a split boundary are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.frames import as_schema
from tablewright.functions.text import strip_bom
from tablewright.scratch import stage

_SPLIT_KEYS = ["file", "split"]
_ROWS_PER_BATCH = 10_000

# Caps the broadcast size, at 40 bytes per split. This allows for over 100 TB of input.
MAX_SPLITS = 2**20


def split_records(
    spark: SparkSession, path: str, separator: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Split the files at a path into raw ``record`` strings with an ``is_header`` flag. Empty lines are skipped."""
    raw_df = spark.read.text(path, lineSep="\n")
    decoded = (
        col("value")
        if encoding.upper() == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    )
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{separator}]*+'
    unclosed_quote_pattern = rf'\A(?:{field_pattern}{separator})*+"(?:[^"]++|"")*+\z'
    line = col("line")
    has_quote = col("line").contains('"')
    lines_df = raw_df.select(
        xxhash64("_metadata.file_path"), "_metadata.file_block_start", decoded
    ).toDF(*_SPLIT_KEYS, "line")
    # Flag whether each line ends inside quotes, assuming it starts outside them (opens) or inside them (stays).
    lines_df = lines_df.withColumns(
        {
            "opens": has_quote & strip_bom(line).rlike(unclosed_quote_pattern),
            "stays": ~has_quote | concat(lit('"'), line).rlike(unclosed_quote_pattern),
        }
    )

    transitions_df = _map_rows(
        lines_df.drop("line"),
        _compute_quote_transitions,
        "file bigint, split bigint, opens boolean, stays boolean",
    )
    sorted_df = transitions_df.repartition("file").sortWithinPartitions(*_SPLIT_KEYS)
    quoted_splits = stage(
        _map_rows(
            sorted_df,
            _find_splits_starting_in_quotes,
            "file bigint, split bigint, quoted boolean",
        ),
        "csv-splits",
    )
    if quoted_splits.rows > MAX_SPLITS:
        raise ValueError(
            f"More than {MAX_SPLITS} splits start inside quotes; raise spark.sql.files.maxPartitionBytes"
        )
    fragment_schema = "file bigint, split bigint, record string, is_header boolean, starts boolean, ends boolean"
    fragments_df = stage(
        _map_rows(
            lines_df.join(broadcast(quoted_splits.frame), _SPLIT_KEYS, "left"),
            _pieces,
            fragment_schema,
        ),
        "csv",
    ).frame

    is_complete = col("starts") & col("ends")
    record_number = count_if("starts").over(
        Window.partitionBy("file").orderBy("split", "starts")
    )
    merged_text = array_join(
        sort_array(collect_list(struct("split", "record")))["record"], "\n"
    )
    merged_df = (
        fragments_df.where(~is_complete)
        .withColumn("number", record_number)
        .groupBy("file", "number")
        .agg(merged_text, F.max("is_header"))
    )
    records_df = (
        fragments_df.where(is_complete)
        .select("record", "is_header")
        .union(merged_df.drop("file", "number"))
    )
    record = col("record")
    return records_df.withColumn(
        "record",
        when(record.endswith("\r"), rtrim(record, lit("\r"))).otherwise(record),
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(as_schema(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [values.to_numpy(zero_copy_only=False).tolist() for values in batch.columns]
            for batch in batches
        )
        results = transform(row for batch in column_batches for row in zip(*batch))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _compute_quote_transitions(lines: Iterable[tuple]) -> Iterator[tuple]:
    for split_key, split_lines in groupby(lines, itemgetter(0, 1)):
        state_from_unquoted = False
        state_from_quoted = True
        for _, _, *ends_in_quotes in split_lines:
            state_from_unquoted = ends_in_quotes[state_from_unquoted]
            state_from_quoted = ends_in_quotes[state_from_quoted]
        yield *split_key, state_from_unquoted, state_from_quoted


def _find_splits_starting_in_quotes(effects: Iterable[tuple]) -> Iterator[tuple]:
    for _, splits in groupby(effects, itemgetter(0)):
        in_quotes = False
        for file, split, *ends_in_quotes in splits:
            if in_quotes:
                yield file, split, True
            in_quotes = ends_in_quotes[in_quotes]


def _pieces(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each record or record fragment in a split, with flags for whether the record starts and ends there."""
    for (file, split, starts_in_quotes), split_lines in groupby(
        lines, itemgetter(0, 1, 5)
    ):
        in_quotes = bool(starts_in_quotes)
        starts_record = not starts_in_quotes
        is_header = split == 0
        buffer = []
        for _, _, line, opens_quote, stays_in_quotes, _ in split_lines:
            buffer.append(line.removeprefix(chr(0xFEFF)) if is_header else line)
            in_quotes = stays_in_quotes if in_quotes else opens_quote
            if not in_quotes:
                if buffer not in ([""], ["\r"]):
                    yield file, split, "\n".join(buffer), is_header, starts_record, True
                    is_header = False
                starts_record, buffer = True, []
        if buffer:
            yield file, split, "\n".join(buffer), is_header, starts_record, False
