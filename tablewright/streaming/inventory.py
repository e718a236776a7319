"""Maintain a current stock table from a stream of stored API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tablewright import paths
from tablewright.sinks.keyed_table import KeyedTable
from tablewright.sources.api import (
    RECENCY_COLUMNS,
    explode_page_records,
    parse_pages,
    get_failed_pages,
)
from tablewright.streaming.jobs import BatchTable, StreamJob, fan_out
from tablewright.tables import INVENTORY_RECORD_SCHEMA


def upsert_stock(responses: DataFrame, output: str) -> StreamJob:
    """Upsert each record into ``stock``, keyed by item and warehouse.

    Conflicts are resolved by the latest ``last_updated`` rather than by arrival order, so stale data
    never overwrites newer data. Failed or unparseable responses go to ``bad_responses``, and records
    missing an item or warehouse go to ``keyless_records``.
    """
    spark = responses.sparkSession
    pages_df = parse_pages(responses, INVENTORY_RECORD_SCHEMA)
    has_key = isnotnull("item_code") & isnotnull("warehouse")

    def extract_records(batch_df: DataFrame) -> DataFrame:
        return explode_page_records(batch_df, "fetched_at")

    record_schema = extract_records(pages_df).schema
    version_cols = ["last_updated", *RECENCY_COLUMNS, "record_no"]
    stock_table = KeyedTable(
        spark,
        paths.join(output, "stock"),
        record_schema,
        ["item_code", "warehouse"],
        version_cols,
    )
    keyless_table = BatchTable(
        spark, paths.join(output, "keyless_records"), record_schema
    )
    bad_responses_table = BatchTable(
        spark, paths.join(output, "bad_responses"), get_failed_pages(pages_df).schema
    )
    batch_handler = fan_out(
        lambda batch_df, _: stock_table.put(extract_records(batch_df).filter(has_key)),
        lambda batch_df, batch_id: keyless_table.write_batch(
            extract_records(batch_df).filter(~has_key), batch_id
        ),
        lambda batch_df, batch_id: bad_responses_table.write_batch(
            get_failed_pages(batch_df), batch_id
        ),
    )
    return StreamJob(
        spark,
        output,
        pages_df.writeStream.foreachBatch(batch_handler),
        stock_table.read,
    )
