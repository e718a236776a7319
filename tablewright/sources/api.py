"""Parse stored responses from a paginated JSON API and reconstruct listings from their pagination links.

Input columns are response_id, url, content_type, status_code, body and fetched_at.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tablewright.frames import as_schema
from tablewright.functions.json_values import (
    as_string,
    as_type,
    elements,
    is_object,
    get_json_field,
    parse_json,
)
from tablewright.operators.dedup import keep_last
from tablewright.operators.joins import join_dimension
from tablewright.scratch import Staged, measure, stage
from tablewright.session import run_concurrently

RECENCY_COLUMNS = ("fetched_at", "response_id")


def parse_pages(
    responses: DataFrame,
    schema: StructType | str,
    data_key: str = "results",
    next_key: str = "next",
) -> DataFrame:
    """Parse each JSON response into response_id, url, fetched_at, problem, typed ``records`` and next_url.

    Records come from the body if it is an array, or from the array under ``data_key`` if that key is present;
    any other object is a single record. Non-object elements become null records. ``problem`` is 'failed' for
    a non-200 status, 'unreadable' if the body is not a JSON array or object, and null otherwise.
    """
    body = col("_body")
    raw_records = col("_listed")
    payload = get_json_field(body, data_key)
    object_records = when(isnull(payload), array(body)).otherwise(
        coalesce(elements(payload), array())
    )
    page = struct(
        when(col("status_code") != 200, "failed")
        .when(isnull(raw_records), "unreadable")
        .alias("problem"),
        transform(raw_records, lambda record: as_type(record, as_schema(schema))).alias(
            "records"
        ),
        nullif(as_string(get_json_field(body, next_key)), lit("")).alias("next_url"),
    )
    return (
        responses.filter(col("content_type") == "application/json")
        .withColumn("_body", when(col("status_code") == 200, parse_json(col("body"))))
        .withColumn(
            "_listed", when(is_object(body), object_records).otherwise(elements(body))
        )
        # Use a single-row generator so that downstream filters do not parse the body again.
        .select("response_id", "url", "fetched_at", inline(array(page)))
    )


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the responses that failed or could not be parsed."""
    return pages.filter(isnotnull("problem")).select(
        "response_id", "url", "fetched_at", "problem"
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successfully parsed response for each URL."""
    return keep_last(pages.filter(isnull("problem")), ["url"], RECENCY_COLUMNS)


def explode_page_records(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record: response_id, ``extra_cols``, record_no (1-based) and the record's fields."""
    exploded = pages.select(
        "response_id", *extra_cols, posexplode("records").alias("position", "record")
    )
    return exploded.filter(isnotnull("record")).select(
        "response_id", *extra_cols, (col("position") + 1).alias("record_no"), "record.*"
    )


def follow_pagination(pages: DataFrame, start_suffix: str = "page=1") -> DataFrame:
    """Return each listing's reachable pages: start_url, url, page_no (1-based), record_count and next_url.

    A listing starts at a page whose URL ends in ``start_suffix`` and follows next links until they end
    or form a cycle. A linked URL that was never fetched comes last and has a null record_count.

    Links are followed by pointer doubling. Iteration k uses each page's successor 2**k hops ahead to
    double the traversed length of every listing, so n pages take about log2(n) iterations.
    """
    metadata = pages.select(
        "url",
        *RECENCY_COLUMNS,
        "problem",
        array_size("records").alias("record_count"),
        "next_url"
    )
    fetched = stage(
        get_latest_pages(metadata).select("url", "record_count", "next_url"), "pages"
    )
    start_pages = fetched.frame.filter(col("url").endswith(start_suffix))
    visited = start_pages.select(
        col("url").alias("start_url"), "url", lit(1).cast("long").alias("page_no")
    )
    links = fetched.frame.filter(isnotnull("next_url")).select(
        "url", col("next_url").alias("target")
    )
    hops = Staged(links, fetched.rows, fetched.size_bytes)
    stride = 1
    while True:
        successors = join_dimension(visited, hops, ["url"], "inner").select(
            "start_url", "target", col("page_no") + stride
        )
        next_visited = (
            visited.union(successors)
            .groupBy("start_url", "url")
            .agg(F.min("page_no").alias("page_no"))
        )
        next_hops = (
            join_dimension(hops.frame.toDF("origin", "url"), hops, ["url"], "inner")
            .drop("url")
            .toDF("url", "target")
        )
        staged_visited, hops = run_concurrently(
            pages.sparkSession,
            partial(stage, next_visited, "reached", longest=F.max("page_no")),
            partial(stage, next_hops, "hops"),
        )
        visited, stride = staged_visited.frame, stride * 2
        if (staged_visited.metrics["longest"] or 0) < stride:
            return join_dimension(visited, fetched, ["url"])


def get_listing_records(pages: DataFrame) -> DataFrame:
    """Return the records from every reachable page of each listing, with start_url and page_no."""
    latest = stage(get_latest_pages(pages), "latest-pages").frame
    listing_pages = follow_pagination(latest).select("start_url", "page_no", "url")
    joined = join_dimension(
        listing_pages,
        measure(latest.select("url", "response_id", "records")),
        ["url"],
        "inner",
    )
    return explode_page_records(joined, "start_url", "page_no")


def summarize_listings(listing_pages: DataFrame) -> DataFrame:
    """Return the totals, last page and stop reason for each listing from :func:`follow_pagination`.

    stop_reason is 'end' for a complete listing, 'missing' for a link to a page that was not fetched, and
    'loop' for a link back to an already visited page.
    """
    was_fetched = isnotnull("record_count")
    last = F.max(when(was_fetched, struct("page_no", "url", "next_url")))
    stop_reason = (
        when(~bool_and(was_fetched), "missing")
        .when(last["next_url"].isNull(), "end")
        .otherwise("loop")
    )
    return listing_pages.groupBy("start_url").agg(
        count_if(was_fetched).alias("page_count"),
        F.sum("record_count").alias("record_count"),
        last["url"].alias("last_url"),
        stop_reason.alias("stop_reason"),
    )
