"""Test each streaming job on two input batches, with a restart and a batch replay in between.

The reviews, phone number and invoices here are synthetic test data.
"""

import datetime as dt
import json

import pytest

from tablewright.models import offline
from tablewright.models.router import ModelRouter
from tablewright.session import override_settings
from tablewright.sources.files import from_records
from tablewright.streaming import inventory, model_work, sales
from tablewright.streaming.jobs import read_parquet_stream
from tablewright.tables import (
    LANDED_SALE_SCHEMA,
    MODEL_CALL_SCHEMA,
    RESPONSE_SCHEMA,
    REVIEW_SCHEMA,
    SCAN_SCHEMA,
)
from tests.comparison import rows
from tests.fake_models import record_prompts

EARLY = dt.datetime(2025, 1, 1, 23, 59, tzinfo=dt.UTC)
LATE = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)
SALE = {
    "transaction_id": "T1",
    "txn_date": " 01/02/2025",
    "product_id": "P",
    "quantity": 1,
    "landed_at": LATE,
}


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Yield a helper that runs a job on one batch, deletes its checkpoint commits, and restarts it with a second."""

    def run_with_replay(build_job, schema, first_batch, second_batch):
        input_dir = str(tmp_path / "arrivals")
        from_records(spark, first_batch, schema).coalesce(1).write.parquet(input_dir)
        build_job(read_parquet_stream(spark, input_dir, schema), str(output)).catch_up()
        # Simulate a crash after the batch is written but before it is committed to the checkpoint.
        for commit_file in (output / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        from_records(spark, second_batch, schema).coalesce(1).write.parquet(
            input_dir, "append"
        )
        return build_job(
            read_parquet_stream(spark, input_dir, schema), str(output)
        ).catch_up()

    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_with_replay


def test_sales_are_routed_exactly_once(spark, deliver, output):
    routed_df = deliver(
        sales.clean_and_route,
        LANDED_SALE_SCHEMA,
        [SALE, SALE | {"txn_date": "soon"}],
        [SALE],
    )
    txn_date = dt.date(2025, 1, 2)
    assert rows(routed_df, "txn_date", "salesperson", "validation_failed") == [
        (None, "Unknown", True),
        *[(txn_date, "Unknown", False)] * 2,
    ]
    assert spark.read.parquet(str(output / "sales" / "route=quarantine")).count() == 1


def test_late_records_are_deduplicated_after_restart(deliver):
    second_batch = [
        SALE | {"landed_at": EARLY},
        SALE | {"quantity": 2, "landed_at": EARLY},
        {"landed_at": EARLY},
    ]
    deduplicated_df = deliver(
        sales.load_distinct,
        LANDED_SALE_SCHEMA,
        [SALE, SALE, {"landed_at": LATE}],
        second_batch,
    )
    assert rows(deduplicated_df, "transaction_id", "quantity") == [
        (None, None),
        ("T1", 1),
        ("T1", 2),
    ]


def test_alerts_use_only_stored_baseline(spark, deliver, output):
    history = [SALE | {"total": float(total)} for total in [9, 11] * 5] + [
        SALE | {"product_id": "flat", "total": 1.0}
    ] * 10
    sales.store_baseline(from_records(spark, history, LANDED_SALE_SCHEMA), output)
    second_batch = [
        SALE | {"total": total} for total in (900.0, 900.0, float("inf"), None)
    ] + [SALE | {"product_id": "flat", "total": 9.0}]
    alerts_df = deliver(
        sales.alert_on_outliers,
        LANDED_SALE_SCHEMA,
        [SALE | {"total": 14.0}, SALE | {"total": 12.0}],
        second_batch,
    )
    assert rows(alerts_df, "total", "severity") == [
        (14.0, "warning"),
        (900.0, "critical"),
        (900.0, "critical"),
    ]


def test_late_records_are_aggregated_by_landing_date(deliver):
    daily_df = deliver(
        sales.monitor_quality,
        LANDED_SALE_SCHEMA,
        [SALE, SALE | {"landed_at": EARLY}],
        [{"landed_at": EARLY}],
    )
    assert rows(daily_df) == [(EARLY.date(), 2, 18, 18, 1), (LATE.date(), 1, 7, 36, 0)]


def test_review_is_redacted_and_sent_to_model_once(deliver, tmp_path):
    provider, get_prompts = record_prompts(
        offline.item_provider("m", lambda item: {"category": item["text"]}), tmp_path
    )
    pii_review = {"review_id": "R1", "review_text": "Call 555-010-4477"}
    empty_review = {"review_id": "R2"}
    enriched_df = deliver(
        lambda stream, output: model_work.enrich_reviews(
            stream, output, ModelRouter(provider)
        ),
        REVIEW_SCHEMA,
        [pii_review] * 2,
        [pii_review, empty_review],
    )
    assert rows(enriched_df, "review_id", "redacted_text", "category") == [
        ("R1", "Call ***", "Call ***"),
        ("R2", None, ""),
    ]
    assert len(get_prompts()) == 1


def test_each_scan_is_extracted_once(spark, deliver, output, tmp_path):
    def make_scan(name, transcript):
        return {"file_name": name, "content": f"<record>{transcript}</record>".encode()}

    provider, get_prompts = record_prompts(offline.embedded_record_provider(), tmp_path)
    first_batch = [make_scan("a.PNG", '{"total": 5}'), make_scan("b.pdf", "{")]
    second_batch = [make_scan("c.jpg", "{}"), make_scan("d.gif", "{}")]
    ingested_df = deliver(
        lambda stream, output: model_work.ingest_invoices(
            stream, output, ModelRouter(provider)
        ),
        SCAN_SCHEMA,
        first_batch,
        second_batch,
    )
    expected = [
        ("a.PNG", "accepted", 5.0),
        ("b.pdf", "failed", None),
        ("c.jpg", "review", 0.0),
        ("d.gif", "ignored", None),
    ]
    assert rows(ingested_df, "file_name", "outcome", "total") == expected
    assert rows(spark.read.parquet(str(output / "invoices")), "file_name") == [
        ("a.PNG",),
        ("c.jpg",),
    ]
    assert rows(spark.read.parquet(str(output / "quarantine")), "file_name") == [
        ("b.pdf",)
    ]
    assert len(get_prompts()) == 3


def test_track_spend_counts_each_model_call_once(frame, deliver):
    prices_df = frame(
        "provider string, model_prefix string, input_usd double, output_usd double",
        [("p", "", 2.0, 4.0)],
    )
    call = {"call_id": 1, "provider": "p", "input_tokens": 500_000, "called_at": EARLY}
    first_batch = [call, call | {"call_id": 2, "called_at": LATE}]
    second_batch = [call, call | {"call_id": 3, "error_text": "timeout"}]
    spend_df = deliver(
        lambda stream, output: model_work.track_spend(stream, prices_df, output),
        MODEL_CALL_SCHEMA,
        first_batch,
        second_batch,
    )
    assert rows(spend_df) == [
        (EARLY.date(), "p", 1, 1, 500_000, 1.0),
        (LATE.date(), "p", 1, 0, 500_000, 1.0),
    ]


def test_upsert_stock_ignores_stale_updates(spark, deliver, output):
    def make_response(response_id, body):
        return {
            "response_id": response_id,
            "url": "u",
            "content_type": "application/json",
            "status_code": 200,
            "body": body,
            "fetched_at": LATE,
        }

    def make_stock_json(*entries):
        return json.dumps(
            [
                {
                    "item_code": item_code,
                    "warehouse": "W",
                    "stock_qty": stock_qty,
                    "last_updated": last_updated,
                }
                for item_code, stock_qty, last_updated in entries
            ]
        )

    first_batch = [
        make_response(
            1,
            make_stock_json(
                ("A", 5, "2025-02-01"), ("B", 1, "2025-01-01"), (None, 1, None)
            ),
        ),
        make_response(2, "[{"),
    ]
    second_batch = [
        make_response(
            3, make_stock_json(("A", 9, "2025-01-01"), ("B", None, "2025-01-01"))
        )
    ]
    assert rows(
        deliver(inventory.upsert_stock, RESPONSE_SCHEMA, first_batch, second_batch),
        "item_code",
        "stock_qty",
    ) == [("A", 5), ("B", None)]
    assert [
        spark.read.parquet(str(output / name)).count()
        for name in ("keyless_records", "bad_responses")
    ] == [1, 1]


def test_running_stream_processes_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = sales.clean_and_route(
        read_parquet_stream(spark, input_dir, LANDED_SALE_SCHEMA), output
    )
    query = job.start(every="100 milliseconds")
    try:
        from_records(spark, [SALE], LANDED_SALE_SCHEMA).write.parquet(
            str(input_dir / "today")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "transaction_id") == [("T1",)]


def test_stream_without_input_files_returns_empty_result(spark, tmp_path, output):
    (tmp_path / "arrivals").mkdir()
    assert (
        sales.clean_and_route(
            read_parquet_stream(spark, tmp_path / "arrivals", LANDED_SALE_SCHEMA),
            output,
        )
        .catch_up()
        .isEmpty()
    )
