"""End-to-end job tests on small input files. All names, addresses and numbers are synthetic."""

import datetime as dt
import json

import pytest

from tablewright.cli import main
from tablewright.models import offline
from tablewright.models.router import ModelRouter
from tablewright.plans.integration import run_integration_job
from tablewright.plans.open_data import RUN_REPORT, run_open_data_job
from tablewright.plans.reviews import run_reviews_job
from tablewright.plans.sales import (
    CurrentSales,
    load_sales_with_checkpoints,
    publish_with_quality_gate,
)
from tablewright.plans.suite import JobModels, Sources, run_all
from tablewright.sinks.output import OutputFolder
from tablewright.sources.files import from_records
from tablewright.tables import LANDED_SALE_SCHEMA, RESPONSE_SCHEMA
from tests.comparison import rows
from tests.fake_models import record_prompts, unavailable_provider

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.UTC)

SALES_CSV = """Transaction ID,Txn Date,Product ID,Quantity,Unit Price,Total,Salesperson,Notes
T1,2025-01-01,P1,2,5.0,10.0, Ada ,"left at door,
ring twice"
T2,01/02/2025,P1,-1,5.0,-5.0,N/A,
T2,01/02/2025,P1,-1,5.0,-5.0,,null
T3,2025-01-03,P9,1,5.0,7.0,Bo,
"""
REVIEWS_CSV = """review_id,product_id,customer_name,email,rating,review_text,review_date,lang
NA,P1,Ada Quill,ada@mail.example,1,"Great lamp.
Call 555-010-4477",2025-01-01,en
NA,P1,Ada Quill,ada@mail.example,1,"Great lamp.
Call 555-010-4477",2025-01-01,en
R2,P1,N/A,,five,,2025-01-02,-
"""


def offline_mapper():
    return ModelRouter(offline.prefix_mapping_provider({"T": "ref"}))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def landed(tmp_path):
    def write_input_file(name, content):
        (tmp_path / name).write_text(content)
        return str(tmp_path / name)

    return write_input_file


@pytest.fixture
def sales(spark):
    def make_sales_df(*overrides):
        defaults = {
            "transaction_id": "T1",
            "txn_date": "2025-01-01",
            "quantity": 1,
            "unit_price": 2.0,
            "landed_at": NOON,
        }
        return from_records(
            spark, [defaults | override for override in overrides], LANDED_SALE_SCHEMA
        )

    return make_sales_df


def test_sales_job_runs_from_cli_and_is_idempotent(landed, output, capsys):
    for _ in range(2):
        assert (
            main(
                [
                    "sales",
                    "--sales",
                    landed("sales.csv", SALES_CSV),
                    "--output",
                    output.root,
                ]
            )
            == 0
        )
    assert rows(
        output.warehouse.table("sales_transactions"),
        "transaction_id",
        "salesperson",
        "notes",
        "validation_failed",
        "anomaly_flag",
    ) == [
        ("T1", "Ada", "left at door,\nring twice", False, "normal"),
        ("T2", "Unknown", "", True, "anomaly"),
        ("T3", "Bo", "", False, "normal"),
    ]
    assert ("total_matches", 1) in rows(
        output.report("sales_transactions_validation"), "check_name", "failed_rows"
    )
    assert rows(
        output.report("sales_transactions_anomalies"), "transaction_id", "column_name"
    ) == [
        ("T2", "quantity"),
        ("T2", "total"),
    ]
    output_names = {
        name for (name,) in rows(output.contents().filter("size_kb > 0"), "name")
    }
    assert {
        f"sales_transactions{suffix}"
        for suffix in (".parquet", "_anomalies.csv", "_profile", "_quality")
    } <= output_names

    main(
        [
            "sql",
            "--output",
            output.root,
            "SELECT concat('rows: ', count(*)) FROM sales_transactions",
        ]
    )
    assert "rows: 3" in capsys.readouterr().out


def test_cli_ingests_files_maps_columns_and_reports_costs(landed, output, capsys):
    input_args = ["--files", landed("sales.csv", SALES_CSV)]
    output_args = ["--output", output.root]
    assert main(["intake", *input_args, *output_args]) == 0
    assert rows(output.report("file_ledger"), "outcome", "rows_loaded") == [
        ("loaded", 4)
    ]

    main(
        [
            "map",
            *input_args,
            *output_args,
            "--models",
            f"{__name__}:offline_mapper",
            "--targets",
            "ref",
            "price",
            "unit",
        ]
    )
    assert rows(output.warehouse.table("mapped_records"), "ref", "price", "unit")[
        0
    ] == ("T1", "5.0", None)
    assert rows(output.report("file_mappings"), "unmapped_targets") == [(["unit"],)]

    prices_path = landed(
        "prices.csv", "provider,model_prefix,input_usd,output_usd\noffline,,0,1000000\n"
    )
    main(["costs", "--prices", prices_path, *output_args])
    tokens, cost = capsys.readouterr().out.split("|")[-3:-1]
    assert float(tokens) == float(cost) > 0


def test_open_data_job_imputes_ages_and_tolerates_model_outage(spark, landed, output):
    lines = [f"{i},1,3,Name {i},{20 + i},{10 + i}" for i in range(1, 11)]
    source_path = landed(
        "passengers.csv",
        "\n".join(
            [
                "Passenger Id,Survived,Pclass,Full Name,Age,Fare",
                *lines,
                "11,,3,Name 11,NA,900",
            ]
        ),
    )
    loaded_df = run_open_data_job(
        spark, source_path, output.root, ModelRouter(unavailable_provider())
    )
    assert rows(
        loaded_df.filter("validation_failed"),
        "passenger_id",
        "age",
        "embarked",
        "anomaly_flag",
    ) == [(11, 25.5, "Unknown", "flagged")]
    assert rows(
        output.report(RUN_REPORT),
        "rows_loaded",
        "rows_failed",
        "rows_flagged",
        "anomaly_count",
    ) == [(11, 1, 1, 1)]
    assert rows(output.report("open_data_model_calls"), "task") == [
        ("anomaly_explanation",),
        ("profiling",),
        ("quality_scoring",),
    ]


def test_reviews_job_enriches_only_redacted_text(
    spark, frame, landed, output, tmp_path
):
    lexicon_df = frame(
        "term string, kind string, tag string", [("great", "sentiment", "positive")]
    )
    enrichment_provider, get_prompts = record_prompts(
        offline.lexicon_enrichment_provider(lexicon_df), tmp_path
    )
    loaded_df = run_reviews_job(
        spark,
        landed("reviews.csv", REVIEWS_CSV),
        output.root,
        ModelRouter(enrichment_provider),
        ModelRouter(offline.name_detection_provider()),
        max_chars=19,
    )
    assert rows(output.report("review_cut_texts"), "texts", "texts_cut") == [(2, 1)]
    assert rows(
        loaded_df,
        "review_id",
        "customer_name",
        "email",
        "review_text",
        "lang",
        "sentiment_label",
        "consistency_flag",
    ) == [
        ("NA", "***", "***", "Great lamp.\nCall ***", "en", "positive", "inconsistent"),
        ("R2", None, None, "", "unknown", "unknown", "consistent"),
    ]
    assert get_prompts() and not any(
        "4477" in prompt or "Ada" in prompt for prompt in get_prompts()
    )
    assert rows(output.report("review_personal_data")) == [
        ("customer_name", "person", 1),
        ("email", "email", 1),
        ("review_text", "phone", 1),
    ]
    assert rows(output.report("review_conflicts"), "review_id", "conflict") == [
        ("NA", "low_rating_positive")
    ]
    assert set(rows(output.report("review_model_calls"), "task")) == {
        ("enrichment",),
        ("pii_detection",),
    }


def test_run_all_continues_after_job_failure(spark, frame, landed, output, tmp_path):
    response_body = json.dumps({"results": [{"item_code": "P1", "stock_qty": 2}]})
    frame(
        RESPONSE_SCHEMA, [(1, "u", "application/json", 200, response_body, NOON)]
    ).write.parquet(str(tmp_path / "responses"))
    products = [
        {"product_id": "P1", "product_name": name} for name in (None, "Lamp ", "Light")
    ]
    missing_path = str(tmp_path / "nowhere")
    sources = Sources(
        sales=missing_path,
        reviews=missing_path,
        scans=missing_path,
        catalog=landed("catalog.json", json.dumps(products, indent=2)),
        responses=str(tmp_path / "responses"),
        integration_sales=landed("sales.csv", SALES_CSV),
    )
    results_df = run_all(
        spark,
        sources,
        output.root,
        JobModels(*[ModelRouter(unavailable_provider())] * 3),
        skip_invoices=True,
    )
    assert rows(results_df, "job_no", "job_name", "status", "rows_loaded") == [
        (1, "sales_analytics_job", "FAILED", 0),
        (2, "customer_reviews_job", "FAILED", 0),
        (3, "multi_source_integration_job", "OK", 3),
    ]
    assert rows(output.report("outputs").filter("kind = 'tables'"), "name") == [
        ("integrated_data",)
    ]
    assert rows(
        output.warehouse.table("integrated_data"), "transaction_id", "product_name"
    ) == [
        ("T1", "Lamp"),
        ("T2", "Lamp"),
        ("T3", None),
    ]
    assert ("item_code", "product_id") in rows(
        output.report("inventory_mapping"), "source_column", "target_column"
    )


def test_integration_job_calls_model_with_empty_secondary_sources(
    spark, frame, landed, output, tmp_path
):
    responses_path = str(tmp_path / "responses")
    frame(RESPONSE_SCHEMA, []).write.parquet(responses_path)
    input_paths = (
        landed("sales.csv", SALES_CSV),
        landed("catalog.json", "[]"),
        landed("terms.pdf", "%PDF"),
        responses_path,
    )
    loaded_df = run_integration_job(
        spark,
        *input_paths,
        output.root,
        ModelRouter(offline.profile_description_provider()),
    )
    assert rows(loaded_df, "product_name") == [(None,)] * 3
    assert rows(output.report("pdf_pages"), "file_name", "page", "size_bytes") == [
        ("terms.pdf", 1, 4)
    ]
    assert (
        "quantity >= 0" in output.report("integration_model_advice").first().validations
    )


def test_failed_load_writes_no_table_and_resumes_from_snapshots(sales, output):
    def fail(_):
        raise RuntimeError("out of order")

    with pytest.raises(RuntimeError):
        load_sales_with_checkpoints(
            sales({}, {}, {"quantity": -1}),
            output.root,
            keep_valid=fail,
            retry_seconds=0,
        )
    assert not output.warehouse.has("valid_sales")
    assert rows(
        load_sales_with_checkpoints(sales(), output.root), "transaction_id", "quantity"
    ) == [("T1", 1)]


def test_merge_upserts_corrections_and_quarantines_idempotently(spark, sales, output):
    current_sales = CurrentSales(spark, output.root)
    correction_df = sales(
        {"quantity": None, "landed_at": NOON + dt.timedelta(days=1)},
        *[{"transaction_id": None}] * 2,
    )
    for delivery_id, batch_df in [
        (1, sales({})),
        (2, correction_df),
        (2, correction_df),
    ]:
        current_sales.merge(batch_df, delivery_id)
    assert rows(current_sales.read(), "transaction_id", "quantity") == [("T1", None)]
    assert rows(current_sales.quarantine(), "delivery_id") == [(2,), (2,)]
    assert rows(current_sales.merge_log(), "delivery_id", "inserted", "updated") == [
        (1, 1, 0),
        (2, 0, 0),
        (2, 0, 1),
    ]


def test_failed_quality_gate_leaves_published_table_unchanged(sales, output):
    publish_with_quality_gate(sales({}), output.root, NOON)
    report_df = publish_with_quality_gate(
        sales({"transaction_id": "T2"}), output.root, NOON, min_score=100
    )
    assert rows(report_df, "stage", "passes") == [("cleaned", False), ("raw", False)]
    assert rows(output.warehouse.table("published_sales"), "transaction_id") == [
        ("T1",)
    ]
