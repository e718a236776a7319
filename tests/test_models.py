"""The prompts, replies, names and the API key in this module are synthetic test data."""

import datetime as dt
import io
import json
import urllib.request
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, inline, lit

from tablewright.models import call_log, commentary, offline
from tablewright.models.cache import CachedRouter, ResponseCache
from tablewright.models.costs import price_calls, usage_by_provider
from tablewright.models.documents import extract_documents
from tablewright.models.enrichment import summarize_truncation, enrich_text
from tablewright.models.hosted import chat_provider
from tablewright.models.judgements import (
    explain_findings,
    summarize_semantic_validation,
    validate_semantically,
)
from tablewright.models.mapping import map_columns_with_model
from tablewright.models.personal_data import redact_with_model
from tablewright.models.providers import FallbackChain, Provider, Reply, Request
from tablewright.models.router import ModelRouter
from tablewright.operators.invoices import INVOICE_SCHEMA
from tablewright.operators.quality import compute_quality_scores
from tablewright.scratch import stage
from tests.comparison import collect_by_key, get_physical_plan, rows
from tests.fake_models import constant_provider, record_prompts, unavailable_provider

REQUEST_SCHEMA = (
    "id int, model_name string, prompt string, system_prompt string, temperature double"
)
DEFAULTS = ("unknown", 0.0, [], "", "")


def test_router_tries_preferred_provider_first_and_keeps_failed_rows(frame):
    first = offline.digest_provider("first", lambda p: "1" in p)
    second = offline.digest_provider("second", lambda p: "2" in p)
    result_df = ModelRouter(first, second, preferred="second").complete(
        frame("p string", ["", "2", "12"]), "t", col("p")
    )
    assert rows(result_df, "p", "_call.provider", "_call.attempts") == [
        ("", "second", 1),
        ("12", None, 2),
        ("2", "first", 2),
    ]
    assert rows(
        result_df.filter("_call.error_text LIKE 'second: %; first: %'"), "p"
    ) == [("12",)]


def test_router_rejects_missing_or_unknown_providers():
    with pytest.raises(ValueError, match="At least one"):
        ModelRouter()
    with pytest.raises(ValueError, match="other"):
        ModelRouter(constant_provider(""), preferred="other")


def test_fallback_chain_retries_and_preserves_order_of_concurrent_requests():
    seen = set()

    def flaky_client(request):
        if request.prompt not in seen:
            seen.add(request.prompt)
            raise TimeoutError
        return Reply(request.prompt.upper())

    chain = FallbackChain(
        [unavailable_provider(), Provider("flaky", lambda: flaky_client)],
        retries=1,
        retry_seconds=0,
        concurrency=3,
    )
    results = chain.map(chain.open(), [Request(letter) for letter in "abcdef"])
    assert [(call["content"], call["attempts"]) for (call,) in results] == [
        (letter, 4) for letter in "ABCDEF"
    ]


def test_each_text_is_sent_once_in_bounded_batches(spark, frame, tmp_path):
    provider, get_prompts = record_prompts(
        offline.item_provider("echo", lambda item: {"summary": item["text"]}), tmp_path
    )
    texts = [f'"{i}\n' + "é" * 600 for i in range(25)]
    router = ModelRouter(provider)
    enriched_df = enrich_text(
        frame("text string", [*texts, None]).coalesce(1), "text", router, ["summary"]
    )
    assert (
        rows(enriched_df)
        == rows(enriched_df)
        == [(None, ""), *sorted(zip(texts, texts))]
    )
    assert sorted(len(json.loads(prompt)) for prompt in get_prompts()) == [5, 10, 10]
    assert (
        rows(router.take_calls(spark).filter("input_tokens > 0"), "task")
        == [("enrichment",)] * 3
    )
    assert router.take_calls(spark).isEmpty()


@pytest.mark.parametrize(
    ("reply", "categories"),
    [
        (
            '```json\n{"results": [{"id": 2, "category": "c"}, {"id": "0", "category": {"label": "a"}}]}\n```',
            ["a", "", "c"],
        ),
        (
            '[{"category": "a"}, null, {"category": "c", "sentiment": {"score": NaN}}]',
            ["a", "", "c"],
        ),
        ('[{"category": "a"}, {"category": "c"}]', ["", "", ""]),
        ("Sorry, I cannot help with that.", ["", "", ""]),
        pytest.param(chr(0xD800), ["", "", ""], id="lone surrogate"),
    ],
)
def test_missing_result_does_not_misalign_batch(frame, reply, categories):
    enriched_df = enrich_text(
        frame("text string", ["1", "2", "3"]).coalesce(1),
        "text",
        ModelRouter(constant_provider(reply)),
    )
    assert [
        category for _, category in rows(enriched_df, "text", "category")
    ] == categories


def test_truncated_reply_splits_batch_in_half_and_retries(spark, frame):
    echo_client = offline.item_provider(
        "echo", lambda item: {"summary": item["text"]}
    ).connect()

    def truncating_client(request):
        reply = echo_client(request)
        limit = request.max_tokens
        return replace(
            reply, content=reply.content[:limit], truncated=len(reply.content) > limit
        )

    router = ModelRouter(Provider("limited", lambda: truncating_client), max_tokens=120)
    texts = [*"abcdefghi", "too long " * 20]
    enriched_df = enrich_text(
        frame("text string", texts).coalesce(1), "text", router, ["summary"]
    )
    assert rows(enriched_df) == [*zip(texts, "abcdefghi"), (texts[-1], "")]
    calls_df = router.take_calls(spark)
    assert calls_df.select("call_id").distinct().count() == 11
    assert rows(calls_df.filter("error_text IS NOT NULL"), "error_text") == [
        ("limited: the reply was cut off",)
    ]


def test_truncation_summary_counts_text_over_limit(frame):
    assert rows(
        summarize_truncation(frame("text string", ["abc", "😀" * 5, None]), "text", 3)
    ) == [(3, 2, 1, 2)]


def test_non_json_batch_reply_falls_back_to_next_provider(frame):
    router = ModelRouter(
        constant_provider("Sorry, overloaded"), offline.first_sentence_provider()
    )
    assert rows(
        enrich_text(frame("text string", ["One. Two."]), "text", router, ["summary"]),
        "summary",
    ) == [("One.",)]


def test_extraction_returns_and_caches_only_valid_records(spark, frame, tmp_path):
    documents_df = frame("content binary", [b'<record>{"total": 5}</record>'])
    text_only_provider, get_prompts = record_prompts(constant_provider("{}"), tmp_path)
    failing_providers = [
        replace(text_only_provider, takes_images=False),
        constant_provider("Sorry, overloaded"),
        constant_provider('{"total": "lots"}'),
    ]

    def extract(*providers):
        router = CachedRouter(ResponseCache(spark, tmp_path / "cache"), *providers)
        (row,) = extract_documents(
            documents_df, INVOICE_SCHEMA, router, call_column="call"
        ).collect()
        return (
            row.total,
            row.error_text,
            row.call.provider,
            row.call.attempts,
            router.take_calls(spark).count(),
        )

    assert extract(*failing_providers) == (
        None,
        "scripted: reply.total is not of type double",
        "scripted",
        2,
        2,
    )
    assert extract(*failing_providers, offline.embedded_record_provider()) == (
        5.0,
        None,
        "offline",
        3,
        3,
    )
    assert (
        extract(unavailable_provider()) == (5.0, None, "offline", 0, 0)
        and not get_prompts()
    )
    with pytest.raises(ValueError, match="takes images"):
        extract(failing_providers[0])


def test_enrichment_returns_defaults_on_outage_and_rejects_invalid_arguments(frame):
    df = frame("text string", ["a"])
    router = ModelRouter(unavailable_provider())
    assert rows(enrich_text(df, "text", router)) == [("a", *DEFAULTS)]
    with pytest.raises(ValueError, match="body"):
        enrich_text(df, "body", router)
    with pytest.raises(ValueError, match="mood"):
        enrich_text(df, "text", router, ["mood"])


def test_logged_reply_fields_are_parsed_independently(frame):
    valid_result = {
        "sentiment": {"label": "positive", "score": "0.5"},
        "entities": [{"text": "Acme"}, "x", {"text": 1}],
        "language": "en",
    }
    mistyped_result = {
        "sentiment": "positive",
        "entities": {"text": "Acme"},
        "category": {"label": "price"},
        "language": 7,
    }
    logged_calls = [
        (1, ["a", "b", "c"], json.dumps({"results": [valid_result, mistyped_result]})),
        (2, ["d"], f"```\n{json.dumps([None, valid_result])}"),
        (3, ["e"], f"Here you go: {json.dumps([valid_result])}"),
        (4, None, "[]"),
    ]
    calls_df = frame(
        "call_id bigint, review_ids array<string>, reply string", logged_calls * 2
    )
    calls_df = calls_df.withColumns(
        {"task": lit("enrichment"), "called_at": lit(dt.datetime(2025, 1, 1))}
    )
    assert rows(
        call_log.parse_enrichment_results(calls_df).drop(
            "call_id", "called_at", "item_no"
        )
    ) == [
        ("a", True, "positive", 0.5, ["Acme"], "", "en"),
        ("b", True, "unknown", 0.0, [], "price", ""),
        *[(review_id, False, *DEFAULTS) for review_id in "cde"],
    ]
    assert rows(call_log.find_malformed_replies(calls_df), "call_id", "problem") == [
        (1, "wrong_length"),
        (2, "wrong_length"),
        (3, "unreadable"),
    ]


def test_cache_sends_one_request_per_key_and_does_not_store_failures(
    spark, frame, tmp_path
):
    provider, get_prompts = record_prompts(
        offline.digest_provider(refuses=lambda prompt: prompt == "bad"), tmp_path
    )
    request_rows = [
        (1, None, "a", None, None),
        (2, None, "a", "", 0.0),
        (3, "", "a", "", 0.0),
        (4, "m", "bad", "", 0.0),
    ]
    requests_df = frame(REQUEST_SCHEMA, request_rows)
    cache = ResponseCache(spark, tmp_path / "cache")

    first_run = cache.complete(requests_df, ModelRouter(provider))
    second_run = ResponseCache(spark, tmp_path / "cache").complete(
        requests_df, ModelRouter(provider)
    )
    assert rows(first_run.answers, "id", "from_cache", "same_key_requests") == [
        (1, False, 2),
        (2, False, 2),
        (3, False, 1),
        (4, False, 1),
    ]
    assert rows(second_run.answers.filter("from_cache"), "id", "content") == rows(
        first_run.answers.filter("error_text IS NULL"), "id", "content"
    )
    assert (
        first_run.requests_sent,
        second_run.requests_sent,
        second_run.cache_size,
    ) == (3, 1, 2)
    assert sorted(get_prompts()) == ["a", "a", "bad", "bad"]
    cache.clear()
    assert cache.size() == 0


def test_cached_router_deduplicates_texts_and_resends_only_failures(
    spark, frame, tmp_path
):
    def enrich(texts, provider):
        router = CachedRouter(ResponseCache(spark, tmp_path / "cache"), provider)
        return rows(
            enrich_text(frame("text string", texts), "text", router, ["summary"])
        )

    uppercase_provider = offline.item_provider(
        "m", lambda item: {"summary": item["text"].upper()} if item["text"] else None
    )
    provider, get_prompts = record_prompts(uppercase_provider, tmp_path)
    assert enrich(["a"], unavailable_provider()) == [("a", "")]
    assert enrich(["a", "a", "", None], provider) == [
        (None, ""),
        ("", ""),
        ("a", "A"),
        ("a", "A"),
    ]
    assert enrich(["b", "a", ""], provider) == [("", ""), ("a", "A"), ("b", "B")]
    assert sorted(
        entry["item"]["text"]
        for prompt in get_prompts()
        for entry in json.loads(prompt)
    ) == ["", "", "a", "b"]


def test_cached_router_includes_attachment_in_cache_key(spark, frame, tmp_path):
    provider, get_prompts = record_prompts(offline.embedded_record_provider(), tmp_path)
    router = CachedRouter(ResponseCache(spark, tmp_path / "cache"), provider)
    documents_df = frame(
        "content binary",
        [b"<record>1</record>", b"<record>1</record>", b"<record>2</record>"],
    )
    for _ in range(2):
        result_df = router.complete(
            documents_df, "t", "read this", [], attachment=col("content")
        )
        assert rows(result_df, "_content") == [("1",), ("1",), ("2",)]
    assert len(get_prompts()) == router.take_calls(spark).count() == 2


def test_pricing_uses_longest_literal_prefix_match(frame):
    price_rows = [
        ("p", "m-5-lite", 1.0, 1.0),
        ("p", "", 100.0, 100.0),
        ("p", "m-5", 10.0, 20.0),
        ("p", "m_4", 7.0, 7.0),
    ]
    prices_df = frame(
        "provider string, model_prefix string, input_usd double, output_usd double",
        price_rows,
    )
    call_rows = [
        ("p", "m-5-lite-2", 10**6, None, 10.0),
        ("p", "m-5", 10**6, 10**6, None),
        ("p", "m-4", 10**6, 0, 30.0),
        ("p", None, 0, 0, None),
        ("local", "m-5", 9, 9, None),
    ]
    priced_df = price_calls(
        frame(
            "provider string, model_name string, input_tokens long, output_tokens long, latency_ms double",
            call_rows,
        ),
        prices_df,
    )
    assert rows(priced_df, "model_prefix", "cost_usd") == [
        (None, 0.0),
        ("", 0.0),
        ("", 100.0),
        ("m-5", 30.0),
        ("m-5-lite", 1.0),
    ]
    usage = rows(
        usage_by_provider(priced_df),
        "provider",
        "call_count",
        "cost_usd",
        "avg_latency_ms",
    )
    assert usage == [
        ("TOTAL", 5, 131.0, 20.0),
        ("local", 1, 0.0, 0.0),
        ("p", 4, 131.0, 20.0),
    ]
    assert rows(usage_by_provider(priced_df.limit(0))) == [
        (True, "TOTAL", 0, 0, 0, 0.0, 0.0)
    ]


def test_redaction_masks_longest_name_first_and_flags_unchecked_rows(frame):
    entities = [
        {"column": "note", "text": text, "type": "PERSON"}
        for text in ("Ada", "Ada Quill", "")
    ]
    router = ModelRouter(
        offline.item_provider(
            "names",
            lambda item: {"entities": [*entities, {"column": "id", "text": "1"}, None]},
        )
    )
    df = frame("id string, note string", [("1", "Ada Quill met Ada."), ("2", None)])
    assert rows(redact_with_model(df, router, ["note"]), "id", "note") == [
        ("1", "*** met ***."),
        ("2", None),
    ]
    unchecked_df = redact_with_model(df, ModelRouter(unavailable_provider()), ["note"])
    assert set(rows(unchecked_df.select(inline("pii_found")))) == {
        ("note", "not_checked")
    }
    fully_masked_df = redact_with_model(
        df, ModelRouter(unavailable_provider()), ["note"], withhold_unchecked=True
    )
    assert rows(fully_masked_df, "id", "note") == [("1", "***"), ("2", None)]


def test_redaction_masks_detected_name_across_rows_and_fully_masks_unchecked_rows(
    frame,
):
    results = {
        "I am Ada": {"entities": [{"column": "note", "text": "Ada"}]},
        "Ask Ada": {"entities": []},
        "Bo": {},
    }
    router = ModelRouter(
        offline.item_provider("names", lambda item: results.get(item["note"]))
    )
    masked_df = redact_with_model(
        frame("note string", [*results, "Cy"]), router, withhold_unchecked=True
    )
    assert rows(masked_df, "note", "pii_found.pii_type") == [
        *[("***", ["not_checked"])] * 2,
        ("Ask ***", []),
        ("I am ***", ["other"]),
    ]


def test_reading_masked_rows_does_not_reparse_replies(frame):
    masked_df = redact_with_model(
        frame("customer_name string", ["Ada", None]),
        ModelRouter(offline.name_detection_provider()),
    )
    assert "parseJson" not in get_physical_plan(masked_df)
    assert rows(masked_df, "customer_name", "pii_found.pii_type") == [
        (None, []),
        ("***", ["person"]),
    ]


def test_failed_validation_request_marks_rows_unchecked_not_invalid(frame):
    findings_df = validate_semantically(
        frame("id int", [1, 1, 2]), ["id"], ModelRouter(unavailable_provider())
    )
    assert rows(findings_df) == [
        (1, "not_checked", "warning"),
        (2, "not_checked", "warning"),
    ]
    assert rows(summarize_semantic_validation(findings_df)) == [(True, 0, 2)]


def test_invalid_explanation_fields_are_ignored(frame):
    results = {
        1: {"type": "typo", "severity": "info", "confidence": 7, "explanation": ""},
        2: None,
    }
    schema = "id int, anomaly_type string, severity string, confidence double, explanation string"
    findings_df = frame(
        schema, [(key, "data_error", "warning", 0.3, "far") for key in results]
    )
    explained_df = explain_findings(
        findings_df,
        ModelRouter(offline.item_provider("m", lambda item: results[item["id"]])),
    )
    assert rows(explained_df) == [
        (1, "data_error", "info", 0.3, "far", "investigate"),
        (2, "data_error", "warning", 0.3, "far", ""),
    ]


@pytest.mark.parametrize(
    "provider",
    [unavailable_provider(), constant_provider("It looks fine to me.")],
    ids=["outage", "chatter"],
)
def test_commentary_falls_back_to_computed_metrics(frame, provider):
    df = frame("id int, name string", [(1, "a"), (2, None)])
    router = ModelRouter(provider)
    summary_df = stage(commentary.summarize_columns(df, "id")).frame
    assert collect_by_key(summary_df, "column_name")["id"].samples == ["1", "2"]
    description = commentary.describe_profile(summary_df, "people", router)
    assert rows(
        description.columns, "column_name", "description", "issues", "quality_score"
    ) == [
        ("id", "", [], 100),
        ("name", "", [], 85),
    ]
    narrative_df = commentary.narrate_quality(
        compute_quality_scores(df, dt.datetime(2026, 1, 1)), "people", router
    )
    assert rows(narrative_df, "summary", "critical_issues") == [
        ("Quality score: 88/100", [])
    ]
    (advice,) = commentary.advise_with_model(summary_df, "people", router).collect()
    assert advice.transforms == [] and advice.warnings[0].startswith("No advice")


def test_mapping_to_unknown_column_is_dropped(frame):
    mappings = [
        {"source_column": "a", "target_column": "x", "confidence": 0.9},
        {"source_column": "b", "target_column": "invented"},
    ]
    source_df = frame("column_name string", ["a", "b"])
    target_df = frame("column_name string", ["x"])
    mapping_df = map_columns_with_model(
        source_df,
        target_df,
        ModelRouter(constant_provider(json.dumps({"mappings": mappings}))),
    )
    assert rows(mapping_df) == [("a", "x", 0.9, None), ("b", None, None, None)]


def test_mapping_prefers_highest_confidence_and_rejects_out_of_range_confidence(frame):
    def make_provider(*confidences):
        mappings = [
            {"source_column": s, "target_column": "x", "confidence": c}
            for s, c in zip("ab", confidences)
        ]
        return constant_provider(json.dumps({"mappings": mappings}))

    router = ModelRouter(make_provider(7, 0.1), make_provider(0.6, 0.8))
    mapping_df = map_columns_with_model(
        frame("column_name string", ["a", "b"]), ["x", "y"], router
    )
    assert rows(mapping_df) == [("a", None, None, None), ("b", "x", 0.8, None)]


def test_chat_provider_sends_attachments_and_parses_token_usage(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response_body = {
            "model": "m-1",
            "choices": [{"message": {"content": "hi"}, "finish_reason": "length"}],
            "usage": {"prompt_tokens": 3, "completion_tokens": 1},
        }
        return io.StringIO(json.dumps(response_body))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    client = chat_provider(
        "hosted", "https://models.example/v1/", "m", "MODEL_KEY"
    ).connect()
    assert client(
        Request("read this", "be brief", attachment=b"GIF8", media_type="image/gif")
    ) == Reply("hi", 3, 1, "m-1", truncated=True)
    assert (
        sent_requests[0].full_url,
        sent_requests[0].get_header("Authorization"),
    ) == (
        "https://models.example/v1/chat/completions",
        "Bearer not-a-real-key",
    )
    system_message, user_message = json.loads(sent_requests[0].data)["messages"]
    assert (
        system_message["content"] == "be brief"
        and user_message["content"][0]["image_url"]["url"]
        == "data:image/gif;base64,R0lGOA=="
    )
