"""Deterministic offline providers for dry runs, demos and tests.

They use the same protocol as a hosted model, including code fences, but return rule-based responses.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Callable, Mapping
from difflib import SequenceMatcher
from itertools import product

import regex
from pyspark.sql import DataFrame

from tablewright.frames import collect_bounded
from tablewright.models.providers import Provider, Reply, Request

MAX_LEXICON_TERMS = 200_000

_WORD_PATTERN = regex.compile(r"\p{L}+")


def digest_provider(
    name: str = "digest", refuses: Callable[[str], bool] = lambda prompt: False
) -> Provider:
    """Create a provider that returns the prompt's SHA-256 digest, or raises if ``refuses(prompt)`` is true."""

    def client(request: Request) -> Reply:
        if refuses(request.prompt):
            raise ValueError("prompt refused")
        prompt_bytes = request.prompt.encode()
        return Reply(
            hashlib.sha256(prompt_bytes).hexdigest(), len(prompt_bytes), 16, name
        )

    return Provider(name, lambda: client)


def embedded_record_provider() -> Provider:
    """Create a fake vision provider that returns the text between <record> and </record> in the attachment."""

    def client(request: Request) -> Reply:
        match = re.search(rb"(?s)<record>(.*?)</record>", request.attachment or b"")
        if not match:
            raise ValueError("nothing legible in the document")
        return Reply(
            match[1].decode(),
            len(request.attachment) // 4,
            len(match[1]) // 4,
            "embedded-record",
        )

    return Provider("offline", lambda: client)


def lexicon_enrichment_provider(lexicon: DataFrame) -> Provider:
    """Create a provider that enriches text by lexicon lookup, returning no result if no term matches."""
    lexicon_rows = collect_bounded(
        lexicon.select("term", "kind", "tag"), MAX_LEXICON_TERMS, "lexicon terms"
    )
    entries = {
        term: (kind, term if kind == "entity" else tag)
        for term, kind, tag in lexicon_rows
    }

    def enrich_item(item: dict) -> dict | None:
        match_counts = Counter(
            entries[word]
            for word in map(str.lower, _WORD_PATTERN.findall(item["text"]))
            if word in entries
        )
        if not match_counts:
            return None
        ranked_matches = sorted(
            match_counts, key=lambda match: (-match_counts[match], match)
        )
        positive_count = match_counts["sentiment", "positive"]
        negative_count = match_counts["sentiment", "negative"]
        tie_label = "mixed" if positive_count else "neutral"
        label = (
            tie_label
            if positive_count == negative_count
            else ("negative", "positive")[positive_count > negative_count]
        )
        return {
            "sentiment": {
                "label": label,
                "score": (positive_count - negative_count)
                / max(positive_count + negative_count, 1),
            },
            "entities": [
                {"text": term}
                for kind, term in sorted(match_counts)
                if kind == "entity"
            ],
            "category": next(
                (tag for kind, tag in ranked_matches if kind == "topic"), ""
            ),
            "language": next(
                (tag for kind, tag in ranked_matches if kind == "language"), ""
            ),
        }

    return item_provider("lexicon", enrich_item)


def first_sentence_provider() -> Provider:
    """Create a provider that returns the first sentence of a text as its summary."""
    return item_provider(
        "opening-sentence",
        lambda item: {
            "summary": re.split(r"(?<=[.!?]) ", " ".join(item["text"].split()))[0]
        },
    )


def name_detection_provider(name_column: str = "customer_name") -> Provider:
    """Create a provider that reports every non-empty value of ``name_column`` as a PERSON entity."""

    def detect_entities(item: dict) -> dict:
        name = item.get(name_column)
        return {
            "entities": (
                [{"column": name_column, "text": name, "type": "PERSON"}]
                if name
                else []
            )
        }

    return item_provider("name-spotter", detect_entities)


def pattern_detection_provider(patterns: Mapping[str, str], declines: str) -> Provider:
    """Create a provider that detects entities using ``patterns``, a mapping of entity type to regex.

    Rows containing the substring ``declines`` are omitted from the response.
    """

    def detect_entities(item: dict) -> dict | None:
        entities = [
            {"column": name, "text": match[0], "type": entity_type}
            for name, text in item.items()
            for entity_type, pattern in patterns.items()
            for match in regex.finditer(pattern, text)
        ]
        return (
            None
            if any(declines in text for text in item.values())
            else {"entities": entities}
        )

    return item_provider("pattern-spotter", detect_entities)


def passenger_validation_provider() -> Provider:
    """Create a provider that flags implausible ages, negative fares and children travelling alone."""

    def validate_passenger(item: dict) -> dict:
        age, fare = (
            float("nan" if item[name] is None else item[name])
            for name in ("age", "fare")
        )
        errors = {"implausible_age": age < 0 or age > 120, "negative_fare": fare < 0}
        is_child_alone = 0 <= age < 12 and item["sibsp"] == 0 and item["parch"] == 0
        return {
            "errors": [name for name in errors if errors[name]],
            "warnings": ["child_alone"] if is_child_alone else [],
        }

    return item_provider("passenger-auditor", validate_passenger)


def bulk_order_triage_provider() -> Provider:
    """Create a provider that classifies bulk orders as legitimate outliers.

    To simulate a real model, it omits some findings and returns partial results for others.
    """

    def classify_finding(item: dict) -> dict | None:
        quantity = item.get("quantity")
        if quantity is None or quantity > 30_000:
            return None
        if quantity <= 100:
            return {"type": "typo", "severity": "critical"}
        details = {
            "explanation": f"A bulk order of {quantity} units",
            "action": "ignore",
            "confidence": 0.4,
        }
        return {"type": "legitimate_outlier", "severity": "info", **details}

    return item_provider("bulk-order-triage", classify_finding)


def profile_description_provider() -> Provider:
    """Create a provider that derives descriptions and recommendations from a profile's data types and null rates."""

    def describe_columns(message: dict) -> dict:
        columns = message["columns"]
        null_issues = {
            entry["column_name"]: f"{entry['null_pct']:.0f}% missing"
            for entry in columns
            if entry["null_pct"] > 5
        }
        negative_columns = [
            entry["column_name"] for entry in columns if entry.get("min_value", 0) < 0
        ]
        notes = [
            {
                "column_name": (name := entry["column_name"]),
                "semantic_type": "id" if name.endswith("_id") else entry["data_type"],
                "description": f"{entry['unique_count']} distinct {entry['data_type']} values.",
                "issues": [
                    issue
                    for issue in (
                        null_issues.get(name),
                        name in negative_columns and "negative values",
                    )
                    if issue
                ],
            }
            for entry in columns
        ]
        return {
            "summary": f"{message['dataset']} has {columns[0]['row_count']} rows and {len(columns)} columns.",
            "columns": notes,
            "recommendations": [f"Fill or drop {name}" for name in null_issues],
            "transforms": [
                {
                    "step_name": "fill_nulls",
                    "description": f"Fill {name}",
                    "priority": "medium",
                    "reason": reason,
                }
                for name, reason in null_issues.items()
            ],
            "validations": [f"{name} >= 0" for name in negative_columns],
            "schema": {entry["column_name"]: entry["data_type"] for entry in columns},
        }

    return json_provider("profile-commentator", describe_columns)


def quality_summary_provider() -> Provider:
    """Create a provider that reports the low-scoring dimensions of a quality scorecard."""

    def summarize_scores(scores: dict) -> dict:
        dimensions = (
            "completeness",
            "uniqueness",
            "consistency",
            "accuracy",
            "freshness",
        )
        lowest_dimension = min(dimensions, key=scores.get)
        return {
            "summary": f"{scores['dataset']} scores {scores['overall']} of 100 and is weakest in {lowest_dimension}.",
            "critical_issues": [
                f"{name} is at {scores[name]}"
                for name in dimensions
                if scores[name] < 50
            ],
            "recommendations": [
                f"Improve {name}" for name in dimensions if scores[name] < 90
            ],
        }

    return json_provider("score-narrator", summarize_scores)


def similarity_mapping_provider() -> Provider:
    """Create a provider that proposes mappings between columns of the same type, scored by name similarity.

    String columns must also share a sample value format, and the overlap contributes to their score.
    """

    def get_sample_formats(profile: dict) -> list[str]:
        return [re.sub(r"\d", "9", value) for value in profile.get("samples", [])]

    def score_similarity(source: dict, target: dict) -> float:
        name_similarity = SequenceMatcher(
            None, source["column_name"], target["column_name"]
        ).ratio()
        if source["data_type"] != "string":
            return (1 + name_similarity) / 2
        match_count = sum(
            sample_format in get_sample_formats(target)
            for sample_format in get_sample_formats(source)
        )
        return (
            match_count
            and (1 + name_similarity + match_count / len(get_sample_formats(source)))
            / 3
        )

    def map_columns(message: dict) -> dict:
        mappings = [
            {
                "source_column": source["column_name"],
                "target_column": target["column_name"],
                "confidence": confidence,
            }
            for source, target in product(message["source"], message["target"])
            if source["data_type"] == target["data_type"]
            and (confidence := score_similarity(source, target))
        ]
        return {"mappings": mappings}

    return json_provider("lookalike-mapper", map_columns)


def prefix_mapping_provider(target_by_prefix: Mapping[str, str]) -> Provider:
    """Create a provider that maps each column by the common prefix of its sample values.

    Falls back to the last word of the column name, then the first.
    """

    def map_columns(message: dict) -> dict:
        target_names = {target["column_name"] for target in message["target"]}
        mappings = []
        for source in message["source"]:
            name, samples = source["column_name"], source.get("samples")
            candidates = [
                (target, 0.9)
                for prefix, target in target_by_prefix.items()
                if samples and all(sample.startswith(prefix) for sample in samples)
            ]
            candidates += [(name.split("_")[-1], 0.7), (name.split("_")[0], 0.4)]
            if match := next(
                (candidate for candidate in candidates if candidate[0] in target_names),
                None,
            ):
                mappings.append(
                    {
                        "source_column": name,
                        "target_column": match[0],
                        "confidence": match[1],
                    }
                )
        return {"mappings": mappings}

    return json_provider("prefix-mapper", map_columns)


def json_provider(model_name: str, handler: Callable) -> Provider:
    """Create a provider from a handler that maps the parsed JSON prompt to a JSON-serializable response."""

    def client(request: Request) -> Reply:
        content = f"```json\n{json.dumps(handler(json.loads(request.prompt)))}\n```"
        return Reply(
            content,
            (len(request.system) + len(request.prompt)) // 4,
            len(content) // 4,
            model_name,
        )

    return Provider("offline", lambda: client)


def item_provider(
    model_name: str, item_handler: Callable[[dict], dict | None]
) -> Provider:
    """Create a provider for batched requests from a handler that returns an item's result, or None to omit it."""

    def handle_batch(entries: list[dict]) -> dict:
        results = ((entry["id"], item_handler(entry["item"])) for entry in entries)
        return {
            "results": [
                {"id": item_id, **result}
                for item_id, result in results
                if result is not None
            ]
        }

    return json_provider(model_name, handle_batch)
