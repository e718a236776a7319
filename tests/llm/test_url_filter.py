"""All hosts and URLs in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import col

from tablewright.llm.url_filter import UrlRule, classify_urls, train_url_model
from tablewright.llm.urls import entropy
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import random_words

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(rng, count):
    for _ in range(count):
        site, section, title = random_words(rng, 3)
        yield rng.choice(
            [
                (f"https://{site}.example/{section}/{title}", False),
                (
                    f"https://www.{site}.example/{title}.html?page={rng.randint(1, 99)}",
                    False,
                ),
                (f"https://{site}.invalid/{section}/{title}", True),
                (
                    f"https://www.{site}.example/{title}.exe?page={rng.randint(1, 99)}",
                    True,
                ),
                (f"http://{rng.getrandbits(48):x}.example/{title}", True),
                (f"https://{site}.example/{title}?a=1&b=2&c=3&d=4", True),
            ]
        )


def test_url_model_generalizes_to_unseen_hosts(frame, draw, either_join):
    model = train_url_model(
        frame(
            LABELLED_URL_SCHEMA,
            [*generate_labelled_urls(draw, 1_500), (None, False), ("x", None)],
        ),
        max_rows=1_000,
    )
    classified_df = classify_urls(
        frame(LABELLED_URL_SCHEMA, list(generate_labelled_urls(draw, 500))), model
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.98
    )


def test_longest_matching_rule_takes_precedence(frame):
    rules = [
        UrlRule("block", "test"),
        UrlRule("allow", "news.test", "/en/"),
        UrlRule("block", "shop.example", "/de/"),
    ]
    cases = [
        (
            "https://WWW.News.test/en/1?x=/#y",
            "www.news.test",
            "/en/1",
            "news.test/en/",
            "allow",
        ),
        ("https://news.test/EN/1", "news.test", "/EN/1", "test/", "block"),
        ("https://fakenews.test/en/", "fakenews.test", "/en/", "test/", "block"),
        ("https://news.test?to=http://a.test/", "news.test", "", None, "allow"),
        (
            "a\n://Ü.shop.example/de/\n",
            "Ü.shop.example",
            "/de/\n",
            "shop.example/de/",
            "block",
        ),
        ("https://contest/", "contest", "/", None, "allow"),
        ("news.test/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        frame("url string", [case[0] for case in cases]),
        train_url_model(frame(LABELLED_URL_SCHEMA, [])),
        rules,
    )
    assert_same_rows(classified_df.drop("block_probability"), cases)
    with pytest.raises(ValueError, match="ignore"):
        UrlRule("ignore", "test")


def test_entropy_is_in_bits_per_character(frame):
    entropy_df = frame("text string", ["", "aaa", "a😀", "abcd", "aabc"]).select(
        entropy(col("text"))
    )
    assert rows(entropy_df) == [(0.0,), (0.0,), (1.0,), (1.5,), (2.0,)]
