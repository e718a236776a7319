"""All sites and pages in this module, including the malformed ones, are synthetic test data."""

import html
import re

import pytest

from tablewright.llm.html_outline import parse_outline
from tablewright.llm.page_templates import infer_templates, extract_main_text
from tablewright.llm.queries import page_main_texts
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import random_prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(rng, title, paragraphs):
    """Build a page without semantic markup, so only the site template can identify its boilerplate."""
    comments = "".join(
        f"<div class=k><p>{random_prose(rng, 1, 15)}</p></div>"
        for _ in range(rng.randint(0, 12))
    )
    return (
        f"<html><body class=p{rng.randrange(99)}><div class=t>The Daily Lamp, all the light that is fit to print</div>"
        f"<div class=v>{random_prose(rng, 1, 25)}</div><div class=w><h1>{title}</h1><div class=x>"
        f"{''.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}<p>Please tell a friend.</p></div></div>"
        f"<div class=y>{comments}</div></body></html>"
    )


def test_template_separates_article_from_unmarked_boilerplate(frame, draw, either_join):
    articles = [
        [f"Title {page_id}", *random_prose(draw, draw.randint(1, 6)).split("\n")]
        for page_id in range(20)
    ]
    articles[0][1:], articles[1][1:] = ["Two words."], []
    for article in articles[10:]:
        article.append("Half of the articles end with this line.")
    pages = [
        (
            n,
            "https://lamp.example/",
            make_non_semantic_page(draw, blocks[0], blocks[1:]),
        )
        for n, blocks in enumerate(articles)
    ]
    df = frame(PAGE_SCHEMA, pages)
    templates_df = infer_templates(df)
    assert rows(extract_main_text(df, templates_df), "page_id", "text") == list(
        enumerate(map("\n\n".join, articles))
    )

    root, *nested = templates_df.first().classes
    assert (root.nested_in, root.pages) == (None, 20) and {
        "body",
        "div.x",
        "h1",
    } <= set(root.labels)
    assert {(child.nested_in, *child.labels) for child in nested} == {
        (root.class_id, "p"),
        (root.class_id, "div.k", "p"),
    }


LAYOUTS = {
    "nameless": "<div><ul>{links}</ul></div><div>{teaser}</div><div><h1>{title}</h1>{body}</div><div>The end</div>",
    "table": "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<td><h4>Also</h4>{teaser}</table>",
    "hashed": "<div class=c1>{teaser}</div><div class=c2><div class=x7ad3><h1>{title}</h1>{body}</div></div>",
    "crowded": "<article><h1>{title}</h1><div class=q>{advert}</div>{body}<ul>{links}</ul>{remarks}</article>",
}


def test_extracts_common_layouts_without_semantic_class_names(frame, draw):
    ads = random_prose(draw, 3, 20).split("\n")
    pages = []
    expected = []
    for page_id, (host, layout) in enumerate(list(LAYOUTS.items()) * 12):
        title, first, item, last = random_prose(draw).split("\n")
        parts = {
            "title": title,
            "body": f"<p>{first}</p><h2>Part {page_id}</h2><ul><li>{item} <a href=/>here</a></ul><p>{last}</p>",
            "links": "".join(
                f"<li><a href=/>{random_prose(draw, 1, 5)}</a>" for _ in range(4)
            ),
            "teaser": random_prose(draw, 1, 20),
            "advert": draw.choice(ads),
            "remarks": "".join(
                f"<div class=r><h4>Guest</h4><p>{random_prose(draw, 1)}</div>"
                for _ in range(page_id % 3 * 2)
            ),
        }
        pages.append((page_id, f"https://{host}.example/", layout.format(**parts)))
        expected.append(
            (
                page_id,
                "\n\n".join([title, first, f"Part {page_id}", f"{item} here", last]),
            )
        )
    assert (
        rows(extract_main_text(frame(PAGE_SCHEMA, pages)), "page_id", "text")
        == expected
    )


def make_simple_pages(host, page_ids):
    return [
        (
            n,
            f"https://{host}.example/",
            f"<main><p>The story with the number {n}</p></main>",
        )
        for n in page_ids
    ]


def test_infers_template_for_rare_layout_on_large_host(frame, draw):
    articles = [
        [f"Title {page_id}", *random_prose(draw, 3).split("\n")] for page_id in range(6)
    ]
    pages = [
        (
            n,
            "https://lamp.example/",
            make_non_semantic_page(draw, blocks[0], blocks[1:]),
        )
        for n, blocks in enumerate(articles)
    ]
    duplicates = [
        (n, "https://lamp.example/", "<main><pre>Copied</pre></main>")
        for n in range(6, 12)
    ]
    result_df = extract_main_text(
        frame(
            PAGE_SCHEMA,
            pages + duplicates + make_simple_pages("lamp", range(12, 1_000)),
        )
    )
    expected = [*map("\n\n".join, articles), *["Copied"] * 6]
    assert rows(result_df.filter("page_id < 12"), "page_id", "text") == list(
        enumerate(expected)
    )


def test_handles_hundreds_of_layouts_per_host(frame, either_join):
    layout = "<div class=k{0}x><p>The story with the number {1}</p><p>Tell a friend.</p></div><div class=z>{2}</div>"
    pages = [
        (
            n,
            "https://lamp.example/",
            layout.format(n // 5, n, "Buy " * 12 * (n % 5 == 0)),
        )
        for n in range(3_000)
    ]
    result_df = extract_main_text(
        frame(PAGE_SCHEMA, pages + make_simple_pages("small", range(3_000, 3_010)))
    )
    assert_same_rows(
        result_df.select("page_id", "text"),
        [(n, f"The story with the number {n}") for n in range(3_010)],
    )


def test_inconsistently_ordered_tokens_form_no_equivalence_class(frame, draw):
    def make_page(page_id):
        elements = (
            draw.sample(["<dl></dl>", "<ol></ol>", "<pre></pre>", "<ul></ul>"], 4)
            if page_id % 2
            else []
        )
        return (
            page_id,
            "https://lamp.example/",
            f"<main>{''.join(elements)}<p>{random_prose(draw)}</p></main>",
        )

    (template,) = infer_templates(
        frame(PAGE_SCHEMA, [make_page(page_id) for page_id in range(40)])
    ).collect()
    assert [token_class.labels for token_class in template.classes] == [
        ["", "main", "p"]
    ]


def test_article_repeated_across_host_is_not_treated_as_boilerplate(frame, draw):
    text = random_prose(draw, 1)
    pages = [
        (n, "https://copies.example/", f"<nav>Home</nav><div><p>{text}</p></div>")
        for n in range(8)
    ]
    pages += [
        (n, "https://near.example/", f"<div><p>{text}</p><p>{n}</p></div>")
        for n in range(8, 16)
    ]
    expected = [(n, text if n < 8 else f"{text}\n\n{n}") for n in range(16)]
    assert (
        rows(extract_main_text(frame(PAGE_SCHEMA, pages)), "page_id", "text")
        == expected
    )


def test_page_without_template_falls_back_to_markup_heuristics(frame, draw):
    long_text = random_prose(draw, 1, 80)
    cases = {
        f"<header><h1>Site</h1></header><div>{long_text}</div><article><header><h1>Title</h1><p>By us</p></header>"
        f"<section><p>One</p><div class='x ad-slot'>{long_text}</div></section><section><p>Two<form>Mail</form></section>"
        f"<div id=comments><article>{long_text}</article></div></article><aside>{long_text}</aside>": "Title\n\nOne\n\nTwo",
        f"<form><div class=has-sidebar><h1>Title</h1><p>{long_text}</div><footer>End</footer></form>": f"Title\n\n{long_text}",
        f"<div><a href=/>{long_text}</a></div><div id=story><div>One</div><div>Two</div></div>": "One\n\nTwo",
        f"<article></article><footer>{long_text}</footer>": "",
        "Bare &amp; plain": "Bare & plain",
        None: "",
    }
    pages_df = frame("url string, html string", [(None, page) for page in cases])
    assert_same_rows(extract_main_text(pages_df).select("html", "text"), cases.items())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&#233;&lt;i&gt;<br>d</p>", ["a bc é<i> d"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        ("<P><b>a<br><p>b<ul><li>c<li>d</ul>e</i></div>", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>"</p><p>"</SCRIPT><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        (
            '<p title="1 > 0">a < b<button>OK</button><span hidden>x</span><svg/> c',
            ["a < b c"],
        ),
        ("<p>a<script>never closed", ["a"]),
        ('<p>a<a href="cut off', ["a"]),
        pytest.param("<div>" * 20_000 + "a" + "</span><!" * 20_000, ["a"], id="deep"),
    ],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_outline("", page).blocks] == blocks


def test_main_text_query_returns_article_blocks(spark, data_dir, duck):
    expected = []
    for page_id, url, page in duck.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_texts(spark, data_dir), expected)
