"""Infer each site's page template and use it to extract article text.

Follows Arasu and Garcia-Molina (2003). A token is a block element or text block, qualified by its DOM path. Its
*occurrence vector* holds its count in each of the host's pages. Tokens with the same vector form an *equivalence
class*, meaning the same part of the template generated them. The template consists of the classes that are frequent,
contain markup, are consistently ordered and nest within each other. The gaps between template tokens are the slots.

Vectors are compared by a sum of hashes, which Spark pre-aggregates before the shuffle, so no task has to collect all
of a host's pages.
"""

from collections import Counter
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.arrays import run_slices
from tablewright.llm.articles import Template, extract_article_text
from tablewright.llm.batches import append_columns, map_chunks, map_groups
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.html_outline import parse_outline
from tablewright.llm.urls import extract_host
from tablewright.operators.joins import join_dimension
from tablewright.scratch import stage

# A slot is boilerplate (e.g. rotating ads) if its ratio of distinct text is below this fraction of the main slot's.
_BOILERPLATE_NOVELTY_THRESHOLD = 0.5
# Templates with more tokens than this are filtered per page instead of joined in full. This does not affect results.
_SMALL_TEMPLATE_MAX_TOKENS = 1_000

_TEMPLATE_CONTENT_COLUMNS = ("fixed_texts", "slots", "slot_chars", "stock_slots")
_TOKEN_SCHEMA = (
    "token bigint, page bigint, host string, parent bigint, depth int, label string, slot bigint, place int, "
    "times int, chars bigint"
)
_TEMPLATE_SCHEMA = (
    "host string, classes array<struct<class_id: bigint, nested_in: bigint, pages: bigint, labels: array<string>>>, "
    "fixed_texts array<bigint>, slots array<bigint>, slot_chars array<double>, stock_slots array<bigint>"
)


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_order_share: float = 0.5
) -> DataFrame:
    """Infer templates from all ``url`` and ``html`` rows, returning one row per host that has a template.

    Pages without a host are ignored. A class must occur in at least ``min_pages`` pages that are not all identical,
    regardless of the host's page count. Its tokens must have the same order in at least ``min_order_share`` of the
    pages that contain them.

    - classes: the equivalence classes, each with its parent class, page count and element labels
    - fixed_texts: the tokens of the template's static text
    - slots, slot_chars: the container paths, and the mean number of distinct, non-link text characters in each
    - stock_slots: the boilerplate slots, which are mostly filled from a small set of recurring texts
    """
    host_pages = (
        _prepare_pages(pages)
        .filter("host != ''")
        .select("host", "text", xxhash64("text").alias("page"))
    )
    page_tokens = stage(
        map_chunks(host_pages, _token_rows, _TOKEN_SCHEMA), "page-tokens"
    ).frame

    vector_hash = F.sum(xxhash64("page", "times").cast("decimal(28, 0)"))
    token_stats = page_tokens.groupBy("token", "host", "parent", "depth", "label").agg(
        xxhash64("host", vector_hash).alias("class_id"),
        count("*").alias("pages"),
        (F.min("page") != F.max("page")).alias("pages_differ"),
        F.sum("times").alias("times"),
        F.sum("chars").alias("chars"),
        F.max("chars").alias("size"),
        F.min("slot").alias("slot"),
    )
    site_tokens = stage(token_stats, "site-tokens").frame
    frequent_tokens = site_tokens.filter(
        (col("pages") >= min_pages) & col("pages_differ")
    ).drop("pages_differ")
    markup_classes = frequent_tokens.filter(isnotnull("label")).select("class_id")
    members = stage(
        frequent_tokens.join(markup_classes, "class_id", "left_semi"), "class-members"
    ).frame

    positions = join_dimension(
        page_tokens.select("token", "page", "place"),
        members.select("token", "class_id"),
        ["token"],
        "inner",
    )
    order_hash = xxhash64(sort_array(collect_set(struct("place", "token")))["token"])
    order_counts = (
        positions.groupBy("class_id", "page")
        .agg(order_hash.alias("order"))
        .groupBy("class_id", "order")
        .count()
    )
    order_shares = order_counts.groupBy("class_id").agg(
        (F.max("count") / F.sum("count")).alias("share")
    )
    valid_members = members.join(
        order_shares.filter(col("share") >= min_order_share), "class_id", "left_semi"
    )
    distinct_text_sizes = site_tokens.groupBy(col("slot").alias("token")).agg(
        F.sum("size").alias("new_chars")
    )
    member_stats = valid_members.join(distinct_text_sizes, "token", "left").fillna(
        0, "new_chars"
    )
    return map_groups(
        member_stats.withColumn("site", xxhash64("host")),
        "site",
        _build_template_trees,
        _TEMPLATE_SCHEMA,
        ["depth", "token"],
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, joining blocks with two newlines.

    The article is the slot with the most text across the host's pages, so a page with a two-word article and a long ad
    still yields the two words. Static and boilerplate text within the slot is dropped. By default, templates are
    inferred from ``pages``. Elements marked up as menus, ads, forms, comments and so on are always excluded, as are
    link or record lists after the article, because a template cannot distinguish them from the article. Pages without
    a template fall back to their own text and markup.

    Null or empty html, or a page without an article, yields an empty string. Every row gets its own result, even with
    a null or duplicate url or id. Empty input returns an empty DataFrame.
    """
    templates = infer_templates(pages) if templates is None else templates
    pages_with_templates = _join_templates(_prepare_pages(pages), templates)
    extracted = append_columns(
        pages_with_templates, _extract_articles, "article string"
    )
    return restore_columns(
        extracted.withColumns({"html": col("text"), "text": col("article")}),
        pages,
        "text",
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    isolated = isolate_inputs(pages, url="string", html="string")
    return isolated.withColumnRenamed("html", "text").withColumn(
        "host", extract_host(col("url"))
    )


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to its host's template: in full (with ``page`` 0) if small, otherwise only the page's subset."""
    is_large = size("fixed_texts") + size("slots") > _SMALL_TEMPLATE_MAX_TOKENS
    # Templates without slots were inferred from pages with identical text and carry no information.
    staged = stage(
        templates.drop("classes").filter(size("slots") > 0),
        "templates",
        large=count_if(is_large),
    )
    if not staged.metrics["large"]:
        return join_dimension(pages.withColumn("page", lit(0)), staged, ["host"])

    large_templates = staged.frame.filter(is_large)
    small_templates = staged.frame.filter(~is_large).withColumn("page", lit(0))
    flagged_pages = join_dimension(
        pages, large_templates.select("host", lit(True).alias("split")), ["host"]
    )
    flagged_pages = flagged_pages.withColumn(
        "page", when(col("split"), xxhash64("text")).otherwise(0)
    )
    page_tokens = map_chunks(
        flagged_pages.filter("split").select("host", "text", "page"),
        _token_rows,
        _TOKEN_SCHEMA,
    )
    subsets = _template_subsets_by_page(
        page_tokens.select("host", "page", "token"), large_templates
    )
    return join_dimension(
        flagged_pages.drop("split"),
        subsets.unionByName(small_templates),
        ["host", "page"],
    )


def _template_subsets_by_page(
    page_tokens: DataFrame, templates: DataFrame
) -> DataFrame:
    """For each page, return its host's template restricted to the tokens in that page."""
    fixed_texts = templates.select(
        "host", explode("fixed_texts").alias("token"), lit(True).alias("fixed")
    )
    boilerplate_slots = templates.select(
        "host", explode("stock_slots").alias("token"), lit(True).alias("stock")
    )
    slots = templates.select(
        "host", inline(arrays_zip("slots", "slot_chars")).alias("token", "chars")
    )
    token_roles = fixed_texts.unionByName(
        boilerplate_slots, allowMissingColumns=True
    ).unionByName(slots, allowMissingColumns=True)
    matched_tokens = join_dimension(
        page_tokens, token_roles, ["host", "token"], "inner", costly_facts=True
    )
    token = col("token")
    subsets = matched_tokens.groupBy("host", "page").agg(
        collect_set(when(col("fixed"), token)).alias("fixed_texts"),
        collect_set(when(col("stock"), token)).alias("stock_slots"),
        collect_set(when(isnotnull("chars"), struct("token", "chars"))).alias("slots"),
    )
    return subsets.withColumns(
        {"slots": col("slots.token"), "slot_chars": col("slots.chars")}
    )


def _token_rows(chunk: pa.RecordBatch) -> list:
    """Emit one row per distinct token per page. ``chars`` counts non-link characters in a text block or container."""
    rows = []
    for host, html, page in zip(
        *(chunk[name].to_pylist() for name in ("host", "text", "page"))
    ):
        outline = parse_outline(host, html)
        elements, token_attrs, occurrences, char_counts = (
            outline.elements,
            {},
            Counter(),
            Counter(),
        )
        for element in elements:
            parent_path = elements[element.parent].path
            token_attrs.setdefault(
                element.path,
                (parent_path, element.depth, element.label, None, element.place),
            )
            occurrences[element.path] += 1
        for block, slot in zip(outline.blocks, outline.slots()):
            element = elements[block.element]
            slot_path = elements[slot].path
            token_attrs.setdefault(
                block.token,
                (element.path, element.depth + 1, None, slot_path, block.place),
            )
            occurrences[block.token] += 1
            char_counts[block.token] += block.unlinked_chars
            char_counts[slot_path] += block.unlinked_chars
        rows += [
            (token, page, host, *attrs, occurrences[token], char_counts[token])
            for token, attrs in token_attrs.items()
        ]
    return list(zip(*rows))


def _build_template_trees(members: pa.RecordBatch) -> list:
    """Build each host's template tree from the root, adding a token only if its parent is already in the tree."""
    templates = []
    for site_slice in run_slices(members["site"].to_numpy()):
        nodes, classes, fixed_texts = {}, {}, []
        for token in members[site_slice].to_pylist():
            parent = nodes.get(token["parent"])
            if token["depth"] and not parent:
                continue
            class_attrs = {
                "nested_in": parent and parent["class_id"],
                "pages": token["pages"],
                "labels": [],
            }
            token_class = classes.setdefault(
                token["class_id"], {"class_id": token["class_id"], **class_attrs}
            )
            if token["label"] is None:
                fixed_texts.append(token["token"])
                nodes[token["slot"]]["new_chars"] -= token["size"]
            else:
                nodes[token["token"]] = token
                token_class["labels"].append(token["label"])
        host = members["host"][site_slice.start].as_py()
        templates.append(
            (host, list(classes.values()), fixed_texts, *_slot_columns(nodes.values()))
        )
    return list(zip(*templates))


def _slot_columns(
    elements: Collection[dict],
) -> tuple[list[int], list[float], list[int]]:
    slots = [element for element in elements if element["new_chars"] > 0]
    novelty = {slot["token"]: slot["new_chars"] / slot["chars"] for slot in slots}
    main_slot = max(slots, key=lambda slot: slot["new_chars"], default=None)
    boilerplate_slots = [
        path
        for path, ratio in novelty.items()
        if ratio < _BOILERPLATE_NOVELTY_THRESHOLD * novelty[main_slot["token"]]
    ]
    return (
        list(novelty),
        [slot["new_chars"] / slot["times"] for slot in slots],
        boilerplate_slots,
    )


def _extract_articles(chunk: pa.RecordBatch) -> list:
    articles, template_cache = [], {}
    for row_idx, (host, page, html) in enumerate(
        zip(*(chunk[name].to_pylist() for name in ("host", "page", "text")))
    ):
        if (host, page) not in template_cache:
            fixed_texts, slots, slot_chars, boilerplate_slots = (
                chunk[name][row_idx].as_py() or () for name in _TEMPLATE_CONTENT_COLUMNS
            )
            template_cache[host, page] = Template(
                set(fixed_texts), dict(zip(slots, slot_chars)), set(boilerplate_slots)
            )
        articles.append(
            extract_article_text(parse_outline(host, html), template_cache[host, page])
        )
    return [articles]
