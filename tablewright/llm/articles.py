"""Article extraction for a single page, using the site's template to identify boilerplate."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from tablewright.llm.html_outline import Outline

# A list or box is treated as a menu when at most this fraction of its text is outside links.
_MENU_UNLINKED_RATIO = 0.2


@dataclass(frozen=True)
class Template:
    """A site template: its fixed texts, the typical page-specific text length per slot, and its boilerplate slots."""

    fixed_texts: Collection[int] = frozenset()
    slot_chars: Mapping[int, float] = field(default_factory=dict)
    stock_slots: Collection[int] = frozenset()


def extract_article_text(outline: Outline, template: Template) -> str:
    """Return the page's headline and main content blocks, separated by blank lines."""
    elements = outline.elements
    slots = outline.slots()
    boilerplate = _flag_boilerplate(outline)
    main_slot = _find_main_slot(outline, slots, boilerplate, template)
    root = _find_article_root(outline, main_slot)
    in_article = outline.below({root})
    embedded = outline.below(
        _find_embedded_boilerplate(outline, slots, root, main_slot, template)
    )

    headlines = [
        block for block in outline.blocks if elements[block.element].tag == "h1"
    ]
    preceding = [
        block
        for block in headlines
        if block.place < elements[root].place and not boilerplate[block.element]
    ]
    title = next(
        (block for block in headlines if in_article[block.element]),
        preceding[-1] if preceding else None,
    )

    is_content = [
        inside and not any(exclusions)
        for inside, *exclusions in zip(in_article, boilerplate, embedded)
    ]
    blocks = [
        block for block in outline.blocks if block is title or is_content[block.element]
    ]
    fixed_chars = sum(
        len(block.text) for block in blocks if block.token in template.fixed_texts
    )
    # If fixed text exceeds the slot's typical length, the host repeats one article across pages, so keep that text.
    if fixed_chars <= template.slot_chars.get(elements[main_slot].path, 0):
        blocks = [block for block in blocks if block.token not in template.fixed_texts]
    return "\n\n".join(block.text for block in blocks)


def _find_main_slot(
    outline: Outline,
    slots: Sequence[int],
    boilerplate: Sequence[bool],
    template: Template,
) -> int:
    """Return the container with the most text, measured site-wide if it is in the template, otherwise on this page."""
    elements = outline.elements
    site_chars = template.slot_chars
    page_chars = Counter()
    for block, slot in zip(outline.blocks, slots):
        if not boilerplate[block.element] and block.token not in template.fixed_texts:
            page_chars[slot] += block.unlinked_chars

    candidates = [index for index in range(len(elements)) if not boilerplate[index]]
    if not any(elements[index].path in site_chars for index in candidates):
        in_content_tag = outline.below(
            {
                index
                for index in candidates
                if elements[index].tag in ("article", "main")
            }
        )
        candidates = [
            index for index in candidates if in_content_tag[index]
        ] or candidates
    return max(
        candidates,
        key=lambda slot: (
            site_chars.get(elements[slot].path, page_chars[slot]),
            page_chars[slot],
        ),
    )


def _find_article_root(outline: Outline, slot: int) -> int:
    """Return the enclosing ``article`` element, falling back to the parent of a repeated slot, or the slot itself."""
    elements, index = outline.elements, slot
    while index and elements[index].tag != "article":
        index = elements[index].parent
    return index or (elements[slot].parent if elements[slot].repeats else slot)


def _find_embedded_boilerplate(
    outline: Outline,
    slots: Sequence[int],
    root: int,
    main_slot: int,
    template: Template,
) -> set[int]:
    """Find unmarked boilerplate in an article: template boxes, menus, and trailing repeated items such as comments."""
    elements = outline.elements
    blocks = outline.blocks
    in_article = outline.below({root})
    boxes = [
        index
        for index in range(root + 1, len(elements))
        if in_article[index] and elements[index].is_box
    ]
    if not boxes:
        return set()
    in_main = [elements[slot].path == elements[main_slot].path for slot in slots]
    main_end = max(
        (
            block.place
            for block, is_main in zip(blocks, in_main)
            if is_main and block.unlinked_chars
        ),
        default=0,
    )
    chars = outline.totals((block.element, len(block.text)) for block in blocks)
    unlinked = outline.totals((block.element, block.unlinked_chars) for block in blocks)
    headings = outline.totals(
        enumerate(element.tag in ("h2", "h3") for element in elements)
    )
    contains_main = outline.totals(
        enumerate(element.path == elements[main_slot].path for element in elements)
    )

    def is_boilerplate(index: int) -> bool:
        box = elements[index]
        is_comment = (
            box.is_container
            and box.repeats
            and box.place > main_end
            and not headings[index]
        )
        return (
            box.path in template.stock_slots
            or is_comment
            or unlinked[index] <= _MENU_UNLINKED_RATIO * chars[index]
        )

    return {
        index for index in boxes if not contains_main[index] and is_boilerplate(index)
    }


def _flag_boilerplate(outline: Outline) -> list[bool]:
    """Flag elements in boilerplate markup, ignoring non-landmark wrappers around the headline and most of the text."""
    chars = outline.totals(
        (block.element, block.unlinked_chars) for block in outline.blocks
    )
    has_h1_or_main = outline.totals(
        enumerate(element.tag in ("h1", "main") for element in outline.elements)
    )
    boilerplate_roots = {
        index
        for index, element in enumerate(outline.elements)
        if element.looks_like_furniture
        and (
            element.is_landmark
            or not has_h1_or_main[index]
            or 2 * chars[index] <= chars[0]
        )
    }
    return outline.below(boilerplate_roots)
