"""Parse HTML, including malformed pages, into an outline of block-level elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Tag categories, based on the HTML standard.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main nav section td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li menu ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOX_TAGS = frozenset("article div ol section ul".split())
_LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_CLOSED_BY["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role attribute that indicate boilerplate around the main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]++(?=[0-9]*+(?![a-z]))")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]{3,}$")


@dataclass(slots=True)
class Element:
    """A block-level element. ``path`` hashes the host and the labels from the root to identify its role on the site.

    ``repeats`` is true if a sibling has the same role.
    """

    tag: str
    label: str
    parent: int
    depth: int
    place: int
    looks_like_furniture: bool = False
    path: int = 0
    repeats: bool = False

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS or not self.depth

    @property
    def is_box(self) -> bool:
        return self.tag in _BOX_TAGS

    @property
    def is_landmark(self) -> bool:
        return self.tag in _LANDMARK_TAGS


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``token`` is a hash of the text and its element's path."""

    element: int
    text: str
    unlinked_chars: int
    place: int
    token: int = 0


@dataclass
class Outline:
    """Elements and text blocks in document order. Element 0 is the root, and parents precede their children."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)

    def slots(self) -> list[int]:
        """Return each block's container index. Text directly in a repeating container is a paragraph of its parent."""
        containers, element_slots = [], []
        for index, element in enumerate(self.elements):
            containers.append(
                index if element.is_container else containers[element.parent]
            )
            element_slots.append(
                containers[element.parent if element.repeats else index]
            )
        return [element_slots[block.element] for block in self.blocks]

    def below(self, roots: Collection[int]) -> list[bool]:
        """Return a mask of the elements that are in ``roots`` or descend from one of them."""
        in_subtree = [0 in roots]
        for index, element in enumerate(self.elements[1:], 1):
            in_subtree.append(index in roots or in_subtree[element.parent])
        return in_subtree

    def totals(self, element_values: Iterable[tuple[int, int]]) -> list[int]:
        """Return each element's subtree sum, given (element index, value) pairs."""
        sums = [0] * len(self.elements)
        for index, value in element_values:
            sums[index] += value
        for index in range(len(sums) - 1, 0, -1):
            sums[self.elements[index].parent] += sums[index]
        return sums


def parse_outline(host: str, page: str | None) -> Outline:
    """Parse a page in linear time, decoding character references and collapsing whitespace within each block."""
    parser = _OutlineParser()
    page = page or ""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    _assign_roles(parser.outline, host)
    return parser.outline


def _assign_roles(outline: Outline, host: str) -> None:
    """Set paths, repeat flags and tokens. An unnamed ``div`` or ``td`` is disambiguated by its first child's tag."""
    elements = outline.elements
    elements[0].path = _hash(host, 0)
    for element, next_element in zip(elements[1:], [*elements[2:], elements[0]]):
        if element.label in ("div", "td") and next_element.depth > element.depth:
            element.label += f">{next_element.tag}"
        element.path = _hash(element.label, elements[element.parent].path)
    sibling_counts = Counter((element.parent, element.path) for element in elements)
    for element in elements:
        element.repeats = (
            sibling_counts[element.parent, element.path] > 1 and element.tag != "td"
        )
    for block in outline.blocks:
        block.token = _hash(" " + block.text, elements[block.element].path)


class _OutlineParser:
    """Tracks a stack of open tags, each with its enclosing block element and whether it is in a link or hidden."""

    def __init__(self):
        self.outline = Outline([Element("", "", 0, 0, 0)])
        self._open = [("", 0, False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._line_is_empty = True

    def add_text(self, text: str) -> None:
        _, _, in_link, skip_text = self._open[-1]
        if text and not skip_text:
            self._pieces.append(html.unescape(text))
            self._linked_chars += in_link * len(self._pieces[-1])
            self._line_is_empty = self._line_is_empty and text.isspace()

    def open(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
        if is_block:
            self.end_block()
            while (enclosing := self.outline.elements[self._open[-1][1]].tag) in (
                "p",
                *_CLOSED_BY.get(tag, ()),
            ):
                self.close(enclosing)
        elif tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and not is_block and tag != "a"
        ):
            return

        _, element, in_link, skip_text = self._open[-1]
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        }
        names = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(
            _NAME_WORD_PATTERN.findall(names)
        )
        if is_block:
            element = self._add_element(tag, element, names, is_boilerplate)
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        skip_text = (
            skip_text
            or is_hidden
            or tag in _HIDDEN_TAGS
            or (is_boilerplate and not is_block and not self._open_tags["pre"])
        )
        self._open.append((tag, element, in_link or tag == "a", skip_text))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            unlinked_chars = max(len(text) - self._linked_chars, 0)
            self.outline.blocks.append(
                Block(self._open[-1][1], text, unlinked_chars, self._place)
            )
        self._pieces, self._linked_chars = [], 0

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on a second consecutive one."""
        if self._line_is_empty:
            self.end_block()
        self.add_text(" ")
        self._line_is_empty = True

    def _add_element(
        self, tag: str, parent: int, names: str, is_boilerplate: bool
    ) -> int:
        if tag in ("html", "body"):
            names, is_boilerplate = "", False
        # Use only the first name, without its numeric suffix: extra classes and serial numbers vary between pages.
        label = (
            ".".join(
                [
                    tag,
                    *(
                        _NUMERIC_SUFFIX_PATTERN.sub("", name)
                        for name in names.split()[:1]
                    ),
                ]
            )
            if names
            else tag
        )
        is_boilerplate = is_boilerplate or tag in _LANDMARK_TAGS or tag == "form"
        depth = self.outline.elements[parent].depth + 1
        self.outline.elements.append(
            Element(tag, label, parent, depth, self._place, is_boilerplate)
        )
        return len(self.outline.elements) - 1

    @property
    def _place(self) -> int:
        return len(self.outline.elements) + len(self.outline.blocks)


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
