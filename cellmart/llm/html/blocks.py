"""Parse HTML into text blocks with word counts, linked word counts and page regions."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_SCHEMA = (
    "text string, words int, linked_words int, heading int, sentence int, region int"
)

# Regions inferred from markup: boilerplate, unknown, likely main content, main content.
FURNITURE = -1
UNMARKED = 0
NAMED_CONTENT = 1
MAIN = 2

# HTML tags, grouped by their effect on text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("dd dt li td th".split())
LIST_TAGS = frozenset("dl menu ol table ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = frozenset("article footer header".split())

# Keywords in class, id or role attributes that indicate an element's purpose.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+")
_SENTENCE_ENDS = tuple('.!?…。"”')


class Block(NamedTuple):
    """A run of text between two block-level tags."""

    text: str
    words: int
    linked_words: int
    heading: int
    sentence: int
    region: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    region: int = UNMARKED
    heading_region: int = UNMARKED
    unseen: bool = False
    list_part: str = ""


def blocks_of(html: str | None) -> list[Block]:
    """Parse a page into ordered blocks, decoding character references and collapsing whitespace.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. If a page
    marks its main content, everything outside it is boilerplate. Some web frameworks wrap the whole
    page in a form, so a form containing all of the text and an article, header or footer is treated
    as a layout wrapper and does not affect classification.
    """
    parser = _BlockParser().read(html or "")
    if parser.is_framed_by_form:
        parser = _BlockParser(skip_form=True).read(html)
    if not parser.marks_main:
        return parser.blocks
    return [
        b if b.region == MAIN else b._replace(region=FURNITURE) for b in parser.blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self, skip_form: bool = False) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.marks_main = False
        self._stack = [_Element()]
        self._open = Counter()
        self._texts: list[str] = []
        self._linked_words = 0
        self._skip_form = skip_form
        self._has_layout = self._has_text_outside_forms = False

    @property
    def is_framed_by_form(self) -> bool:
        """True if a form contains layout elements and all of the page's text is inside forms."""
        return (
            bool(self.blocks) and self._has_layout and not self._has_text_outside_forms
        )

    def read(self, html: str) -> "_BlockParser":
        """Parse a complete HTML page."""
        self.feed(html)
        self.close()
        self.end_block()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._has_layout |= tag in LAYOUT_TAGS and self._open["form"] > 0
        if tag == "form" and self._skip_form:
            self._skip_form = False
            return
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        if tag in ITEM_TAGS and self._stack[-1].list_part in ITEM_TAGS:
            self._close(self._stack[-1].list_part)
        self._stack.append(_make_child_element(self._stack[-1], tag, dict(attrs)))
        self._open[tag] += 1
        self.marks_main |= self._stack[-1].region == MAIN and not self._stack[-1].unseen

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._texts.append(data)
            if self._open["a"]:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if words := "".join(self._texts).split():
            element = self._stack[-1]
            self._has_text_outside_forms |= not self._open["form"]
            is_heading = any(map(self._open.get, HEADING_TAGS))
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self._linked_words, len(words)),
                    int(is_heading),
                    int(words[-1].endswith(_SENTENCE_ENDS)),
                    element.heading_region if is_heading else element.region,
                )
            )
        self._texts, self._linked_words = [], 0

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = tag in HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    regions = parent.region, parent.heading_region
    if tag in BLOCK_TAGS and tag not in ("html", "body"):
        regions = _classify_regions(parent, tag, attributes)
    list_part = tag if tag in ITEM_TAGS or tag in LIST_TAGS else parent.list_part
    return _Element(tag, *regions, parent.unseen or is_hidden, list_part)


def _classify_regions(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> tuple[int, int]:
    """Return an element's text region and heading region."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    names = {
        name.lower()
        for name in _NAME_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", attribute_text))
    }
    boilerplate_markers = names & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
    if tag == "main" or attributes.get("role") == "main":
        return MAIN, MAIN
    if boilerplate_markers == {"header"} and parent.region > UNMARKED:
        # In an article's header, the headline is content, while bylines and the like are not.
        return FURNITURE, parent.region
    if boilerplate_markers:
        return FURNITURE, FURNITURE
    if parent.region == FURNITURE:
        return FURNITURE, parent.heading_region
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return MAIN, MAIN
    region = max(parent.region, NAMED_CONTENT if names & CONTENT_NAMES else UNMARKED)
    return region, region
