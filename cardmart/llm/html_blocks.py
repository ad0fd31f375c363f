"""Segment an HTML page into text blocks, annotated with features from the enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

BLOCK_TYPE = "struct<text: string, link_chars: int, heading: int, region: int, boilerplate: boolean, parent: int>"

# Region levels, ordered by how strongly the markup signals main content.
UNDECLARED, MAIN, ARTICLE = 0, 1, 2

# HTML tags, grouped by their effect on text extraction.
HEADING_LEVELS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Class, id and role hints. Boilerplate is matched on individual words, and content on the full name.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
CONTENT_NAMES = {
    **dict.fromkeys("main content main-content".split(), MAIN),
    **dict.fromkeys(
        "article article-body article-content articlebody entry entry-content post post-body post-content story "
        "story-body".split(),
        ARTICLE,
    ),
}
# Names such as "has-sidebar" describe the layout rather than the element itself.
LAYOUT_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block. `parent` is the ID of a paragraph's parent element, or None for top-level paragraphs and other blocks."""

    text: str
    link_chars: int
    heading: int
    region: int
    boilerplate: bool
    parent: int | None


class _Scope(NamedTuple):
    """An open element and the properties that apply to its text."""

    tag: str = ""
    heading: int = 0
    region: int = UNDECLARED
    boilerplate: bool = False
    form: bool = False
    link: bool = False
    unseen: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._numbers: list[int | None] = [None]
        self._counter = count()
        self._parent: int | None = None
        self._open: Counter[str] = Counter()
        self._parts: list[tuple[str, _Scope]] = []
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._scopes[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self.handle_data(" ")
            self._after_line_break = True
        elif tag not in VOID_TAGS:
            if tag == "p":
                self._parent = self._numbers[-1]
            is_root = tag in ("html", "body")
            self._scopes.append(
                _build_child_scope(
                    self._scopes[-1],
                    tag,
                    () if is_root else _extract_attribute_hints(attrs),
                )
            )
            self._numbers.append(None if is_root else next(self._counter))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._scopes[-1].unseen:
            self._parts.append((data, self._scopes[-1]))
            self._after_line_break = self._after_line_break and data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the input."""
        if not re.match(r"<[A-Za-z!/?]", self.rawdata):
            super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._scopes.pop().tag
            self._numbers.pop()
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        # Drop inline boilerplate, such as a share link, from blocks that also contain content.
        if any(not scope.boilerplate and not data.isspace() for data, scope in parts):
            parts = [(data, scope) for data, scope in parts if not scope.boilerplate]
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_chars = sum(
                len(" ".join(data.split())) for data, scope in parts if scope.link
            )
            scope = next(scope for data, scope in parts if not data.isspace())
            is_boilerplate = scope.boilerplate or scope.form
            parent_id = self._parent if self._open["p"] else None
            self.blocks.append(
                Block(
                    text,
                    link_chars,
                    scope.heading,
                    scope.region,
                    is_boilerplate,
                    parent_id,
                )
            )


def _extract_attribute_hints(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Return an element's class, id, role and itemprop tokens, plus `href` and `hidden` markers where they apply."""
    hints = []
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            hints += (value or "").lower().split()
        elif name in ("href", "hidden"):
            hints.append(name)
        elif name == "style" and HIDDEN_STYLE_PATTERN.search(value or ""):
            hints.append("hidden")
    return tuple(hints)


@lru_cache(maxsize=4096)
def _build_child_scope(outer: _Scope, tag: str, hints: tuple[str, ...]) -> _Scope:
    declared_region = max(CONTENT_NAMES.get(name, UNDECLARED) for name in (tag, *hints))
    hint_words = {
        word
        for name in hints
        if not LAYOUT_NAME_PATTERN.search(name)
        for word in re.findall("[a-z]+", name)
    }
    # A header inside a content region holds the content's title. Any other header is page boilerplate.
    is_page_header = (
        tag == "header" or "header" in hint_words
    ) and outer.region == UNDECLARED
    # Content hints take precedence over boilerplate hints, as in class="post comments-open".
    has_boilerplate_hint = not BOILERPLATE_WORDS.isdisjoint(
        hint_words
    ) and CONTENT_NAMES.keys().isdisjoint(hints)
    return _Scope(
        tag=tag,
        heading=HEADING_LEVELS.get(tag, outer.heading),
        region=max(outer.region, declared_region),
        boilerplate=tag != "main"
        and (
            outer.boilerplate
            or is_page_header
            or tag in BOILERPLATE_TAGS
            or has_boilerplate_hint
        ),
        # Some sites wrap the whole page in a form, so a content region inside one does not inherit the form flag.
        form=tag == "form" or (outer.form and declared_region <= outer.region),
        link=outer.link or (tag == "a" and "href" in hints),
        unseen=outer.unseen or tag in NON_TEXT_TAGS or "hidden" in hints,
    )
