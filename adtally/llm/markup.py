"""Parse HTML, even if malformed, into blocks of visible text within a tree of container boxes.

Elements that the markup itself identifies as boilerplate are dropped: scripts, styles, hidden
elements, menus, headers, footers, sidebars, forms, notices, adverts and comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Role(IntEnum):
    """An element's semantic role, inferred from its markup.

    ``FURNITURE`` is boilerplate. ``SUSPECT`` is likely boilerplate based only on its class or id.
    """

    FURNITURE = 0
    SUSPECT = 1
    FORM = 2
    PLAIN = 3
    MAIN = 4
    ARTICLE = 5


class Box(NamedTuple):
    """A container element. Boxes with the same tag and class path from the root share a ``kind``."""

    parent: int
    kind: int
    role: int


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, with the fraction of its text inside links."""

    text: str
    box: int
    link_share: float
    heading_level: int

    @property
    def is_title(self) -> bool:
        """Whether this block is a level 1 heading. Non-heading blocks have level 0."""
        return self.heading_level == 1


# HTML tags, categorised by how they split and group text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hgroup hr html li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_MASTHEAD_WORDS = set("banner header masthead nav navbar".split())
_BOILERPLATE_HINT_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr menu modal navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)|article", re.I
)
# Classes that describe the page's state or topic rather than the element's purpose.
_IGNORED_NAME_PATTERN = re.compile(r"^(?:category|tag)-|(?:^|[-_])(?:has|no|with)[-_]")

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(
    r"[A-Z]?[a-z]+(?![a-z]|\d+[a-z])|[A-Z]+(?![a-z])|[a-z\d]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")


def parse_page(html: str) -> tuple[list[Block], list[Box]]:
    """Return the non-boilerplate blocks in document order and the boxes, parents first."""
    parser = _PageParser()
    parts = _TOKEN_PATTERN.split(html)
    parser.add_text(parts[0].removeprefix("\ufeff"))
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _Element(NamedTuple):
    """An open element, with its enclosing box, enclosing block depth and text-handling flags."""

    tag: str
    box: int
    block_depth: int
    in_article: bool
    in_furniture: bool
    linked: bool
    muted: bool


class _PageParser:
    """Stateful parser for a single page. Unclosed elements are closed along with their parent."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._boxes = [Box(0, 0, Role.PLAIN)]
        self._stack = [_Element("", 0, 0, False, False, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._kinds: dict[tuple, int] = {}
        self._landmarks: set[int] = set()
        self._texts: list[str] = []
        self._link_chars = 0
        self._line_is_blank = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.muted:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._line_is_blank = self._line_is_blank and text.isspace()
            self._link_chars += len(text.strip()) if element.linked else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
            while self._block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._block_tag)
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or (
            not is_block and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent = self._stack[-1]
        if (
            tag in _CONTAINER_TAGS
            and parent.tag == "li"
            and parent.box == self._stack[-2].box
        ):
            # A list item that wraps a container is a record, such as a comment, so give it a box.
            self._stack[-1] = parent._replace(
                box=self._new_box(parent.box, "li", "", Role.PLAIN)
            )

        _, box_id, block_depth, in_article, in_boilerplate, in_link, skip_text = (
            self._stack[-1]
        )
        role, classes = _classify_element(
            tag, "" if self._depths["pre"] else attributes, in_article
        )
        if not is_block:
            in_link = in_link or (tag == "a" and "href" in attributes.lower())
            skip_text = skip_text or role < Role.PLAIN
        elif tag in _CONTAINER_TAGS or role != Role.PLAIN:
            # Treat a nested article as a comment on the outer article.
            role = Role.FURNITURE if tag == "article" and self._depths[tag] else role
            box_id = self._new_box(box_id, tag, classes, role)
            in_article = in_article or role == Role.ARTICLE
            in_boilerplate = in_boilerplate or role == Role.FURNITURE
        if role == Role.MAIN or (tag == "h1" and not in_boilerplate):
            self._landmarks.add(box_id)
        depth = len(self._stack)
        self._depths[tag].append(depth)
        block_depth = depth if is_block else block_depth
        self._stack.append(
            _Element(
                tag, box_id, block_depth, in_article, in_boilerplate, in_link, skip_text
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        # A misnested inline end tag must not close boxes opened after its start tag.
        if tag in _BLOCK_TAGS or self._stack[depth].box == self._stack[-1].box:
            while len(self._stack) > depth:
                self._depths[self._stack.pop().tag].pop()

    def finish(self) -> tuple[list[Block], list[Box]]:
        self._end_block()
        # A box that wraps the main element or the title is never boilerplate, whatever its role.
        wrappers = set()
        for box in self._landmarks:
            while box not in wrappers:
                wrappers.add(box)
                box = self._boxes[box].parent
        dropped = [False] * len(self._boxes)
        for box_id, box in enumerate(self._boxes):
            is_boilerplate = box.role < Role.PLAIN and box_id not in wrappers
            dropped[box_id] = dropped[box.parent] or is_boilerplate
        return [block for block in self._blocks if not dropped[block.box]], self._boxes

    @property
    def _block_tag(self) -> str:
        return self._stack[self._stack[-1].block_depth].tag

    def _new_box(self, parent: int, tag: str, classes: str, role: Role) -> int:
        path = (self._boxes[parent].kind, tag, classes)
        self._boxes.append(
            Box(parent, self._kinds.setdefault(path, len(self._kinds) + 1), role)
        )
        return len(self._boxes) - 1

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and end the block on two consecutive breaks."""
        if self._line_is_blank:
            self._end_block()
        self._texts.append(" ")
        self._line_is_blank = True

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            link_share = min(self._link_chars / len(text), 1.0)
            level = _HEADING_LEVELS.get(self._block_tag, 0)
            self._blocks.append(Block(text, self._stack[-1].box, link_share, level))
        self._texts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[Role, str]:
    """Return the element's role and classes. A header inside an article counts as content."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    aria_role = attrs.get("role", "").lower()
    # Ignore heading and anchor ids, which are usually generated from their text.
    names = f"{classes} {attrs.get('id', '') if tag in _CONTAINER_TAGS | {'ol', 'ul', 'p'} else ''}"
    names = [name for name in names.split() if not _IGNORED_NAME_PATTERN.search(name)]
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    boilerplate_signals = (
        (words & _MASTHEAD_WORDS)
        | ({tag} & _BOILERPLATE_TAGS)
        | ({aria_role} & _BOILERPLATE_ROLES)
    )
    boilerplate_signals -= {"header"} if in_article else set()
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if tag in ("html", "body"):
        return Role.PLAIN, ""
    if "main" in (tag, aria_role):
        return Role.MAIN, classes
    if (
        boilerplate_signals
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return Role.FURNITURE, classes
    if tag == "form" or words & _BOILERPLATE_HINT_WORDS:
        return Role.FORM if tag == "form" else Role.SUSPECT, classes
    labels = [tag, aria_role, attrs.get("itemprop", ""), *names]
    is_article = tag in _CONTAINER_TAGS and any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, labels)
    )
    return Role.ARTICLE if is_article else Role.PLAIN, classes
