"""Split HTML pages into text blocks annotated with features of the enclosing markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTENT_TAGS = frozenset(["article", "main"])
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
_IMPLICIT_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
}
_IMPLICIT_END_TAGS |= {"th": ["td", "th"], "tr": ["td", "th", "tr"]}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Prefixes of modifier classes such as "has-sidebar", which don't identify the element itself.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Every alternative can also terminate at the end of the input, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")


@dataclass(frozen=True, slots=True, eq=False)
class Element:
    """An HTML element, with flags that are inherited by its descendants.

    ``unread`` marks elements whose text is skipped, and ``furniture`` marks boilerplate.
    """

    tag: str = ""
    depth: int = 0
    link: bool = False
    unread: bool = False
    furniture: bool = False
    content: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags, with entities decoded and whitespace collapsed.

    ``joint`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_chars: int
    element: Element
    joint: int


def split_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        parser.add_text(text)
        if tag in _BLOCK_TAGS:
            parser.end_block()
        if tag == "br":
            parser.add_text(" ")
        elif is_end_tag:
            parser.close(tag)
        elif tag and tag not in _VOID_TAGS:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with the text preceding it. Comments, scripts, etc. get an empty tag name."""
    position = 0
    while markup := _MARKUP.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        is_end_tag = bool(markup[1])
        tag = (markup[2] or "").lower()
        if tag in _RAW_TEXT_END_PATTERNS and not is_end_tag:
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
            tag = ""
        yield text, is_end_tag, tag, markup[3] or ""
    yield page[position:], False, "", ""


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._holders = self._stack[:]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._joint = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.unread:
            self._parts.append(decoded := _decode_entities(text))
            self._link_chars += len(" ".join(decoded.split())) if element.link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._link_chars, self._holders[-1], self._joint)
            )
            self._joint = self._holders[-1].depth
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            while self._holders[-1].tag in _IMPLICIT_END_TAGS.get(tag, ()):
                self.close(self._holders[-1].tag)
        elif tag == "a":
            self.close("a")
        elif attributes.endswith("/"):
            return
        element = _child(self._stack[-1], tag, attributes)
        self._stack.append(element)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._holders.append(element)

    def close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element is self._holders[-1]:
                self.end_block()
                self._holders.pop()
                self._joint = min(self._joint, element.depth - 1)


def _child(parent: Element, tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_block = tag in _BLOCK_TAGS
    is_content = (
        tag in _CONTENT_TAGS
        or attrs.get("role") in _CONTENT_TAGS
        or attrs.get("itemprop") == "articleBody"
    )
    name_parts = (
        _extract_name_parts(attrs)
        if attrs and tag not in ("html", "body", "main")
        else set()
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not name_parts.isdisjoint(_BOILERPLATE_NAMES)
        # Keep headers inside an article, since they contain its headline.
        or ("header" in (tag, *name_parts) and not parent.content)
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return Element(
        tag,
        parent.depth + is_block,
        link=parent.link or (tag == "a" and "href" in attrs),
        unread=parent.unread
        or is_hidden
        or tag in _IGNORED_TAGS
        or (is_boilerplate and not is_block),
        # The main element resets the boilerplate flag, e.g. when a form wraps the whole page.
        furniture=(parent.furniture or is_boilerplate)
        and "main" not in (tag, attrs.get("role")),
        content=parent.content or is_content,
    )


def _extract_name_parts(attrs: dict[str, str]) -> set[str]:
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    label_parts = [
        [part.lower() for part in _NAME_PART.findall(label)] for label in labels
    ]
    return {
        part
        for parts in label_parts
        if _QUALIFIERS.isdisjoint(parts[:-1])
        for part in parts
    }


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references, since int() rejects strings with thousands of digits.
    # Eight significant digits already exceed the Unicode range.
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
