"""Split a page's visible text into blocks and classify each as content or boilerplate from its markup.

Common cases of malformed markup are handled as in browsers: end tags may be missing or unmatched, and an
unclosed comment or script runs to the end of the page.
"""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

PLAIN, FURNITURE = range(2)
# Container id for blocks that have no container element other than the body.
BODY_CONTAINER_ID = 0

# HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in class, id and role attributes that indicate boilerplate or main content.
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments replies".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Generic words that only describe position or layout, as in "ad-slot" or "userComments".
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block bottom box buttons container form header icons inline inner item items left links list
    page panel posts right section side signup site slot stories top user wrap wrapper""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BOILERPLATE_BY_TAG = -1
_NAMED_CONTENT, _ARTICLE_ELEMENT = 1, 2
_MENU_LINK_RATIO = 0.8


class Block(NamedTuple):
    """A paragraph, heading or cell. ``container`` is a hash of its container element's path, stable across pages.

    An ``<article>`` and all its descendants count as one container. An ``unmarked`` block is classified as
    boilerplate (``FURNITURE``) only because the page marks something else as its main content.
    """

    text: str
    tag: str
    container: int
    kind: int
    unmarked: bool = False


class _ElementContext(NamedTuple):
    """Parser state inside an open element.

    ``furniture`` is 0 outside boilerplate, ``_BOILERPLATE_BY_TAG`` inside a boilerplate tag, or else the id of the
    element whose name suggests boilerplate. ``content`` is the strongest enclosing content marker, or 0 for none.
    """

    name: str = ""
    tag: str = "body"
    container: int = BODY_CONTAINER_ID
    furniture: int = 0
    content: int = 0
    linked: bool = False
    unseen: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with character references decoded and whitespace collapsed."""
    raw_blocks = _read(html.removeprefix("\N{BYTE ORDER MARK}"))
    text_lengths: Counter[int] = Counter()
    for text, context, _ in raw_blocks:
        text_lengths[context.furniture] += len(text)
    # An element that contains the headline and most of the text is a page wrapper, regardless of its name.
    headline_elements = {
        context.furniture
        for _, context, _ in raw_blocks
        if context.tag == "h1" and context.furniture > 0
    }
    wrappers = {0} | {
        element
        for element in headline_elements
        if text_lengths[element] > text_lengths[0]
    }
    level = _find_article_level(
        [
            (text, context)
            for text, context, _ in raw_blocks
            if context.furniture in wrappers
        ]
    )

    def classify_block(
        text: str, context: _ElementContext, is_mostly_links: bool
    ) -> Block:
        is_menu = (
            is_mostly_links
            and context.content < _ARTICLE_ELEMENT
            and context.tag != "h1"
        )
        if is_menu or context.furniture not in wrappers:
            return Block(text, context.tag, context.container, FURNITURE)
        unmarked = context.content < level
        return Block(
            text,
            context.tag,
            context.container,
            FURNITURE if unmarked else PLAIN,
            unmarked,
        )

    return [classify_block(*raw_block) for raw_block in raw_blocks]


def _find_article_level(blocks: list[tuple[str, _ElementContext]]) -> int:
    """Return the strongest content marker that covers the headline or over a third of the text, or 0 if none does."""
    total_length = sum(len(text) for text, _ in blocks)
    for level in (_ARTICLE_ELEMENT, _NAMED_CONTENT):
        marked = [
            (len(text), context.tag)
            for text, context in blocks
            if context.content >= level
        ]
        marked_length = sum(length for length, _ in marked)
        if 3 * marked_length > total_length or (
            len(marked) > 1 and any(tag == "h1" for _, tag in marked)
        ):
            return level
    return 0


def _read(html: str) -> list[tuple[str, _ElementContext, bool]]:
    """Parse ``html`` and return each block's text, its context, and whether it is mostly link text."""
    blocks = []
    stack = [_ElementContext()]
    open_tag_counts = Counter()
    child_counts = Counter()
    text_parts: list[str] = []
    link_parts: list[str] = []

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            blocks.append(
                (
                    text,
                    stack[-1],
                    len(" ".join("".join(link_parts).split()))
                    >= _MENU_LINK_RATIO * len(text),
                )
            )
        text_parts.clear()
        link_parts.clear()

    def close_element(name: str) -> None:
        while open_tag_counts[name]:
            if text_parts and stack[-1].name in _BLOCK_TAGS:
                flush_block()
            closed = stack.pop().name
            open_tag_counts[closed] -= 1
            if closed == name:
                return

    tokens = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
    tags = zip(tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True)
    for element_id, (closing_slash, name, attributes, text) in enumerate(tags):
        if name:
            name = name.lower()
            if text_parts and name in _BLOCK_TAGS:
                flush_block()
            if name == "br":
                text_parts.append(" ")
            elif closing_slash:
                close_element(name)
            elif name not in _VOID_TAGS and (
                name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/")
            ):
                while name in _BLOCK_TAGS and (
                    stack[-1].tag == "p"
                    or stack[-1].tag in _IMPLIED_END_TAGS.get(name, ())
                ):
                    close_element(stack[-1].tag)
                container = stack[-1].container
                if (
                    name in _CONTAINER_TAGS
                    and name != "body"
                    and stack[-1].content < _ARTICLE_ELEMENT
                ):
                    child_counts[container, name] += 1
                    container = zlib.crc32(
                        f"/{name}[{child_counts[container, name]}]".encode(), container
                    )
                stack.append(
                    _build_child_context(
                        stack[-1], name, attributes, element_id, container
                    )
                )
                open_tag_counts[name] += 1
        if text and not stack[-1].unseen:
            text_parts.append(_decode_entities(text) if "&" in text else text)
            if stack[-1].linked:
                link_parts.append(text_parts[-1])
    flush_block()
    return blocks


def _build_child_context(
    parent: _ElementContext, name: str, attributes: str, element_id: int, container: int
) -> _ElementContext:
    _, tag, _, boilerplate_id, content_level, in_link, is_invisible = parent
    hints, is_hidden = (
        _parse_attribute_hints(attributes)
        if attributes and name not in ("html", "body")
        else ([], False)
    )
    has_boilerplate_hint = bool(hints) and any(
        _is_boilerplate_name(*hint, name, parent) for hint in hints
    )
    if name not in _BLOCK_TAGS:
        # Inside <pre>, a "comment" element is part of the code listing rather than boilerplate.
        is_invisible = (
            is_invisible
            or is_hidden
            or (has_boilerplate_hint and tag != "pre")
            or name in _NON_TEXT_TAGS
        )
        in_link = in_link or (name == "a" and "href" in attributes.lower())
        return _ElementContext(
            name, tag, container, boilerplate_id, content_level, in_link, is_invisible
        )
    words = set().union(*(hint_words for _, hint_words in hints))
    if name == "main":
        boilerplate_id = 0
        content_level = max(content_level, _NAMED_CONTENT)
    elif name in _BOILERPLATE_TAGS or (name == "header" and not content_level):
        boilerplate_id = _BOILERPLATE_BY_TAG
    elif (
        has_boilerplate_hint
        or name == "form"
        or (
            "header" in words and not content_level and words.isdisjoint(_CONTENT_WORDS)
        )
    ):
        boilerplate_id = (
            _BOILERPLATE_BY_TAG if boilerplate_id == _BOILERPLATE_BY_TAG else element_id
        )
    if name == "article":
        content_level = _ARTICLE_ELEMENT
    elif name in _CONTAINER_TAGS and not words.isdisjoint(_CONTENT_WORDS):
        content_level = max(content_level, _NAMED_CONTENT)
    return _ElementContext(
        name,
        name,
        container,
        boilerplate_id,
        content_level,
        in_link,
        is_invisible or is_hidden,
    )


def _is_boilerplate_name(
    attribute: str, words: set[str], element: str, parent: _ElementContext
) -> bool:
    """Return whether a name as a whole indicates boilerplate: "share-buttons" does, "share-price" does not.

    Ids also serve as anchors for headings and sections on any subject, and an article's own classes describe its
    topics. These count as boilerplate only if they indicate comments or an advert.
    """
    if attribute == "id" and element not in _CONTAINER_TAGS:
        return False
    is_topical = element == "article" or (
        attribute == "id" and parent.content == _ARTICLE_ELEMENT
    )
    keywords = words - _LAYOUT_WORDS
    return bool(keywords) and keywords <= (
        _AD_AND_COMMENT_WORDS if is_topical else _BOILERPLATE_WORDS
    )


def _parse_attribute_hints(attributes: str) -> tuple[list[tuple[str, set[str]]], bool]:
    """Return (attribute, words) for each class, id, role or itemprop name, and whether the element is hidden."""
    hints = []
    is_hidden = False
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role", "itemprop"):
            hints += [
                (attribute, set(map(str.lower, _NAME_WORD_PATTERN.findall(name))))
                for name in value.split()
            ]
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            is_hidden = True
    return hints, is_hidden


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects very long integer strings, and nine digits is already out of range.
    return unescape(re.sub(r"&#0*(\d{1,9})\d*", r"&#\1", text))
