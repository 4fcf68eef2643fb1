"""Parse an HTML page into lines of visible text and classify each line by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

# Block elements start a new line; void elements never have content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option
    p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_CONTAINER_TAGS = frozenset("center details div section".split())
# Tags, ARIA roles and class or id tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Classes that describe an element's state or topic rather than its role in the page.
_DESCRIPTIVE_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LETTERS = re.compile("[a-z]+")
# Truncate to eight digits: that already exceeds the Unicode range, and Python refuses to parse thousands of digits.
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Role(IntEnum):
    """Markup-based classification of a line: boilerplate (menus, adverts, etc.), unknown, or article prose."""

    FURNITURE = 0
    UNKNOWN = 1
    PROSE = 2


class _Element(NamedTuple):
    """An open element, including state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    furniture_depth: int = 0
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False


def extract_page_lines(page: str) -> list[tuple[str, Role]]:
    """Return the non-empty lines and their roles in order, with entities decoded and whitespace collapsed.

    If the page marks its main content or article, all lines outside it are boilerplate. Link-only
    lines are also boilerplate unless they are inside the article.
    """
    lines = _extract_visible_lines(page)
    # A form or layout element that wraps the whole page, including the article, is not a boilerplate signal.
    base_depth = min(
        (element.furniture_depth for _, element in lines if not element.in_link),
        default=0,
    )
    has_main = any(
        element.in_main and element.furniture_depth == base_depth
        for _, element in lines
    )
    base_depth = base_depth if has_main else 0

    def classify(element: _Element) -> Role:
        is_outside = (
            element.furniture_depth > base_depth or has_main and not element.in_main
        )
        if is_outside or element.in_link and not element.in_article:
            return Role.FURNITURE
        return (
            Role.PROSE
            if element.in_article and element.block not in _CONTAINER_TAGS
            else Role.UNKNOWN
        )

    return [(text, classify(element)) for text, element in lines]


def _extract_visible_lines(page: str) -> list[tuple[str, _Element]]:
    """Return each line with the element containing its first non-link text. Tolerates unclosed tags."""
    lines = []
    fragments = []
    stack = [_Element()]
    open_counts = Counter()

    def flush_line() -> None:
        if text_elements := [
            element for text, element in fragments if text and not text.isspace()
        ]:
            line_element = min(
                text_elements,
                key=lambda element: (element.furniture_depth, element.in_link),
            )
            line_parts = (
                text
                for text, element in fragments
                if element.furniture_depth <= line_element.furniture_depth
            )
            lines.append((" ".join("".join(line_parts).split()), line_element))
        fragments.clear()

    def close_tag(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            open_counts[stack.pop().tag] -= 1

    parts = _MARKUP.split(page) + [None] * _MARKUP.groups
    for text, _, slash, tag, attributes in zip(*[iter(parts)] * (_MARKUP.groups + 1)):
        if text:
            fragments.append(
                (
                    (
                        html.unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    stack[-1],
                )
            )
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and fragments:
            flush_line()
        if slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            if (
                tag in _BLOCK_TAGS
                and stack[-1].block == "p"
                or tag in _IMPLICITLY_CLOSED_TAGS
                and stack[-1].block == tag
            ):
                close_tag(stack[-1].block)
            stack.append(
                _create_child_element(
                    stack[-1],
                    tag,
                    (
                        _extract_attribute_tokens(attributes)
                        if attributes
                        else frozenset()
                    ),
                )
            )
            open_counts[tag] += 1
    flush_line()
    return lines


def _create_child_element(
    parent: _Element, tag: str, tokens: frozenset[str]
) -> _Element:
    is_article = tag == "article" or "articlebody" in tokens
    is_main = is_article or tag == "main" or "main role" in tokens
    signals = (
        tokens & _BOILERPLATE_NAMES
        | {tag} & _BOILERPLATE_TAGS
        | tokens & {"hidden attribute"}
    )
    # A header inside an article contains its title, so it is not boilerplate.
    is_boilerplate = bool(
        signals - {"header"} if parent.in_article else signals
    ) and tag not in ("body", "html", "main")
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.furniture_depth + is_boilerplate,
        parent.in_main or is_main,
        parent.in_article or is_article,
        tag == "a" or parent.in_link and tag not in _BLOCK_TAGS,
    )


def _extract_attribute_tokens(attributes: str) -> frozenset[str]:
    """Return the tokens in class, id, role and itemprop, plus markers for hidden and main-role elements."""
    tokens = set()
    for name, *values in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(values)
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            tokens.add("hidden attribute")
        elif (name, value) == ("role", "main"):
            tokens.add("main role")
        elif name in ("class", "id", "itemprop", "role"):
            parts = (
                part
                for part in value.split()
                if not part.startswith(_DESCRIPTIVE_CLASS_PREFIXES)
            )
            tokens.update(_LETTERS.findall(" ".join(parts)))
    return frozenset(tokens)
