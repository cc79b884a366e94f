"""Extract the lines of text from a web page and classify each by its markup.

A line is the text of one block, with character references decoded and whitespace collapsed. Malformed markup is
handled as in browsers: unclosed elements end with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
# Tags, ARIA roles, and words in a class or id that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Words in a class or id that mark the content.
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_TOKEN_PATTERN = re.compile(
    r"""
    (?P<text> [^<]+ | <(?![a-z!?/]) )
    | <!--.*?(?:-->|\Z)
    | <(?P<unseen> script|style|title|textarea|noscript|template|iframe )(?=[\s/>]) .*? (?:</(?P=unseen)\s*>|\Z)
    | <(?P<closing>/?) (?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
    | <[^>]*>?
    """,
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, numbered in document order so that its subtree spans `number` through `last_inside`."""

    tag: str
    number: int
    parent: Element | None = None
    classes: str = ""
    # The role declared by the markup: "furniture" (boilerplate), "article", "main" or empty.
    role: str = ""
    is_named_content: bool = False
    in_link: bool = False
    in_content: bool = False
    # Whether its text is excluded from all lines because it is hidden or is inline boilerplate, such as a button.
    is_muted: bool = False
    # These fields are only valid once the whole page has been processed.
    last_inside: int = 0
    prose_length: int = 0
    has_headline: bool = False
    in_furniture: bool = False

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last_inside

    def outwards(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class Line(NamedTuple):
    """A line of text. `in_article` and `is_furniture` (boilerplate) come from the markup; often neither is set."""

    text: str
    element: Element
    in_article: bool = False
    is_furniture: bool = False


def _classify_role(
    tag: str,
    aria_role: str | None,
    classes: str,
    names: Collection[str],
    in_content: bool,
) -> str:
    if aria_role in ("article", "main"):
        return aria_role
    if tag in ("article", "main"):
        # These tags often have topic classes, such as "tag-social", so only match whole class names.
        return tag if _BOILERPLATE_NAMES.isdisjoint(classes.split()) else "furniture"
    # A header inside the content contains the headline, so it isn't boilerplate.
    is_page_header = (tag == "header" or "header" in names) and not in_content
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_NAMES.isdisjoint(names)
    )
    return "furniture" if is_boilerplate or is_page_header else ""


def _create_element(
    tag: str, attribute_text: str, number: int, parent: Element
) -> Element:
    attributes = {}
    classes = ""
    names = ()
    is_hidden = False
    if attribute_text and tag not in ("a", "body", "html"):
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
        }
        classes = attributes.get("class", "")
        names = re.findall(r"[a-z0-9]+", f"{classes} {attributes.get('id', '')}")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    is_named_content = not _CONTENT_NAMES.isdisjoint(names)
    role = _classify_role(
        tag,
        attributes.get("role"),
        classes,
        names,
        parent.in_content or is_named_content,
    )
    return Element(
        tag,
        number,
        parent,
        classes,
        role,
        is_named_content,
        in_link=parent.in_link or tag == "a",
        in_content=parent.in_content or is_named_content or role in ("article", "main"),
        is_muted=parent.is_muted
        or is_hidden
        or role == "furniture"
        and tag not in _BLOCK_TAGS,
        last_inside=number,
    )


def _parse(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its visible lines and all elements in linear time. Link-only lines are marked boilerplate."""
    lines: list[Line] = []
    fragments: list[tuple[str, Element]] = []
    elements, n_open = [current := Element("body", 0)], Counter()

    def flush_line() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            line_element = next(
                element for fragment, element in fragments if not fragment.isspace()
            )
            non_link_text = "".join(
                fragment for fragment, element in fragments if not element.in_link
            )
            is_link_only = any(
                element.in_link for _, element in fragments
            ) and not re.search(r"\w", non_link_text)
            line_element.prose_length += 0 if is_link_only else len(text)
            lines.append(Line(text, line_element, is_furniture=is_link_only))
        fragments.clear()

    def close_element(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            n_open[closed_tag] -= 1

    for text, _, closing, tag, attributes in (
        token.groups() for token in _TOKEN_PATTERN.finditer(html)
    ):
        if text and not current.is_muted and (text := unescape(text)):
            fragments.append((text, current))
        elif tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS and fragments:
                flush_line()
            if closing:
                if n_open[tag]:
                    close_element(tag)
            elif tag not in _VOID_TAGS and not (
                attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
            ):
                if tag in _BLOCK_TAGS and n_open["p"]:
                    close_element("p")
                if tag in _OPTIONAL_END_TAGS and current.tag == tag:
                    close_element(tag)
                elements.append(
                    current := _create_element(tag, attributes, len(elements), current)
                )
                n_open[tag] += 1
    flush_line()
    return lines, elements


def _mark_boilerplate(elements: Sequence[Element]) -> None:
    """Compute subtree statistics and flag boilerplate, except page wrappers such as a form or a sidebar-named div."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.has_headline |= element.tag == "h1"
        parent = element.parent
        parent.last_inside = max(parent.last_inside, element.last_inside)
        parent.prose_length += element.prose_length
        parent.has_headline |= element.has_headline
    for element in descendants:
        prose_ratio = element.prose_length / max(root.prose_length, 1)
        min_ratio = 0.5 if element.has_headline or element.is_named_content else 1
        is_wrapper = (
            element.tag in ("div", "form", "section") and prose_ratio >= min_ratio
        )
        element.in_furniture = (
            element.parent.in_furniture
            or element.role == "furniture"
            and not is_wrapper
        )


def _find_content_element(
    role: str, elements: Sequence[Element], prose_length: int
) -> Element | None:
    """Find the page's article or main element.

    An article must contain the headline or at least half of the prose, which excludes teasers and replies.
    """
    candidates = (
        element
        for element in elements
        if element.role == role and not element.in_furniture
    )
    best = max(
        candidates,
        key=lambda element: (element.has_headline, element.prose_length),
        default=None,
    )
    return (
        best
        if best
        and (
            best.has_headline or role == "main" or 2 * best.prose_length >= prose_length
        )
        else None
    )


def extract_page_lines(html: str) -> list[Line]:
    """Return all visible lines in document order.

    If the page declares an article or main element, everything outside it is also boilerplate. So is a nested
    article, which represents a comment. Link-only lines are boilerplate except in a declared article.
    """
    lines, elements = _parse(html)
    _mark_boilerplate(elements)
    prose_length = sum(
        len(line.text)
        for line in lines
        if not (line.is_furniture or line.element.in_furniture)
    )
    article = _find_content_element("article", elements, prose_length)
    content = (
        article or _find_content_element("main", elements, prose_length) or elements[0]
    )
    for element in (
        elements[article.number + 1 : article.last_inside + 1] if article else ()
    ):
        element.in_furniture |= element.parent.in_furniture or element.tag == "article"
    classified_lines = []
    for text, element, _, is_link_only in lines:
        is_boilerplate = (
            element.in_furniture
            or not content.holds(element)
            or is_link_only
            and not article
        )
        classified_lines.append(
            Line(text, element, bool(article) and not is_boilerplate, is_boilerplate)
        )
    return classified_lines


def select_lines_around_headline(lines: Sequence[Line]) -> Sequence[Line]:
    """Filter out unmarked replies, teasers and ads from a page that declares no article.

    The article is inferred as the smallest element containing the first heading and the longest run of paragraphs. A
    sibling with the same tag and classes continues it if it is a section, has a class, or has several paragraphs.
    """
    headline = next(
        (line.element for line in lines if line.element.tag in ("h1", "h2")), None
    )
    if headline is None or lines[0].in_article:
        return lines
    text_lengths: Counter[Element] = Counter()
    for line in lines:
        text_lengths[line.element.parent or line.element] += len(line.text)
    largest_container = max(text_lengths, key=text_lengths.get)
    article = next(
        element for element in largest_container.outwards() if element.holds(headline)
    )
    paragraph_counts = Counter(
        line.element.parent for line in lines if line.element.tag == "p"
    )

    def continues_article(line: Line) -> bool:
        sibling = next(
            (
                element
                for element in line.element.outwards()
                if element.parent is article.parent
            ),
            None,
        )
        has_same_markup = sibling is not None and (sibling.tag, sibling.classes) == (
            article.tag,
            article.classes,
        )
        return has_same_markup and (
            sibling.tag == "section"
            or bool(sibling.classes)
            or paragraph_counts[sibling] > 1
        )

    return [
        line for line in lines if article.holds(line.element) or continues_article(line)
    ]
