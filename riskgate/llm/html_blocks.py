"""Extract text blocks from HTML, skipping elements that the markup identifies as boilerplate."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening one of these tags implicitly closes an unclosed sibling with the same tag.
ITEM_TAGS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
# Words that indicate boilerplate when they appear in a class, id or role.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disclaimer footer gdpr"
    " header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar"
    " widget".split()
)
# Classes with these prefixes, such as has-sidebar, are modifiers and do not indicate boilerplate.
STATE_WORDS = frozenset("category has is no tag with without".split())
MAX_LINK_DENSITY = 0.7
MIN_ARTICLE_SHARE = 1 / 3

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """An open element and its enclosing boilerplate, article and main element ids (0 if none)."""

    tag: str = ""
    furniture: int = 0
    article: int = 0
    main: int = 0


class Block(NamedTuple):
    """A paragraph, heading, cell or line, with whitespace collapsed and HTML entities decoded."""

    text: str
    within: Element
    is_title: bool
    is_links: bool


def extract_content_blocks(html: str) -> tuple[list[str], bool]:
    """Return the candidate main content blocks and whether they come from an ``<article>``.

    Tolerates unclosed, unmatched and truncated tags, and runs in time linear in the page length.
    """
    blocks, wrapper_ids = _scan(html)
    if not blocks and len(wrapper_ids) == 1:
        blocks, _ = _scan(html, *wrapper_ids)

    article_lengths = Counter()
    for block in blocks:
        article_lengths[block.within.article] += len(block.text)
    titled_ids = {block.within.article for block in blocks if block.is_title}
    best_id = max(
        filter(None, article_lengths),
        key=lambda article_id: (article_id in titled_ids, article_lengths[article_id]),
        default=0,
    )
    if best_id and (
        best_id in titled_ids
        or article_lengths[best_id] >= MIN_ARTICLE_SHARE * article_lengths.total()
    ):
        return [block.text for block in blocks if block.within.article == best_id], True
    blocks = [block for block in blocks if block.within.main] or blocks
    return [
        block.text for block in blocks if block.is_title or not block.is_links
    ], False


def _scan(html: str, exempt_id: int = 0) -> tuple[list[Block], set[int]]:
    """Return the non-boilerplate blocks and the ids of boilerplate elements that contain a title.

    Some sites wrap the whole page in a form or layout class; ``exempt_id`` keeps that element.
    """
    stack, open_counts = [Element()], Counter()
    blocks, wrapper_ids, text_runs = [], set(), []

    def close_tag(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            open_counts[stack.pop().tag] -= 1

    def flush_block() -> None:
        text = " ".join("".join(run for run, _, _ in text_runs).split())
        if text:
            link_chars = sum(
                len(run.strip()) for run, _, in_link in text_runs if in_link
            )
            is_link_dense = link_chars > MAX_LINK_DENSITY * len(text)
            blocks.append(
                Block(text, text_runs[-1][1], open_counts["h1"] > 0, is_link_dense)
            )
        text_runs.clear()

    parts = iter([*_MARKUP.split(html), None, None, None, None])
    for element_id, (text, _, is_end_tag, tag, attributes) in enumerate(
        zip(*[parts] * 5), start=1
    ):
        if text and not stack[-1].furniture:
            text_runs.append((unescape(text), stack[-1], open_counts["a"] > 0))
        if not tag:
            continue
        tag = tag.lower()
        if text_runs and tag in BLOCK_TAGS:
            flush_block()
        if is_end_tag:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag in ITEM_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            if tag == "h1" and stack[-1].furniture and not open_counts["header"]:
                wrapper_ids.add(stack[-1].furniture)
            stack.append(
                _open_element(
                    tag, attributes, element_id, stack[-1], element_id == exempt_id
                )
            )
            open_counts[tag] += 1
    flush_block()
    return blocks, wrapper_ids


def _open_element(
    tag: str, attributes: str, element_id: int, parent: Element, is_exempt: bool
) -> Element:
    if parent.furniture:
        return Element(tag, parent.furniture)
    hints = (
        _exclusion_hints(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    if tag in BOILERPLATE_TAGS or (tag == "article" and parent.article):
        hints.add(tag)
    if parent.article or parent.main:
        hints.discard("header")
    return Element(
        tag,
        element_id if hints and not is_exempt else 0,
        parent.article or (element_id if tag == "article" else 0),
        parent.main or (element_id if tag == "main" else 0),
    )


def _exclusion_hints(attributes: str) -> set[str]:
    """Return the hints in an element's attributes that mark it as boilerplate or hidden."""
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in value.split():
                words = [
                    word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)
                ]
                if words and words[0] not in STATE_WORDS:
                    hints.update(BOILERPLATE_WORDS.intersection(words))
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            hints.add("hidden")
    return hints
