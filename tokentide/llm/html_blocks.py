"""Split an HTML page into DOM leaf blocks and extract features from each block's ancestors and text."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

# Matches comments, non-text elements, tags and declarations. Unclosed markup extends to the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|template|iframe|svg(?![^<>]*/>))(?=[\s/>])
      .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*+=\s*+("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
QUOTED_VALUE_PATTERN = re.compile("\"[^\"]*\"|'[^']*'")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
HIDDEN_VALUE_PATTERN = re.compile(
    r"""aria-hidden=["']?true|display:\s*none""", re.IGNORECASE
)
# Used to strip leading zeros and excess digits from character references, which could exceed Python's int parsing limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

BLOCK_SEPARATOR = "\n\n"

# Paragraph tags are implicitly closed by the next block element. Flow tags structure text rather than page layout.
PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 head p".split())
ITEM_TAGS = frozenset("dd dt li option td th tr".split())
FLOW_TAGS = PARAGRAPH_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol pre summary ul".split()
)
# Inside an article, these split the text without starting a new box, unless they have layout hints.
CONTAINER_TAGS = frozenset(
    "center div section table tbody td tfoot th thead tr".split()
)
# As in browsers, all other elements are inline, including unknown ones.
BLOCK_TAGS = (
    FLOW_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """article aside audio body button dialog fieldset footer form header html label legend main menu nav option
    search select video""".split()
    )
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Keywords in class names and ids. Advert and boilerplate keywords match regardless of the other words in a name.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar
    newsletter pagination paywall popup sidebar signup subscribe topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post prose story".split())
# These match only if every word in the name is a layout word, so "related-posts" is a sidebar but "related-work" is not.
LAYOUT_WORDS = (
    BOILERPLATE_WORDS
    | ARTICLE_WORDS
    | frozenset(
        """actions alert area articles banner bar block body bottom box brand buttons colophon complementary container
    content contentinfo copyright disclaimer discussion foot form head header headline inner layout left legal links
    list login logo main more navigation notice page popular posts primary rail reader recommended related replies
    reply response responses right row search secondary section share side site slot social stories tags text thread
    title tools top user wrap wrapper""".split()
    )
)
# Names with these prefixes describe an element's contents or topic rather than its role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())


@dataclass(eq=False, slots=True)
class Box:
    """A layout container with totals for its own blocks, excluding those in nested containers."""

    tag: str
    outer: "Box | None" = None
    is_named: bool = False
    is_article: bool = False
    other_names: tuple[str, ...] = ()
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False

    def steps_to_headline(self, max_steps: int = 2) -> int | None:
        """Return the number of levels up to the nearest box with a headline, or None if not within `max_steps`."""
        if self.has_headline:
            return 0
        steps = (
            self.outer.steps_to_headline(max_steps - 1)
            if self.outer and max_steps
            else None
        )
        return None if steps is None else steps + 1


class Element(NamedTuple):
    """An open element. `ancestry` holds the tags and layout hints of the element and all its ancestors."""

    tag: str
    ancestry: frozenset[str]
    box: Box
    is_inline: bool = False

    @property
    def names(self) -> frozenset[str]:
        return frozenset(hint for hint in self.ancestry if not hint.startswith("in:"))


class Block(NamedTuple):
    """A text run. Inline elements with new layout hints split a `paragraph` into blocks; `source` keeps whitespace."""

    text: str
    link_chars: int
    element: Element
    paragraph: int
    source: str


def _extract_layout_hints(tag: str, attributes: str) -> tuple[set[str], list[str]]:
    """Return the layout hints from an element's attributes or custom tag name, and any unrecognized names."""
    # Skip heading ids, which are generated from the heading text.
    values = [
        value
        for key, value in NAME_ATTRIBUTE_PATTERN.findall(attributes)
        if key != "id" or not tag[1:].isdigit()
    ]
    hints, other_names = set(), []
    for name in " ".join(
        [*[value.lstrip("\"'") for value in values], tag * ("-" in tag)]
    ).split():
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        keywords = (
            words
            if LAYOUT_WORDS.issuperset(words)
            else BOILERPLATE_WORDS.intersection(words)
        )
        if keywords and words[0] not in MODIFIER_WORDS:
            hints.update(
                f"name:{'advert' if word in ADVERT_WORDS else word.removesuffix('s')}"
                for word in keywords
            )
        else:
            other_names.append(name)
    if (
        "hidden" in other_names
        or HIDDEN_VALUE_PATTERN.search(attributes)
        or HIDDEN_ATTRIBUTE_PATTERN.search(QUOTED_VALUE_PATTERN.sub("", attributes))
    ):
        hints.add("hidden")
    return hints, other_names


def _child(parent: Element, tag: str, attributes: str) -> Element:
    if tag in ("html", "body", "head"):
        return Element(tag, parent.ancestry, parent.box)
    hints, other_names = (
        _extract_layout_hints(tag, attributes) if attributes else (set(), [])
    )
    # Inside a named box, an unnamed div or section splits the text without starting a new box.
    is_unnamed = tag in ("div", "section") and not hints and not other_names
    is_text_divider = (is_unnamed and parent.box.is_named) or (
        tag in CONTAINER_TAGS and not hints and parent.box.is_article
    )
    if tag in FLOW_TAGS or is_text_divider:
        box = parent.box
    else:
        is_article = tag == "article" or any(
            f"name:{word}" in hints for word in ARTICLE_WORDS
        )
        box = Box(
            tag,
            parent.box,
            not is_unnamed,
            is_article,
            tuple(f"box-name:{name}" for name in other_names),
        )
    # Within an article, a header holds the headline and a nested article is a reader comment.
    is_nested = tag in ("article", "header") and "in:article" in parent.ancestry
    hints.add(f"in:article-{tag}" if is_nested else f"in:{tag}")
    return Element(
        tag,
        parent.ancestry if hints <= parent.ancestry else parent.ancestry | hints,
        box,
    )


class _BlockParser:
    """Stack-based block parser that handles any nesting depth and tolerates missing or unmatched end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element("", frozenset(), Box("body"))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._paragraph = 0
        self._in_link = self._after_break = False

    def text(self, source: str) -> None:
        text = (
            html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", source))
            if "&" in source
            else source
        )
        self._pieces.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break = self._after_break and text.isspace()

    def tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if name == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if name == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif name in ("br", "hr"):
            self.end_paragraph()
        elif is_end_tag:
            self._close_through(name)
        elif name in VOID_TAGS or attributes.endswith("/"):
            return
        elif name in BLOCK_TAGS:
            self.end_paragraph()
            current_tag = self._open[-1].tag
            if current_tag in PARAGRAPH_TAGS or (
                name in ITEM_TAGS and current_tag == name
            ):
                self._pop()
            self._push(_child(self._open[-1], name, attributes))
        else:
            self._open_inline(name, attributes)

    def _open_inline(self, name: str, attributes: str) -> None:
        """Push an inline element only if it adds layout hints or is needed to match the end tag of one that does."""
        hints = _extract_layout_hints(name, attributes)[0]
        parent = self._open[-1]
        if "-" not in name:
            # Most names mean something else on inline elements, e.g. "comment" in syntax-highlighted code.
            hints &= {"name:advert", "hidden"}
        if not hints <= parent.ancestry:
            self._end_block()
            self._push(
                Element(name, parent.ancestry | hints, parent.box, is_inline=True)
            )
        elif self._open_tags[name]:
            self._push(parent._replace(tag=name))

    def _close_through(self, name: str) -> None:
        if self._open_tags[name]:
            self._in_link &= name not in BLOCK_TAGS
            while self._pop() != name:
                pass

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        parent, element = self._open[-2:]
        if element.tag in BLOCK_TAGS:
            self.end_paragraph()
        elif element.ancestry is not parent.ancestry:
            self._end_block()
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        source = "".join(self._pieces)
        if text := " ".join(source.split()):
            element = self._open[-1]
            self.blocks.append(
                block := Block(
                    text,
                    min(self._link_chars, len(text)),
                    element,
                    self._paragraph,
                    source,
                )
            )
            element.box.blocks += 1
            element.box.chars += len(text)
            element.box.link_chars += block.link_chars
            element.box.has_headline |= element.tag == "h1"
            element.box.is_article |= (
                element.box.has_headline and element.tag == "p" and element.box.is_named
            )
        self._pieces, self._link_chars = [] if text else [source[:1]], 0

    def end_paragraph(self) -> None:
        self._end_block()
        self._pieces, self._after_break = [], False
        self._paragraph += 1


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the text runs between block-level tags or double line breaks, in document order.

    Character references are decoded, whitespace is collapsed and empty blocks are dropped.
    """
    parser, position = _BlockParser(), 0
    for markup in MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        _, slash, name, attributes = markup.groups()
        if name:
            parser.tag(name.lower(), bool(slash), attributes)
    parser.text(page[position:])
    parser.end_paragraph()
    return parser.blocks


def group_by_paragraph(blocks: Iterable[Block]) -> list[list[Block]]:
    return [list(group) for _, group in groupby(blocks, attrgetter("paragraph"))]


def join_blocks(blocks: Iterable[Block]) -> str:
    """Join the text of the given blocks, separating paragraphs with blank lines."""
    return BLOCK_SEPARATOR.join(
        " ".join("".join(block.source for block in group).split())
        for group in group_by_paragraph(blocks)
    )


def _find_common_ancestry(blocks: list[Block]) -> frozenset[str]:
    """Return the ancestry shared by all boxes. Page-wide wrappers, such as a form or "with-sidebar", carry no signal."""
    if len({block.element.box for block in blocks}) < 2:
        return frozenset()
    return frozenset.intersection(*{block.element.ancestry for block in blocks}) - {
        "in:article",
        "in:main",
    }


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block of a page."""
    max_prose_chars = max(
        (block.element.box.chars - block.element.box.link_chars for block in blocks),
        default=0,
    )
    has_article = any("in:article" in block.element.ancestry for block in blocks)
    headline_index = next(
        (index for index, block in enumerate(blocks) if block.element.tag == "h1"), None
    )
    common_ancestry = _find_common_ancestry(blocks)
    return [
        [
            *(ancestry - common_ancestry),
            *box.other_names,
            f"tag:{'inline' if is_inline else tag}",
            f"words:{min(text.count(' ').bit_length(), 6)}",
            f"links:{2 * link_chars // len(text)}:{tag}:{2 * box.link_chars > box.chars}",
            f"sentence:{text[-1] in '.!?'}",
            f"copyright:{'©' in text}",
            f"closing:{index == len(blocks) - 1 > 0 and box.blocks == 1}",
            f"before-headline:{index < (headline_index or 0)}",
            f"beside-article:{has_article and 'in:article' not in ancestry}",
            f"box:{box.tag}",
            f"box-blocks:{min(box.blocks.bit_length(), 4)}",
            f"box-links:{3 * box.link_chars // box.chars}",
            f"box-prose:{4 * (box.chars - box.link_chars) // max(max_prose_chars, 1)}",
            f"box-headline:{box.steps_to_headline()}:{headline_index is not None}",
        ]
        for index, (text, link_chars, (tag, ancestry, box, is_inline), *_) in enumerate(
            blocks
        )
    ]


def flag_container_changes(blocks: list[Block]) -> list[bool]:
    """Flag each block whose box or layout hints differ from the previous block's."""
    containers = [(block.element.box, block.element.names) for block in blocks]
    return [current != previous for previous, current in pairwise([None, *containers])]
