"""Parse an HTML page into a tree of block elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class NodeKind(IntEnum):
    """The structural type of a node."""

    TEXT = 0
    PARAGRAPH = 1
    HEADING = 2
    ITEM = 3
    BOX = 4


class Cue(IntEnum):
    """Bit flags derived from an element's tag, role, id or class. Flags can be combined."""

    ARTICLE = 1
    MAIN = 2
    CONTENT_NAME = 4
    TITLE = 8
    # A section that never contains the main article, such as a menu, footer or comment section.
    APART = 16
    # Likely boilerplate: a form, or named like a sidebar or advert. May also wrap a whole page.
    FURNITURE = 32
    # The name contains a boilerplate keyword but is ambiguous, e.g. "side-effects".
    HINT = 64


# Elements that browsers render on their own lines. All others, including unknown tags, are inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "main menu nav ol option p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "annotation audio canvas iframe noscript object script style svg template title video".split()
)

TAG_KINDS = {
    **dict.fromkeys(("p", "blockquote", "pre"), NodeKind.PARAGRAPH),
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), NodeKind.HEADING),
    **dict.fromkeys(("li", "dd", "dt", "td", "th"), NodeKind.ITEM),
}

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}

# Classes inside these tags are for syntax highlighting and do not describe page structure.
CODE_TAGS = frozenset(("code", "pre"))

# Tags, roles and id/class keywords that identify page sections.
SEMANTIC_CUES = {
    "article": Cue.ARTICLE,
    "articlebody": Cue.ARTICLE,
    "main": Cue.MAIN,
    "h1": Cue.TITLE,
    "form": Cue.FURNITURE,
    **dict.fromkeys(
        "aside banner button complementary contentinfo dialog footer header label menu nav "
        "navigation search select textarea".split(),
        Cue.APART,
    ),
}
CONTENT_NAMES = frozenset("article content entry main post story".split())
COMMENT_NAMES = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs consent cookie cookies copyright foot footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "recommended related search share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar widget".split()
)

# Words that only describe position or layout and are ignored when classifying a name.
NEUTRAL_NAMES = frozenset(
    "area articles bar block body bottom box buttons col column container form global inner item "
    "left links list outer page panel posts primary reader right secondary section site slot "
    "stories text thread top unit user wrap wrapper".split()
)

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Modifier classes such as "has-comments" or "tag-social" do not describe the element itself.
MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)-\S*")

TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?]")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Character references this long can exceed Python's int conversion limit and are out of range.
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element or text block. ``parent`` is an index into the page's node list."""

    parent: int
    depth: int
    kind: int
    cues: int = 0
    link_chars: int = 0
    text: str = ""


def parse(html: str | None) -> list[Node]:
    """Parse a page into nodes in document order, root first. Malformed markup is tolerated."""
    builder = _TreeBuilder()
    # HTMLParser may reject marked sections, so treat them as comments, as browsers do.
    builder.feed(OVERLONG_REFERENCE.sub("\ufffd", html or "").replace("<![", "<! ["))
    if not TRUNCATED_TAG.match(builder.rawdata):
        builder.close()
    builder.close_from(0)
    return builder.nodes


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: the node that owns its text, and its rendering state."""

    tag: str
    node: int
    in_link: bool = False
    in_code: bool = False
    is_unseen: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, 0, NodeKind.BOX)]
        self._block_tags = {0: ""}
        self._open = [_OpenElement("", 0)]
        self._open_at = defaultdict(list)
        # Buffer text per open node so that an inline advert does not split the enclosing block.
        self._parts = defaultdict(list)
        self._link_chars = defaultdict(int)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        cues = (
            0
            if self._open[-1].in_code and tag not in BLOCK_TAGS
            else _element_cues(tag, attributes)
        )
        is_block = tag in BLOCK_TAGS or cues & (Cue.ARTICLE | Cue.MAIN)
        if is_block and not self._open[-1].is_unseen:
            self._end_block(self._open[-1].node)
            if tag not in VOID_TAGS:
                self._end_implied(tag)
        if tag in VOID_TAGS:
            return
        _, node, in_link, in_code, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in IGNORED_TAGS or _is_hidden(attributes)
        if (is_block or cues & (Cue.APART | Cue.FURNITURE)) and not is_hidden:
            self._block_tags[len(self.nodes)] = (
                tag if is_block else self._block_tags[node]
            )
            depth = self.nodes[node].depth + 1
            self.nodes.append(Node(node, depth, TAG_KINDS.get(tag, NodeKind.BOX), cues))
            node = len(self.nodes) - 1
        self._open_at[tag].append(len(self._open))
        in_link = in_link or tag == "a"
        in_code = in_code or tag in CODE_TAGS
        self._open.append(_OpenElement(tag, node, in_link, in_code, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        if not self._open_at[tag] or tag in ("body", "html"):
            return
        stack_index = self._open_at[tag][-1]
        node = self._open[stack_index].node
        # A plain inline element cannot close blocks that were opened inside it.
        if node != self._open[stack_index - 1].node or node == self._open[-1].node:
            self.close_from(stack_index)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unseen:
            self._parts[current.node].append(data)
            if current.in_link:
                self._link_chars[current.node] += len(data.strip())

    def close_from(self, stack_index: int) -> None:
        """Close the open element at ``stack_index`` and all elements nested in it."""
        while len(self._open) > stack_index:
            tag, node, *_ = self._open.pop()
            del self._open_at[tag][-1:]
            if not self._open or self._open[-1].node != node:
                self._end_block(node)

    def _end_block(self, node: int) -> None:
        """Flush a node's text buffered since the last block boundary into a leaf."""
        if text := " ".join("".join(self._parts.pop(node, ())).split()):
            link_chars = min(self._link_chars.pop(node, 0), len(text))
            self.nodes.append(
                Node(
                    node, self.nodes[node].depth + 1, NodeKind.TEXT, 0, link_chars, text
                )
            )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            current := self._block_tags[self._open[-1].node]
        ) == "p" or current in tags_to_close:
            self.handle_endtag(current)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDING_STYLE.search(attributes.get("style", ""))
    )


def _element_cues(tag: str, attributes: dict[str, str]) -> int:
    cues = SEMANTIC_CUES.get(tag, 0)
    if tag in ("body", "html") or not (attributes or "-" in tag):
        return cues
    role = attributes.get("role") or attributes.get("itemprop", "")
    cues |= SEMANTIC_CUES.get(role.lower(), 0)
    custom_tag = tag if "-" in tag else ""
    for name in MODIFIER.sub(
        "", f"{custom_tag} {role} {attributes.get('class', '')}"
    ).split():
        cues |= _name_cues(name, may_be_anchor=False)
    if TAG_KINDS.get(tag) != NodeKind.HEADING:
        cues |= _name_cues(attributes.get("id", ""), may_be_anchor=True)
    return cues


def _name_cues(name: str, may_be_anchor: bool) -> int:
    """Classify a class by its last word, or an id by all its words (it may be a heading anchor)."""
    words = [
        word
        for word in map(str.lower, NAME_WORD.findall(name))
        if word not in NEUTRAL_NAMES
    ]
    if BOILERPLATE_NAMES.isdisjoint(words):
        return 0 if CONTENT_NAMES.isdisjoint(words) else Cue.CONTENT_NAME
    is_unambiguous = all(
        len(word) < 3 or word in BOILERPLATE_NAMES or word in CONTENT_NAMES
        for word in words
    )
    if not is_unambiguous and (may_be_anchor or words[-1] not in BOILERPLATE_NAMES):
        return Cue.HINT
    return Cue.FURNITURE if COMMENT_NAMES.isdisjoint(words) else Cue.APART
