"""Parse HTML into a tree of block-level elements, tolerating unclosed tags.

Inline markup creates no nodes, so each leaf holds all the text between two block boundaries.
"""

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# HTML elements grouped by category.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disclaimer foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element itself.
_PAGE_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Deeper blocks are flattened into siblings, as in browsers, to keep recursive traversal safe.
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Node:
    """A block-level element or a text node.

    ``label`` is the key used to match nodes. ``furniture`` holds the keywords that mark the block
    as boilerplate, such as a menu, ad or comment. ``declared`` is true if the node is or contains
    a main-content element, and ``headline`` if it is or contains an ``h1``.
    """

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    furniture: Set[str] = frozenset()
    declared: bool = False
    headline: bool = False
    paragraphs: int = 0
    text: str = ""
    links: int = 0
    link_chars: int = 0

    def leaves(self) -> Iterator["Node"]:
        """Yield the text nodes of this subtree in document order, skipping boilerplate."""
        stack = [self]
        while stack:
            node = stack.pop()
            if node.tag == TEXT:
                yield node
            elif not node.furniture:
                stack.extend(reversed(node.children))


def _is_boilerplate_false_positive(node: Node, parent: Node) -> bool:
    """Check whether a boilerplate node with a headline is really the article's header or container.

    Examples of such containers are a page-wide form and a layout element named after its sidebar.
    """
    if node.furniture == {"header"} and parent.tag not in ("body", "html"):
        return not any(child.furniture or _has_links(child) for child in node.children)
    contains_article = node.declared or (
        node.paragraphs > 1 and node.tag in ("div", "form")
    )
    return contains_article and "hidden" not in node.furniture


def _has_links(node: Node) -> bool:
    return any(leaf.links for leaf in node.leaves())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("html", "html")
        self._open = [self.root]
        self._open_tags: dict[str, int] = {}
        self._run: list[str] = []
        self._links = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head"):
            if tag in ("br", "hr") and self._visible():
                self._run.append(" ")
            return
        node = self._element(tag, {name: value or "" for name, value in attrs})
        if tag in _BLOCK_TAGS:
            self._end_run()
            if self._open[-1].tag not in _NON_TEXT_TAGS:
                self._close_through("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if self._visible():
                self._open[min(len(self._open), _MAX_DEPTH) - 1].children.append(node)
        elif not node.furniture and not self._open_tags.get(tag):
            self._in_link |= tag == "a"
            self._links += tag == "a"
            return
        self._open.append(node)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "p")
        if tag in _BLOCK_TAGS:
            self._end_run()
        if tag != "body":
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if self._visible():
            self._run.append(data)
            self._link_chars += len(data) * self._in_link

    def close(self) -> None:
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        self._end_run()
        while len(self._open) > 1:
            self._close()

    def _visible(self) -> bool:
        """Check whether the current text is visible. Inline elements on the stack always hide it."""
        return self._open[-1].tag in _BLOCK_TAGS or len(self._open) == 1

    def _element(self, tag: str, attributes: dict[str, str]) -> Node:
        keywords = {tag} & _BOILERPLATE_TAGS
        label = tag
        is_hidden = tag in _NON_TEXT_TAGS
        role = attributes.get("role")
        if attributes:
            classes = attributes.get("class", "")
            names = _PAGE_MODIFIER_CLASS.sub(
                "", f"{classes} {attributes.get('id', '')} {role or ''}"
            )
            if tag != "body" and tag not in _HEADING_TAGS:
                keywords |= _BOILERPLATE_KEYWORDS.intersection(
                    map(str.lower, _WORD.findall(names))
                )
                label = ".".join([tag, *_WORD.findall("".join(names.split()[:1]))])
            hidden_style_match = _HIDDEN_STYLE.search(attributes.get("style", ""))
            is_hidden |= "hidden" in attributes or bool(hidden_style_match)
        if self._open_tags.get("article") or self._open_tags.get("main"):
            keywords -= {"header"}
        if is_hidden:
            keywords.add("hidden")
        is_main_content = tag in ("article", "main") or role in ("article", "main")
        return Node(tag, label, [], keywords, is_main_content, tag == "h1", tag == "p")

    def _close(self) -> Node:
        node = self._open.pop()
        parent = self._open[-1]
        self._open_tags[node.tag] -= 1
        if (
            node.furniture
            and node.headline
            and _is_boilerplate_false_positive(node, parent)
        ):
            node.furniture = frozenset()
        if not node.furniture:
            parent.declared |= node.declared
            parent.headline |= node.headline
            parent.paragraphs += node.paragraphs
        return node

    def _close_through(self, tag: str) -> None:
        while self._open_tags.get(tag) and self._close().tag != tag:
            pass

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            parent = next(
                (node for node in reversed(self._open) if node.tag in _BLOCK_TAGS),
                self.root,
            )
            parent.children.append(
                Node(
                    TEXT,
                    TEXT,
                    text=text,
                    links=self._links,
                    link_chars=self._link_chars,
                )
            )
        self._run, self._links, self._link_chars = [], 0, 0


def parse_html(html: str) -> Node:
    """Parse a page into a block tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but the standard library parser may raise on them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.root
