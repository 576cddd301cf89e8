"""Parse HTML into a flat node list in document order, tolerating malformed or deep markup."""

import re
from collections import Counter
from html.parser import HTMLParser

TEXT = "#text"

# HTML elements grouped by layout role. All others are inline.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
LISTS = frozenset("dl ol table ul".split())
BLOCKS = (CONTAINERS | LISTS).union(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p "
    "pre summary tbody tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Node:
    """An element or text node. Its subtree is ``nodes[node.index : node.stop]``."""

    def __init__(
        self, index: int, parent: "Node | None", tag: str, names: str, text: str
    ) -> None:
        self.index = index
        self.stop = index + 1
        self.parent = parent
        self.tag, self.names, self.text = tag, names, text
        self.block = parent if parent is None or parent.tag in BLOCKS else parent.block
        self.is_link = self.dropped = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = self.greatest_sum = 0.0


def parse(html: str) -> list[Node]:
    """Return the body subtree, with scripts, controls and hidden elements marked ``dropped``."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end(builder.nodes[0])
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, None, "body", "", "")]
        self._current = self.nodes[0]
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        while tag in BLOCKS:
            block = (
                self._current if self._current.tag in BLOCKS else self._current.block
            )
            if block.tag != "p" and block.tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self.end(block)
        attr_map = {name: value or "" for name, value in attrs}
        node = self._add(
            tag, " ".join(attr_map[n] for n in ("class", "id", "role") if n in attr_map)
        )
        node.is_link = tag == "a" and "href" in attr_map
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        node.dropped = tag in _IGNORED_TAGS or is_hidden
        if tag not in _VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag] > 0:
            node = self._current
            while node.tag != tag:
                node = node.parent
            self.end(node)
        elif tag in ("p", "br"):
            self._add("br")

    def handle_data(self, data: str) -> None:
        self._add(TEXT, text=data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![ ... >`` as a comment, as browsers do; the standard parser may fail on it."""
        return self.parse_bogus_comment(i, report)

    def end(self, node: Node) -> None:
        """Close an element and any descendants that are still open."""
        while self._current is not node.parent:
            self._current.stop = len(self.nodes)
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add(self, tag: str, names: str = "", text: str = "") -> Node:
        self.nodes.append(Node(len(self.nodes), self._current, tag, names, text))
        return self.nodes[-1]
