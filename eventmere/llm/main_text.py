"""Extract a page's main text using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized for links. The article is the subtree with the
highest sum of child densities. The minimum density on the path from the body to that subtree is the
threshold for including further sections and for dropping link-heavy containers inside it. Density
can't distinguish ads or comments from prose, so elements that the markup identifies as boilerplate
are removed first.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.llm.batches import map_texts
from eventmere.llm.html_tree import BLOCKS, CONTAINERS, LISTS, TEXT, Node, parse

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_NAMES = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES.union(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share side sidebar social "
    "sponsor sponsored subscribe topbar widget".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_HEADING = re.compile("h[1-6]")
_LINK_DENSITY_THRESHOLD = 0.6
_MIN_CONTENT_SHARE = 0.25


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` from ``html``, and ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows and null IDs or
    URLs are preserved, other columns are ignored, and empty input produces empty output.
    """
    extracted_df = pages_df.select(
        "page_id", "url", main_text(F.col("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: Column) -> Column:
    """Extract a page's article text, decoding HTML entities and collapsing whitespace.

    Ties in density sum are broken by document order.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_text, pages.to_pylist()), pa.string())

    return map_texts(html, extract, "string")


def article_text(html: str) -> str:
    """Extract the article text from a single HTML string. See ``main_text``."""
    nodes = parse(html)
    _compute_node_stats(nodes)
    page_link_density = nodes[0].link_chars / max(nodes[0].chars, 1)
    _drop_boilerplate(nodes)
    content_nodes = _compute_node_stats(nodes)
    for node in reversed(content_nodes):
        node.density = _composite_density(node, page_link_density)
        node.greatest_sum = max(node.greatest_sum, node.density_sum)
        if parent := node.parent:
            parent.greatest_sum = max(parent.greatest_sum, node.greatest_sum)
            parent.density_sum += node.density * (
                node.tag != TEXT or parent.tag in CONTAINERS
            )

    densest = max(content_nodes, key=lambda node: node.density_sum)
    path = [node for node in _iter_ancestors(densest) if node.tag in CONTAINERS]
    threshold = min(node.density for node in path)
    article_nodes = _select_article_nodes(nodes, path, threshold)
    sections = _include_related_sections(
        content_nodes,
        article_nodes + _find_content_siblings(nodes, article_nodes, threshold),
        threshold,
    )
    fragments = chain.from_iterable(
        _iter_text_fragments(nodes, section, threshold) for section in sections
    )
    return " ".join("".join(fragments).split())


def _select_article_nodes(
    nodes: list[Node], path: list[Node], threshold: float
) -> list[Node]:
    """Select the article by comparing the densest subtree, ``path[0]``, with headline containers.

    A headline's container is selected if the densest subtree is only one of its sections or a
    wrapper around it. A short one just before the densest subtree is included as the lead. One
    elsewhere takes precedence over a standalone note or comment thread if it meets the threshold
    and reaches ``_MIN_CONTENT_SHARE`` of the highest density sum.
    """
    best = next((node for node in path if node.tag == "article"), path[0])
    is_article_tag = best.tag == "article"
    num_paragraphs = _count_paragraphs(nodes, best)
    content_nodes = [node for node in _walk(nodes, nodes[0]) if not node.dropped]
    last_menu_index = max(
        (
            n.index
            for n in content_nodes
            if n.stop <= best.index and _is_link_heavy_container(n)
        ),
        default=0,
    )
    max_descendant_sum = max(
        (node.density_sum for node in nodes[best.index + 1 : best.stop]), default=0
    )
    for headline in (node for node in content_nodes if node.tag == "h1"):
        containers = (
            node for node in _iter_ancestors(headline) if node.tag in CONTAINERS
        )
        candidate = next(
            (node for node in containers if node.chars > 2 * headline.chars), nodes[0]
        )
        follows_last_menu = headline.stop > last_menu_index
        has_enough_content = (
            candidate.greatest_sum >= _MIN_CONTENT_SHARE * path[0].greatest_sum
        )
        if candidate in path:
            if follows_last_menu:
                return [best if is_article_tag or candidate is nodes[0] else candidate]
        elif best.index < candidate.index < best.stop:
            if candidate.greatest_sum >= max_descendant_sum:
                return [best if is_article_tag or num_paragraphs else candidate]
        elif (
            follows_last_menu
            and num_paragraphs
            and candidate.parent is best.parent
            and candidate.index < best.index
        ):
            return [best, candidate]
        elif has_enough_content and candidate.density >= threshold:
            is_prose = is_article_tag or num_paragraphs > 1
            return (
                [best, candidate]
                if is_prose and candidate.index < best.index
                else [candidate]
            )
    return [best]


def _find_content_siblings(
    nodes: list[Node], article_nodes: list[Node], threshold: float
) -> list[Node]:
    """Find sibling containers that meet the density threshold, regardless of name, tag or size.

    Unmarked boilerplate can also be dense, so it is excluded by position and structure: containers
    before the headline, comment threads with a link in each post, and standalone notes outside the
    article's first and last sections.
    """
    article = article_nodes[0]
    content_nodes = [
        node for node in _walk(nodes, article.parent or article) if not node.dropped
    ]
    headline_index = min(
        (
            n.index
            for root in article_nodes
            for n in _walk(nodes, root)
            if n.tag == "h1"
        ),
        default=0,
    )
    siblings = [
        node
        for node in content_nodes
        if node.parent is article.parent and node.tag in CONTAINERS
    ]
    candidates = [
        node
        for node in siblings
        if node.density >= threshold and node.stop > headline_index
    ]
    candidates = [
        node
        for node in candidates
        if not _is_link_heavy_container(node) and not _is_comment_thread(nodes, node)
    ]
    section_indexes = [
        node.index
        for node in article_nodes
        + [node for node in candidates if _count_prose_blocks(nodes, node) > 1]
    ]
    first = min(section_indexes)
    last = max(section_indexes)
    return [node for node in candidates if first <= node.index <= last]


def _count_prose_blocks(nodes: list[Node], container: Node) -> int:
    """Count the blocks or lines in a container that have text outside links and headings."""
    lines, num_breaks, link_stop = set(), 0, 0
    for node in _walk(nodes, container):
        num_breaks += node.tag == "br"
        link_stop = max(link_stop, node.stop * node.is_link)
        if (
            node.text.strip()
            and node.index >= link_stop
            and not _HEADING.fullmatch(node.block.tag)
        ):
            lines.add((node.block.index, num_breaks))
    return len(lines)


def _is_comment_thread(nodes: list[Node], container: Node) -> bool:
    posts = [
        n
        for n in _walk(nodes, container)
        if n.parent is container and n.tag in CONTAINERS
    ]
    link_parent_indexes = {n.parent.index for n in _walk(nodes, container) if n.is_link}
    return (
        bool(posts)
        and not _count_paragraphs(nodes, container)
        and all(n.index in link_parent_indexes for n in posts)
    )


def _include_related_sections(
    content_nodes: list[Node], article_nodes: list[Node], threshold: float
) -> Iterator[Node]:
    """Yield the article nodes and related content in document order.

    Related content is a sibling headline or section, or a dense node with the same tag and names.
    """
    article = article_nodes[0]
    selected = set(article_nodes)
    last_stop = 0
    for node in content_nodes:
        is_similar = (node.tag, node.names) == (article.tag, article.names)
        is_headline = node.tag == "h1" and node.index < article.index
        is_related_sibling = node.parent is article.parent and (
            is_headline or (is_similar and node.tag == "section")
        )
        is_dense = (
            node.density >= threshold
            and node.density_sum >= _MIN_CONTENT_SHARE * article.density_sum
        )
        is_continuation = (
            is_similar
            and node.names
            and is_dense
            and not node.index < article.index < node.stop
        )
        if node.index >= last_stop and (
            node in selected or is_related_sibling or is_continuation
        ):
            last_stop = node.stop
            yield node


def _count_paragraphs(nodes: list[Node], container: Node) -> int:
    return sum(
        node.tag == "p" and node.block is container
        for node in nodes[container.index : container.stop]
    )


def _is_link_heavy_container(node: Node) -> bool:
    is_container = node.tag in CONTAINERS or node.tag in LISTS
    return (
        is_container
        and node.link_tags > 1
        and node.link_chars > _LINK_DENSITY_THRESHOLD * node.chars
    )


def _walk(nodes: list[Node], root: Node) -> Iterator[Node]:
    """Traverse the subtree at ``root`` in preorder, skipping descendants of dropped nodes."""
    index = root.index
    while index < root.stop:
        yield nodes[index]
        index = nodes[index].stop if nodes[index].dropped else index + 1


def _iter_ancestors(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _compute_node_stats(nodes: list[Node]) -> list[Node]:
    """Update the subtree character, tag and link counts of non-dropped nodes and return the nodes."""
    content_nodes = [node for node in _walk(nodes, nodes[0]) if not node.dropped]
    for node in content_nodes:
        node.chars = len(node.text.strip())
        node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(content_nodes[1:]):
        if node.is_link:
            node.link_chars = node.chars
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + (node.tag != TEXT)
        node.parent.link_tags += node.link_tags + node.is_link
    return content_nodes


def _composite_density(node: Node, page_link_density: float) -> float:
    if node.chars == node.link_chars:
        return 0.0
    tags = node.tags or 1
    link_chars = node.link_chars or 1
    link_tags = node.link_tags or 1
    link_penalty = node.chars / (node.chars - node.link_chars) * link_chars
    base = math.log(link_penalty + page_link_density * node.chars + math.e)
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _drop_boilerplate(nodes: list[Node]) -> None:
    """Mark boilerplate elements as dropped unless they wrap the content or an article headline."""
    main_wrappers = _find_wrapper_indexes(nodes, "main")
    title_wrappers = _find_wrapper_indexes(nodes, "h1")
    article_wrappers = _find_wrapper_indexes(nodes, "article")
    non_link_chars = nodes[0].chars - nodes[0].link_chars
    article_stop = 0
    for node in _walk(nodes, nodes[0]):
        tokens = _extract_name_tokens(node)
        if node.tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_NAMES:
            has_title = node.index in title_wrappers
            has_article = node.index in article_wrappers
            has_most_text = (
                2 * (node.chars - node.link_chars) > non_link_chars
                and node.tag != "header"
            )
            node.dropped |= not (
                node.index in main_wrappers
                or (has_title and (has_article or node.index < article_stop))
                or (
                    has_most_text
                    and (has_title or has_article)
                    and not tokens & _COMMENT_NAMES
                )
            )
        if node.tag == "article":
            article_stop = max(article_stop, node.stop)


def _extract_name_tokens(node: Node) -> set[str]:
    """Tokenize a node's class, id and role.

    Heading anchors and syntax-highlighting classes are skipped, as they don't indicate boilerplate.
    """
    if not node.names or _HEADING.fullmatch(node.tag) or node.block.tag == "pre":
        return set()
    return {
        word.lower()
        for word in _NAME_WORDS.findall(_MODIFIER_CLASS_PATTERN.sub("", node.names))
    }


def _find_wrapper_indexes(nodes: list[Node], tag: str) -> set[int]:
    """Return the indexes of all ``tag`` elements and their ancestors."""
    indexes = set()
    for node in reversed(nodes[1:]):
        if node.tag == tag or node.index in indexes:
            indexes.update((node.index, node.parent.index))
    return indexes


def _iter_text_fragments(
    nodes: list[Node], section: Node, threshold: float
) -> Iterator[str]:
    """Yield a section's text, dropping low-density link containers and top-level divs."""
    block = None
    for node in _walk(nodes, section):
        if node is not section and node.density < threshold:
            node.dropped |= _is_link_heavy_container(node) or (
                node.tag == "div" and node.parent is nodes[0]
            )
        if node.tag in BLOCKS or node.tag == "br" or node.block is not block:
            yield " "
        block = node.block
        yield node.text
