"""Select the article from the text slots of a page that has been aligned with its site's wrapper.

The wrapper records which texts belong to the template, which slots contain links, and how much non-template text
each slot has on average. The article is the innermost element containing most of that text. Elements marked up as
navigation, advertising or comments are removed first, which matters most for sites with only one page.
"""

from collections import Counter
from collections.abc import Iterator

from tillroll.llm.markup import TEXT, tokenize
from tillroll.llm.wrappers import (
    MAX_WITNESSES,
    PROSE_TAGS,
    SiblingIndex,
    Node,
    align,
    match_out_of_order,
    build_page_wrapper,
    text_hash,
)

# Tags, and words in class, id and role attributes, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer form header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_TAGS = ("article", "main")
_HEADLINE_TAGS = ("h1", "h2")
_TEXT_BLOCK_TAGS = PROSE_TAGS | {"ul", "ol", "dl"}

_DOMINANCE_THRESHOLD = 0.6
_LINK_DENSITY_THRESHOLD = 0.7
# Repeated containers are more likely to be comments or teasers than the article, even when they have more text.
_LIST_WEIGHT = 0.1
_SEMANTIC_MARKUP_WEIGHT = 10
# Number of distinct pages a text must appear on to get zero weight, and to be dropped from the article.
_MIN_SUPPORT_TO_DISCOUNT = 2
_MIN_SUPPORT_TO_DROP = 3


class Page:
    """A parsed page: its own ``wrapper`` and its text blocks, excluding those marked up as boilerplate."""

    def __init__(self, html: str):
        self.wrapper, blocks = build_page_wrapper(tokenize(html))
        self._content = set(_iter_content_nodes(self.wrapper))
        self._blocks = [(text, slot) for text, slot in blocks if slot in self._content]

    def as_evidence(self) -> Node:
        """Return the page's wrapper, tagged with a content hash so duplicates are not mistaken for template text."""
        witnesses = [text_hash(" ".join(text for text, _ in self._blocks))]
        for _, slot in self._blocks:
            slot.witnesses = witnesses
        return self.wrapper

    def main_text(
        self, site: Node | None, indexes: dict[Node, SiblingIndex] | None = None
    ) -> str:
        """Return the article's text blocks in document order, joined with spaces.

        Pages of the same ``site`` can share an initially empty ``indexes`` cache to avoid re-traversing the wrapper.
        """
        site_nodes = dict(
            _match_wrapper_nodes(
                self.wrapper, site, self._content, {} if indexes is None else indexes
            )
        )
        article, headline_nodes = _NodeWeights(self.wrapper, site_nodes).article()
        slots = {*article.walk(), *headline_nodes}
        prose_nodes = {
            node
            for child in article.children
            if child.label in PROSE_TAGS
            for node in child.walk()
        }

        def is_article_text(text: str, slot: Node) -> bool:
            site_node = site_nodes[slot]
            if site_node.link_chars > _LINK_DENSITY_THRESHOLD * (
                site_node.chars + site_node.link_chars
            ):
                return slot in prose_nodes or slot in headline_nodes
            # A few articles can legitimately share a paragraph, so require more support to drop prose in <article>.
            min_support = (
                MAX_WITNESSES
                if article.tag == "article" and slot in prose_nodes
                else _MIN_SUPPORT_TO_DROP
            )
            return (
                len(site_node.witnesses) < min_support
                or not site_node.literals
                or text_hash(text) not in site_node.literals
            )

        return " ".join(
            text
            for text, slot in self._blocks
            if slot in slots and is_article_text(text, slot)
        )


class _NodeWeights:
    """Weights of a page's nodes, based on the average non-template text length of their matches in ``site_nodes``."""

    def __init__(self, page: Node, site_nodes: dict[Node, Node]):
        self._page = page
        self._known = site_nodes
        self._repetitions = Counter(site_nodes.values())
        self._weights: Counter[Node] = Counter()
        self._headlines: list[Node] = []
        self._weigh(page)

    def article(self) -> tuple[Node, set[Node]]:
        """Return the element containing the article, and the headline nodes, which may be outside that element."""
        node = self._page
        while node.children and node.tag != "article":
            best_child = max(node.children, key=self._weights.__getitem__)
            if not self._stands_out(
                best_child, [child for child in node.children if self._weights[child]]
            ):
                break
            node = best_child
        article_nodes = set(node.walk())
        headlines = [
            headline for headline in self._headlines if headline in article_nodes
        ] or self._headlines[-1:]
        return node, {
            descendant for headline in headlines for descendant in headline.walk()
        }

    def _stands_out(self, node: Node, siblings: list[Node]) -> bool:
        """Return whether a container dominates its siblings by weight and is not just one part of the article."""
        others = [sibling for sibling in siblings if sibling is not node]
        is_repeated = any(self._known[other] is self._known[node] for other in others)
        is_part = (
            is_repeated
            or node.label != node.tag
            and any(other.label == node.label for other in others)
        )
        omits_headline = any(
            other.tag in _HEADLINE_TAGS for other in others
        ) and "h1" not in _collect_subtree_tags(node)
        is_dominant = self._weights[node] > _DOMINANCE_THRESHOLD * sum(
            self._weights[sibling] for sibling in siblings
        )
        return is_dominant and not (
            is_part or omits_headline or node.tag in _TEXT_BLOCK_TAGS
        )

    def _weigh(self, node: Node) -> float:
        if (site_node := self._known.get(node)) is None:
            return 0.0
        if node.label == TEXT:
            template_chars = (
                sum(site_node.literals.values())
                if len(site_node.witnesses) >= _MIN_SUPPORT_TO_DISCOUNT
                else 0
            )
            weight = (
                max(0.0, site_node.chars / site_node.pages - template_chars)
                / self._repetitions[site_node]
            )
        else:
            weight = sum(map(self._weigh, node.children))
            is_paragraph = node.tag in PROSE_TAGS or all(
                child.label == TEXT for child in node.children
            )
            if site_node.group and not is_paragraph:
                weight *= _LIST_WEIGHT
            has_headline = any(
                child.tag == "h1" and 0 < self._weights[child] < weight / 2
                for child in node.children
            )
            if has_headline or node.tag in _ARTICLE_TAGS:
                weight = (weight + _SEMANTIC_MARKUP_WEIGHT) * _SEMANTIC_MARKUP_WEIGHT
            if node.tag == "h1" and weight:
                self._headlines.append(node)
        self._weights[node] = weight
        return weight


def _iter_content_nodes(node: Node, in_article: bool = False) -> Iterator[Node]:
    tag, *words = node.label.split(".")
    if tag in _BOILERPLATE_TAGS:
        return
    children = node.children
    if markers := _BOILERPLATE_WORDS.intersection([tag, *words]):
        subtree_tags = _collect_subtree_tags(node)
        # A form, or an element with a name like "with-sidebar", may be a layout container for the whole article.
        is_layout = (
            "main" in subtree_tags
            or {"h1", "p"} <= subtree_tags
            and markers.isdisjoint(("header", "masthead", "banner"))
        )
        if markers == {"header"} and in_article:
            children = [child for child in children if child.tag in _HEADLINE_TAGS]
        elif not is_layout:
            return
    yield node
    for child in children:
        yield from _iter_content_nodes(child, in_article or tag in _ARTICLE_TAGS)


def _collect_subtree_tags(node: Node) -> set[str]:
    return {descendant.tag for descendant in node.walk()}


def _match_wrapper_nodes(
    node: Node,
    site_node: Node | None,
    content_nodes: set[Node],
    indexes: dict[Node, SiblingIndex],
) -> Iterator[tuple[Node, Node]]:
    """Yield each content node paired with its match in the site's wrapper, or with itself if unmatched."""
    yield node, site_node or node
    if not node.children:
        return
    if site_node and site_node not in indexes:
        indexes[site_node] = SiblingIndex(site_node.children)
    matches = (
        align(site_node.children, node.children, indexes[site_node])
        if site_node
        else [None] * len(node.children)
    )
    reordered = (
        match_out_of_order(
            site_node.children, node.children, matches, indexes[site_node]
        )
        if site_node
        else {}
    )
    for child, match in zip(node.children, matches):
        if child in content_nodes:
            yield from _match_wrapper_nodes(
                child, match or reordered.get(child), content_nodes, indexes
            )
