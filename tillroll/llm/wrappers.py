"""Wrapper induction: infer union-free regular expressions that describe the pages of a site.

The initial wrapper is one page's token stream. Each additional page or wrapper is aligned with it, and every
mismatch generalises it (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):

- texts that differ become a slot;
- tags that repeat an adjacent sequence become a repeated group;
- any other tags present on only one side become optional.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from xxhash import xxh32_intdigest

from tillroll.llm.markup import CLOSE, OPEN, TEXT, Token

ROOT = "#page"
MAX_WITNESSES = 16
# Body text elements. A page can have any number of them, so their repeats are grouped before alignment.
PROSE_TAGS = frozenset(
    (TEXT, *"p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figure".split())
)

_MAX_TANDEM_REPEAT_SIZE = 4
_MAX_UNFOLDED_SIBLINGS = 24
_SIMILARITY_THRESHOLD = 0.5


@dataclass(slots=True, eq=False)
class Node:
    """A wrapper tree node: either an element with the expression for its content, or a text node.

    Attributes:
        group: 0 outside a repeated group, 1 for a group's first member, and 2 for each subsequent member.
        pages: Number of pages that contained the node.
        chars: Total non-link characters in a text node across those pages.
        link_chars: Total link characters in a text node across those pages.
        literals: Hash-to-length map of a text node's blocks common to all those pages. Empty for a pure slot.
        witnesses: Hashes of a small sample of distinct pages that contained the node.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    group: int = 0
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    literals: dict[int, int] = field(default_factory=dict)
    witnesses: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The label without its attribute tokens."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def expression(self) -> str:
        """The content as a regular expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        parts = []
        for i, child in enumerate(self.children):
            part = (
                TEXT
                if child.label == TEXT
                else f"<{child.label}>{child.expression()}</{child.tag}>"
            )
            ends_group = (
                child.group and _enclosing_group_range(self.children, i)[-1] == i
            )
            parts.append(
                "(" * (child.group == 1)
                + (f"({part})?" if child.optional else part)
                + ")+" * ends_group
            )
        return "".join(parts)

    def to_json(self) -> str:
        """Serialize the wrapper to JSON for shuffling and storage."""

        def serialize(node: Node) -> list:
            stats = (
                node.pages,
                node.chars,
                node.link_chars,
                list(node.literals.items()),
                node.witnesses,
            )
            return [
                node.label,
                list(map(serialize, node.children)),
                node.optional,
                node.group,
                *stats,
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> Node:
        """Deserialize a wrapper produced by ``to_json``."""

        def deserialize(
            label,
            children,
            optional,
            group,
            pages,
            chars,
            link_chars,
            literals,
            witnesses,
        ) -> Node:
            child_nodes = [deserialize(*child) for child in children]
            return Node(
                label,
                child_nodes,
                optional,
                group,
                pages,
                chars,
                link_chars,
                dict(literals),
                witnesses,
            )

        return deserialize(*json.loads(text))


class SiblingIndex:
    """Lookup index for aligning a list of siblings. Valid only while the siblings are unchanged.

    Attributes:
        places: Maps each label to the positions of the siblings that have it.
        groups: Maps a position to the range of its enclosing repeated group.
    """

    def __init__(self, siblings: list[Node]):
        self._siblings = siblings
        self._traits: dict[int, tuple[set, set[int]]] = {}
        self.places: dict[str, list[int]] = {}
        self.groups: dict[int, range] = {}
        for i, node in enumerate(siblings):
            self.places.setdefault(node.label, []).append(i)
            if node.group and i not in self.groups:
                group = _enclosing_group_range(siblings, i)
                self.groups.update(dict.fromkeys(group, group))

    def traits(self, pos: int) -> tuple[set, set[int]]:
        """Return the structural features and literal hashes of the subtree at ``pos``."""
        if pos not in self._traits:
            self._traits[pos] = _traits(self._siblings[pos])
        return self._traits[pos]


def text_hash(text: str) -> int:
    """Return the hash that identifies a text block in a wrapper."""
    return xxh32_intdigest(text.encode())


def build_page_wrapper(tokens: Iterable[Token]) -> tuple[Node, list[tuple[str, Node]]]:
    """Return a single page's wrapper and its text blocks in order, each paired with the node it belongs to."""
    stack, blocks, moved = [Node(ROOT)], [], {}
    for token in tokens:
        if token.kind == OPEN:
            stack.append(Node(token.value))
        elif token.kind == CLOSE:
            if (element := stack.pop()).children:
                _fold_repeats(element, moved)
                stack[-1].children.append(element)
        else:
            chars = len(token.value) - token.link_chars
            slot = Node(
                TEXT,
                chars=chars,
                link_chars=token.link_chars,
                literals={text_hash(token.value): chars},
            )
            stack[-1].children.append(slot)
            blocks.append((token.value, slot))
    _fold_repeats(stack[0], moved)

    def resolve_target(node: Node) -> Node:
        while node in moved:
            node = moved[node]
        return node

    return stack[0], [(text, resolve_target(node)) for text, node in blocks]


def generalise(
    wrapper: Node,
    other: Node,
    same_pages: bool = False,
    moved: dict[Node, Node] | None = None,
) -> Node:
    """Generalise ``wrapper`` in place so that it also matches ``other``.

    Nodes of ``other`` are either reused in ``wrapper`` or merged into it and recorded in ``moved``. With
    ``same_pages``, the two are repetitions of one group rather than wrappers of different pages.
    """
    if moved is not None:
        moved[other] = wrapper
    wrapper.optional |= other.optional
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    if other.witnesses:
        wrapper.witnesses = sorted({*wrapper.witnesses, *other.witnesses})[
            :MAX_WITNESSES
        ]
    if same_pages:
        wrapper.pages = max(wrapper.pages, other.pages)
        wrapper.literals |= other.literals
    else:
        wrapper.pages += other.pages
        wrapper.literals = {
            key: size for key, size in wrapper.literals.items() if key in other.literals
        }

    left, right = wrapper.children, other.children
    if [(node.label, node.group) for node in left] == [
        (node.label, node.group) for node in right
    ]:
        for node, match in zip(left, right):
            generalise(node, match, same_pages, moved)
    else:
        wrapper.children = _resolve_mismatches(left, right, same_pages, moved)
    return wrapper


def _resolve_mismatches(
    left: list[Node],
    right: list[Node],
    same_pages: bool,
    moved: dict[Node, Node] | None,
) -> list[Node]:
    if len(left) > len(right):
        left = _fold_extra_repetitions(left, right, moved)
    targets = align(left, right)
    out_of_order = match_out_of_order(left, right, targets)
    targets = [
        target for node, target in zip(right, targets) if node not in out_of_order
    ]
    right = [node for node in right if node not in out_of_order]
    for node, target in out_of_order.items():
        generalise(target, node, same_pages, moved)
        target.group = target.group or min(node.group, 1)
    matches_by_target: dict[Node, Node] = {}
    inserted_after: dict[Node | None, list[Node]] = {}
    previous = None
    for node, target in zip(right, targets):
        if target is None:
            node.optional = True
            inserted_after.setdefault(previous, []).append(node)
        elif target in matches_by_target:
            generalise(matches_by_target[target], node, True, moved)
        else:
            matches_by_target[previous := target] = node
    merged = inserted_after.get(None, [])
    for node in left:
        if node in matches_by_target:
            generalise(node, matches_by_target[node], same_pages, moved)
        else:
            node.optional = True
        merged += [node, *inserted_after.get(node, [])]
    resolved_targets = [target or node for node, target in zip(right, targets)]
    return _regroup(merged, (left, left), (right, resolved_targets))


def align(
    left: list[Node], right: list[Node], left_index: SiblingIndex | None = None
) -> list[Node | None]:
    """For each node in ``right``, return the node in ``left`` that it matches or repeats, or None if it is new.

    With a prebuilt ``left_index``, nodes in ``left`` whose labels are absent from ``right`` add no cost.
    """
    if len(left) == len(right) and [node.label for node in left] == [
        node.label for node in right
    ]:
        return list(left)
    left_index, right_index = left_index or SiblingIndex(left), SiblingIndex(right)

    def score_pair(left_pos: int, right_pos: int) -> float:
        return _similarity(left_index.traits(left_pos), right_index.traits(right_pos))

    candidates = [left_index.places.get(node.label, []) for node in right]
    matches = _best_matches(candidates, len(left), score_pair)
    targets, last_match_pos = [], -1
    for right_pos, node in enumerate(right):
        if right_pos in matches:
            targets.append(left[last_match_pos := matches[right_pos]])
            continue
        if not candidates[right_pos]:
            targets.append(None)
            continue
        # An unmatched node may repeat a member of an adjacent group, or form a tandem repeat with preceding siblings.
        adjacent_runs = [
            left_index.groups.get(pos, ())
            for pos in (last_match_pos, last_match_pos + 1)
        ]
        for size in range(1, min(_MAX_TANDEM_REPEAT_SIZE, last_match_pos + 1) + 1):
            if _is_tandem_repeat(right, right_pos, size):
                adjacent_runs.append(
                    range(last_match_pos - size + 1, last_match_pos + 1)
                )
        if _is_tandem_repeat(right, right_pos + 1, 1) and right_pos + 1 in matches:
            adjacent_runs.append([matches[right_pos + 1]])
        positions = [
            left_pos
            for run in adjacent_runs
            for left_pos in candidates[right_pos]
            if left_pos in run
        ]
        best = (
            left[max(positions, key=lambda left_pos: score_pair(left_pos, right_pos))]
            if positions
            else None
        )
        targets.append(
            best if best and (best.group or _has_same_structure(best, node)) else None
        )
    return targets


def match_out_of_order(
    left: list[Node],
    right: list[Node],
    targets: list[Node | None],
    left_index: SiblingIndex | None = None,
) -> dict[Node, Node]:
    """Pair up elements with class or id tokens that ``align`` did not match, mapping ``right`` nodes to ``left``.

    Templates that never co-occur on a page can appear in any order in a wrapper. If they were duplicated, each copy
    would cover only a subset of the pages.
    """
    unmatched = [
        node
        for node, target in zip(right, targets)
        if target is None and node.label != node.tag
    ]
    if not unmatched:
        return {}
    left_index, used, matches = left_index or SiblingIndex(left), set(targets), {}
    for node in unmatched:
        if candidates := [
            pos
            for pos in left_index.places.get(node.label, ())
            if left[pos] not in used
        ]:
            traits = _traits(node)
            matches[node] = left[
                max(
                    candidates,
                    key=lambda pos: _similarity(left_index.traits(pos), traits),
                )
            ]
            used.add(matches[node])
    return matches


def _fold_repeats(element: Node, moved: dict[Node, Node]) -> None:
    """Collapse recurring prose children into a repeated group. In a long child list, collapse every recurring label."""
    if len(children := element.children) > 1:
        first_by_label: dict[str, Node] = {}
        is_long = len(children) > _MAX_UNFOLDED_SIBLINGS
        targets = [
            (
                first_by_label.setdefault(node.label, node)
                if is_long or node.tag in PROSE_TAGS
                else node
            )
            for node in children
        ]
        if targets != children:
            element.children = _regroup_by_targets(children, targets, moved)


def _fold_extra_repetitions(
    left: list[Node], right: list[Node], moved: dict[Node, Node] | None
) -> list[Node]:
    """Collapse nodes in ``left`` that align to the same node in the shorter ``right`` into a repeated group."""
    first_by_match: dict[Node, Node] = {}
    targets = [
        first_by_match.setdefault(match, node) if match else node
        for node, match in zip(left, align(right, left))
    ]
    return _regroup_by_targets(left, targets, moved)


def _regroup_by_targets(
    siblings: list[Node], targets: list[Node], moved: dict[Node, Node] | None
) -> list[Node]:
    for node, target in zip(siblings, targets):
        if target is not node:
            generalise(target, node, True, moved)
    return _regroup(list(dict.fromkeys(targets)), (siblings, targets))


def _regroup(
    siblings: list[Node], *alignments: tuple[list[Node], list[Node]]
) -> list[Node]:
    """Assign repeated groups so that ``siblings`` matches each alignment, given as nodes and their target siblings."""
    position_by_node = {node: i for i, node in enumerate(siblings)}
    grouped, continuations = set(), set()
    for nodes, targets in alignments:
        positions = [position_by_node[target] for target in targets]
        grouped.update(i for node, i in zip(nodes, positions) if node.group)
        transitions = {
            (a, b)
            for node, a, b in zip(nodes[1:], positions, positions[1:])
            if b <= a or node.group == 2
        }
        for low, high in map(sorted, transitions):
            grouped.add(low)
            continuations.update(range(low + 1, high + 1))
    for i, node in enumerate(siblings):
        node.group = 2 if i in continuations else int(i in grouped)
        node.optional |= i in continuations or i + 1 in continuations
    return siblings


def _enclosing_group_range(siblings: list[Node], pos: int) -> range:
    if not 0 <= pos < len(siblings) or not siblings[pos].group:
        return range(0)
    start, stop = pos, pos + 1
    while start and siblings[start].group == 2:
        start -= 1
    while stop < len(siblings) and siblings[stop].group == 2:
        stop += 1
    return range(start, stop)


def _is_tandem_repeat(siblings: list[Node], pos: int, size: int) -> bool:
    """Return whether ``pos`` is in a run of ``size`` siblings with the same labels as the run just before it."""
    window_start = max(0, pos - 2 * size + 1)
    labels = [node.label for node in siblings[window_start : pos + size]]
    starts = range(size, pos - window_start + 1)
    return any(
        labels[start : start + size] == labels[start - size : start] for start in starts
    )


def _traits(node: Node) -> tuple[set, set[int]]:
    structure, literals = set(), set()
    for descendant in node.walk():
        structure.update((descendant.label, (descendant.label, descendant.chars > 0)))
        literals.update(descendant.literals)
    return structure, literals


def _similarity(a: tuple[set, set[int]], b: tuple[set, set[int]]) -> float:
    """Return the mean of the structural Jaccard similarity and the literals' overlap coefficient, from 0 to 1.

    Literal overlap is relative to the smaller set, so a long article is not penalized for its unique text.
    """
    shared_features = len(a[0] & b[0])
    shared_literals = len(a[1] & b[1])
    return (
        shared_features / (len(a[0]) + len(b[0]) - shared_features)
        + shared_literals / (min(len(a[1]), len(b[1])) or 1)
    ) / 2


def _has_same_structure(a: Node, b: Node) -> bool:
    """Return whether two elements can be items of one list, based on descendant labels and presence of non-link text."""
    features_a, features_b = (
        {(node.label, node.chars > 0) for node in root.walk() if node is not root}
        for root in (a, b)
    )
    return (
        len(features_a & features_b)
        > _SIMILARITY_THRESHOLD * len(features_a | features_b)
        or a.label == TEXT
    )


def _best_matches(
    candidates: list[list[int]], left_size: int, score_pair: Callable[[int, int], float]
) -> dict[int, int]:
    """Return the highest-scoring order-preserving matching of equal labels, as a map from right to left positions.

    For each right node, ``candidates`` lists the ascending positions of the ``left_size`` left nodes that share its
    label. Only those pairs are visited (Jacobson and Vo, "Heaviest increasing/common subsequence problems", 1992).
    """
    pairs = [
        (right_pos, left_pos)
        for right_pos, positions in enumerate(candidates)
        for left_pos in positions
    ]
    if all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:])):
        return dict(pairs)
    # A chain is a linked list (negated weight, right_pos, left_pos, tail), so min() picks the heaviest, then earliest.
    # The best chains so far are stored in a Fenwick tree indexed by left position in reverse.
    empty, tree = (0.0, -1, -1, None), {}

    def find_best_after(left_pos: int) -> tuple:
        best, tree_idx = empty, left_size - 1 - left_pos
        while tree_idx:
            best = min(best, tree.get(tree_idx, empty))
            tree_idx &= tree_idx - 1
        return best

    for right_pos in reversed(range(len(candidates))):
        for left_pos in candidates[right_pos]:
            tail, tree_idx = find_best_after(left_pos), left_size - left_pos
            chain = (
                tail[0] - 1 - score_pair(left_pos, right_pos),
                right_pos,
                left_pos,
                tail,
            )
            while tree_idx <= left_size:
                tree[tree_idx] = min(tree.get(tree_idx, empty), chain)
                tree_idx += tree_idx & -tree_idx
    matches, chain = {}, find_best_after(-1)
    while chain is not empty:
        _, right_pos, left_pos, chain = chain
        matches[right_pos] = left_pos
    return matches
