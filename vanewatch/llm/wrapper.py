"""Wrapper induction: infer the template shared by a set of pages by aligning their DOM trees.

Each page is aligned with the current template using simple tree matching (Yang, 1991), and unmatched nodes are
inserted (partial tree alignment; Zhai and Liu, WWW 2005). Every template node is a slot that counts the texts found
at that position. Runs of similar siblings, such as paragraphs or comments, are first collapsed into one node, so that
their count affects neither the alignment nor its cost.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import TypeVar

from vanewatch.llm.dom import HEADINGS, TEXT, Node

Part = TypeVar("Part")

FLOW = "#flow"

# Elements treated as body text when they have no class or id.
FLOW_TAGS = (HEADINGS - {"h1"}) | {TEXT, "p", "pre"}

# Above this many runs per parent, children are treated as data, not layout. Order is kept; similar runs share a slot.
_MAX_RUNS = 64

# Minimum match ratio for reusing a template, and the template limit at which the closest match is used regardless.
_SAME_LAYOUT, _MOST_LAYOUTS = 0.6, 12
_FULL_MATCH_WEIGHT = 8

# A stable name occurs on this many pages (or on most), with the same tag and depth in this fraction of its uses.
_NAME_PAGES, _SAME_ROLE = 5, 0.9


@dataclass(eq=False)
class Slot:
    """A template node. `texts` holds the page count of each text directly in it, `link_chars` its link characters.

    `uses` counts the branches assigned to the slot; a long page can contribute many.
    """

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    uses: int = 0
    repeats: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    link_chars: dict[str, int] = field(default_factory=dict)

    def count(self, branches: list["Branch"]) -> None:
        """Update the statistics with all of one page's branches assigned to this slot."""
        leaves = [leaf for branch in branches for leaf in branch.leaves]
        self.pages += 1
        self.uses += len(branches)
        self.repeats += sum(branch.repeats for branch in branches)
        self.texts.update({leaf.text for leaf in leaves})
        self.link_chars.update((leaf.text, leaf.link_chars) for leaf in leaves)

    @cached_property
    def prose(self) -> float:
        """Average number of non-link characters per use. Text repeated across pages is counted once."""
        return (
            sum(len(text) - link_chars for text, link_chars in self.link_chars.items())
            / self.uses
        )

    @cached_property
    def variety(self) -> float:
        """Fraction of characters in texts unique to one page: 0 if the content is constant, 1 if it never repeats."""
        total_chars = sum(
            len(text) * page_count for text, page_count in self.texts.items()
        )
        return sum(
            len(text) for text, page_count in self.texts.items() if page_count == 1
        ) / (total_chars or 1)


@dataclass(eq=False)
class Branch:
    """One or more similar siblings collapsed into a single node. `leaves` holds their direct text nodes.

    `kinds` groups the `children` that share a slot. The first child of each group represents it in tree matching.
    """

    tag: str
    names: frozenset[str]
    is_furniture: bool
    outline: Hashable
    repeats: int
    leaves: list[Node]
    children: list["Branch"]
    kinds: list[list["Branch"]]
    slot: Slot | None = None

    def __iter__(self) -> Iterator["Branch"]:
        yield self
        for child in self.children:
            yield from child


def align_pages(pages: list[Node]) -> list[Branch]:
    """Collapse the pages and assign each branch to a slot in its layout's template. Duplicate pages count once."""
    trees = list(map(_BranchBuilder(pages).fold, pages))
    templates = defaultdict(list)
    seen_texts = set()
    for page in trees:
        _merge_into_template(
            *_find_best_template(templates[_headline_depth(page)], page), page
        )
        if (
            texts := tuple(leaf.text for branch in page for leaf in branch.leaves)
        ) not in seen_texts:
            seen_texts.add(texts)
            _update_slot_counts(page)
    for page in trees:
        _update_slot_counts(branch for branch in page if not branch.slot.pages)
    return trees


def _update_slot_counts(page_branches: Iterable[Branch]) -> None:
    for branches in _group_by(page_branches, attrgetter("slot")):
        branches[0].slot.count(branches)


def iter_nodes(root: Node) -> Iterator[Node]:
    """Yield `root` and its descendants in document order."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


class _BranchBuilder:
    """Converts DOM trees to `Branch` trees by collapsing similar siblings."""

    def __init__(self, pages: list[Node]):
        stable_names = _find_stable_names(pages)
        all_nodes = [node for page in pages for node in iter_nodes(page)]
        for node in all_nodes:
            if not node.is_furniture:
                node.names &= stable_names

        # Some sites mark up paragraphs as consecutive `div` elements with the same class.
        sibling_pairs = (
            pair
            for node in all_nodes
            for pair in pairwise(node.children)
            if pair[0].names == pair[1].names
        )
        paragraph_names = {
            pair[0].names
            for pair in sibling_pairs
            if pair[0].names and all(map(_is_text_div, pair))
        }

        # An outline is a structural signature: it depends on the kinds of children a node has, not on their count.
        self._outlines: dict[Node, Hashable] = {}
        for node in reversed(all_nodes):
            if node.names in paragraph_names and _is_text_div(node):
                node.tag = "p"
            is_flow = node.tag in FLOW_TAGS and not node.names and not node.is_furniture
            self._outlines[node] = FLOW if is_flow else self._outline(node)

    def fold(self, *siblings: Node) -> Branch:
        tag = FLOW if self._outlines[siblings[0]] == FLOW else siblings[0].tag
        child_nodes = [
            child
            for node in siblings
            for child in ([node] if node.tag == TEXT else node.children)
        ]
        # A text node with element siblings is treated as a separate paragraph.
        is_paragraph = tag == FLOW or all(child.tag == TEXT for child in child_nodes)
        leaves = [child for child in child_nodes if is_paragraph and child.tag == TEXT]
        child_nodes = [
            child for child in child_nodes if not is_paragraph or child.tag != TEXT
        ]

        get_outline = self._outlines.get
        runs = (
            _group_by(child_nodes, get_outline)
            if len(siblings) > 1
            else [list(run) for _, run in groupby(child_nodes, get_outline)]
        )
        children = [self.fold(*run) for run in runs]
        groups = _group_similar_children(children)
        return Branch(
            tag,
            siblings[0].names,
            siblings[0].is_furniture,
            get_outline(siblings[0]),
            len(siblings),
            leaves,
            children,
            groups,
        )

    def _outline(self, node: Node) -> Hashable:
        child_signatures = (
            (
                self._outlines[child],
                child.tag == TEXT,
                2 * child.link_chars > len(child.text),
            )
            for child in node.children
        )
        return node.tag, node.names, node.is_furniture, frozenset(child_signatures)


def _find_stable_names(pages: list[Node]) -> set[str]:
    """Return names that recur at one tag and depth, unlike one-offs (`post-4711`) or generated names used anywhere."""
    role_counts = defaultdict(Counter)
    pages_by_name = defaultdict(set)
    for page in pages:
        level, depth = [page], 0
        while level:
            for node, name in ((node, name) for node in level for name in node.names):
                role_counts[name][depth, node.tag] += 1
                pages_by_name[name].add(page)
            level, depth = [
                child for node in level for child in node.children
            ], depth + 1
    recurring = (
        name
        for name in role_counts
        if len(pages_by_name[name]) >= min(_NAME_PAGES, _SAME_LAYOUT * len(pages))
    )
    return {
        name
        for name in recurring
        if max(role_counts[name].values())
        > max(1, _SAME_ROLE * role_counts[name].total())
    }


def _is_text_div(node: Node) -> bool:
    return node.tag == "div" and all(child.tag == TEXT for child in node.children)


def _group_similar_children(children: list[Branch]) -> list[list[Branch]]:
    """Group long child lists by outline, falling back to tag, because matching is quadratic in their length."""
    if len(children) <= _MAX_RUNS:
        return [[child] for child in children]
    groups = _group_by(children, attrgetter("outline"))
    return (
        groups
        if len(groups) <= _MAX_RUNS
        else _group_by(children, attrgetter("tag", "is_furniture"))
    )


def _group_by(
    items: Iterable[Part], key: Callable[[Part], Hashable]
) -> list[list[Part]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return list(groups.values())


def _match_trees(slot: Slot, branch: Branch) -> tuple[int, tuple]:
    """Return `(weight, mapping)` for the best mapping that preserves depth and order (simple tree matching).

    Nodes match if they have the same tag and either share a name or have none; identical names weigh double. A mapping
    holds `(slot, branch, mapping of their children)` for each matched pair of children.
    """
    if (
        slot.tag != branch.tag
        or slot.names != branch.names
        and slot.names.isdisjoint(branch.names)
    ):
        return 0, ()
    weight, mapping = _match_children(slot, branch)
    # Break structural ties in favour of a slot that has already seen this text.
    has_seen_text = any(leaf.text in slot.texts for leaf in branch.leaves[:1])
    node_weight = (
        _FULL_MATCH_WEIGHT if slot.names == branch.names else _FULL_MATCH_WEIGHT // 2
    )
    return weight + node_weight + has_seen_text, mapping


def _match_children(slot: Slot, branch: Branch) -> tuple[int, tuple]:
    dp_row = [(0, ())] * (len(branch.kinds) + 1)
    for slot_child in slot.children:
        prev_row = dp_row.copy()
        for i, group in enumerate(branch.kinds):
            weight, child_mapping = _match_trees(slot_child, child := group[0])
            dp_row[i + 1] = max(prev_row[i + 1], dp_row[i], key=itemgetter(0))
            if prev_row[i][0] + weight > dp_row[i + 1][0]:
                dp_row[i + 1] = prev_row[i][0] + weight, (
                    *prev_row[i][1],
                    (slot_child, child, child_mapping),
                )
    return dp_row[-1]


def _headline_depth(branch: Branch) -> int:
    """Return the depth of the deepest `h1`, or 0 if none. This helps distinguish layouts that lack class names."""
    max_depth = max(map(_headline_depth, branch.children), default=0)
    return max_depth + 1 if max_depth or branch.tag == "h1" else 0


def _find_best_template(templates: list[Slot], page: Branch) -> tuple[Slot, tuple]:
    """Return the best-matching template and its mapping, adding a new one if none is close and the limit allows."""
    matches = ((*_match_trees(template, page), template) for template in templates)
    weight, mapping, template = max(matches, key=itemgetter(0), default=(0, (), None))
    if (
        weight < _SAME_LAYOUT * _FULL_MATCH_WEIGHT * sum(1 for _ in page)
        and len(templates) < _MOST_LAYOUTS
    ):
        templates.append(Slot(page.tag, page.names))
        return templates[-1], ()
    return template, mapping


def _merge_into_template(slot: Slot, mapping: tuple, branch: Branch) -> None:
    """Recursively assign a branch to its slot. An unmatched child gets a new slot after its previous sibling's."""
    branch.slot, insert_idx = slot, 0
    matches = {
        child: (slot_child, child_mapping)
        for slot_child, child, child_mapping in mapping
    }
    for child, *siblings in branch.kinds:
        if child not in matches:
            matches[child] = Slot(child.tag, child.names), ()
            slot.children.insert(insert_idx, matches[child][0])
        insert_idx = slot.children.index(matches[child][0], insert_idx) + 1
        _merge_into_template(*matches[child], child)
        for sibling in siblings:
            _merge_into_template(
                child.slot, _match_children(child.slot, sibling)[1], sibling
            )
