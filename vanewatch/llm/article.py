"""Extract the article text from a page that has been aligned with its template.

Constant slots are template text and varying slots are content. Menus, adverts and comments also vary, so the article
is taken to be the content around the *core*: the slot with the most unique prose across all pages, starting from the
headline. Markup that identifies an element as boilerplate is trusted, which also handles hosts with too few pages to
infer which slots are constant.
"""

from collections.abc import Iterator
from itertools import chain, takewhile

from vanewatch.llm.dom import BOILERPLATE_TAGS, HEADINGS, Node
from vanewatch.llm.wrapper import FLOW, FLOW_TAGS, Branch

# A path runs from the root of a page to one of its branches.
Path = tuple[Branch, ...]

# Text-level elements, as opposed to layout containers.
_CONTENT_TAGS = (
    FLOW_TAGS
    | HEADINGS
    | {FLOW, "blockquote", "dd", "dl", "dt", "figcaption", "figure", "li", "ol", "ul"}
)

_MIN_TEXT_VARIETY = 0.2
_MAX_LINK_DENSITY = 0.6
# Minimum fraction and number of pages that must contain a text in a varying slot for it to count as template text.
_NEARLY_ALL, _ENOUGH_PAGES = 0.9, 4
# Comments can outscore the article above them, so the core is the first slot with this fraction of the top prose score.
_MIN_CONTENT_RATIO = 0.3


def article_leaves(page: Branch) -> set[Node]:
    """Return the text leaf nodes of the page's article."""
    paths = list(_paths((page,), _count_non_link_chars(page)))
    headlines = [path for path in paths if path[-1].tag == "h1"]
    headlines = [
        path for path in headlines if not _is_template_text(path[-1])
    ] or headlines[-1:]
    if not (core := _core(paths, headlines)):
        return set()
    # Pick the headline that shares the most ancestors with the core.
    headline = max(
        reversed(_find_headlines(core, headlines, paths)),
        key=lambda path: len({*path} & {*core}),
        default=(),
    )
    return set(
        _ArticleExtractor(core, headline, {path[-1] for path in paths}).along(
            _find_article_root_depth(core, headline)
        )
    )


def _paths(path: Path, page_char_count: int) -> Iterator[Path]:
    """Yield paths in document order to non-boilerplate branches, and to headlines in headers other than the site's."""
    yield path
    for child in path[-1].children:
        if not child.is_furniture or _is_page_wrapper(child, page_char_count):
            yield from _paths((*path, child), page_char_count)
        elif child.tag == "header" or any("header" in name for name in child.names):
            in_article = any(branch.tag in ("article", "main") for branch in path)
            for node in child:
                if node.tag == "h1" and (
                    in_article or node.slot.pages > 1 and not _is_template_text(node)
                ):
                    yield *path, child, node


def _is_page_wrapper(branch: Branch, page_char_count: int) -> bool:
    """Detect apparent boilerplate that wraps the article, e.g. a form, `div class="has-sidebar"` or unclosed menu."""
    tags = {node.tag for node in branch}
    text_ratio = _count_non_link_chars(branch) / (page_char_count or 1)
    has_title = "h1" in tags and (
        branch.tag not in BOILERPLATE_TAGS - {"form"} or "article" in tags
    )
    return (
        "main" in tags
        or has_title
        and text_ratio >= _MIN_CONTENT_RATIO
        and sum(node.slot.prose > 0 for node in branch) > 1
    )


def _core(paths: list[Path], headlines: list[Path]) -> Path:
    """Find the core in an `article` with a headline, or else from the last headline before the top-scoring slot on."""
    scores = {
        path: score
        for path in paths
        if path[-1].tag not in _CONTENT_TAGS
        and (score := _prose_score_per_record(path[-1]))
    }
    article_branches = {
        branch for path in headlines for branch in path if branch.tag == "article"
    }
    scores = {
        path: score
        for path, score in scores.items()
        if not article_branches.isdisjoint(path)
    } or scores
    if not scores:
        return ()
    top_path = max(scores, key=scores.get)
    start_path = [paths[0], *_find_headlines(top_path, headlines, paths)][-1]
    eligible_branches = {
        *start_path,
        *(path[-1] for path in paths[paths.index(start_path) :]),
    }
    preceding_paths = takewhile(lambda path: path != top_path, scores)
    # An ancestor of the top-scoring slot can be the article only if that slot is part of a record, such as a comment.
    excluded_ancestors = set() if any(map(_is_record, top_path)) else set(top_path)
    candidates = (
        path
        for path in preceding_paths
        if path[-1] in eligible_branches and path[-1] not in excluded_ancestors
    )
    above_threshold = (
        path
        for path in candidates
        if scores[path] >= _MIN_CONTENT_RATIO * scores[top_path]
    )
    return next(
        (path for path in above_threshold if _has_paragraphs(path[-1])), top_path
    )


def _find_headlines(
    target_path: Path, headlines: list[Path], paths: list[Path]
) -> list[Path]:
    """Return the headlines inside or before the branch at `target_path`."""
    preceding_branches = {path[-1] for path in paths[: paths.index(target_path)]}
    return [
        path
        for path in headlines
        if target_path[-1] in path or path[-1] in preceding_branches
    ]


def _has_paragraphs(branch: Branch) -> bool:
    return len(branch.slot.texts) > branch.slot.uses or any(
        child.tag in (FLOW, "p") for child in branch.children
    )


def _find_article_root_depth(core: Path, headline: Path) -> int:
    """Return the depth on the core path that covers the `article` element, headline and similar sibling sections."""
    depths = [
        len(core) - 1,
        *[depth for depth, branch in enumerate(core) if branch.tag == "article"][-1:],
    ]
    if headline:
        depths.append(len(set(headline) & set(core)) - 1)
    siblings = core[-2].children if len(core) > 1 else []
    if (
        _is_repeated(core[-1])
        or sum(_are_similar_blocks(core[-1], sibling) for sibling in siblings) > 1
    ):
        depths.append(len(core) - 2)
    return min(depths)


class _ArticleExtractor:
    def __init__(self, core: Path, headline: Path, visible: set[Branch]):
        self._core = core
        self._headline = headline
        self._visible = visible
        self._in_core = set(core[-1].children)
        # If even the core is constant, the pages are duplicates of one article and repetition cannot identify template.
        self._varies = any(
            not _is_template_text(node)
            for node in core[-1]
            if node.leaves and node in visible
        )
        paragraphs = (
            child
            for child in core[-1].children
            if child.tag in _CONTENT_TAGS - {"h1"} and child in visible
        )
        self._main_text = max(paragraphs, key=_prose_score, default=core[-1])

    def along(self, depth: int) -> list[Node]:
        """Return the text leaves of the core path's branch at `depth`, from its first article child to its last."""
        branch = self._core[depth]
        child_leaves = [
            self.along(depth + 1) if child in self._core else self._within(child)
            for child in branch.children
        ]
        article_indices = []
        is_past_core = depth == len(self._core) - 1
        for i, child in enumerate(branch.children):
            if child_leaves[i] and self._is_part(child, depth):
                article_indices.append(i)
            elif (
                child_leaves[i]
                and article_indices
                and is_past_core
                and _contains_records(child)
            ):
                break
            is_past_core |= child in self._core
        # Children of repeated sections are merged, so only leaf positions preserve document order.
        positions = [leaf.place for i in article_indices for leaf in child_leaves[i]]
        span = range(min(positions, default=0), max(positions, default=-1) + 1)
        return [
            *self._own_leaves(branch),
            *(leaf for leaf in chain.from_iterable(child_leaves) if leaf.place in span),
        ]

    def _is_part(self, child: Branch, depth: int) -> bool:
        """Check whether a child is definitely article content. Others are kept only if they lie between two that are."""
        parent, *descendants = self._core[depth:]
        if (
            child in self._core
            or child in self._headline
            or descendants
            and _are_similar_blocks(child, descendants[0])
        ):
            return True
        levels_above_text = len(descendants) - _is_repeated(self._core[-1])
        is_below_headline = (
            bool(self._headline)
            and parent not in self._headline
            and self._headline[-2] in self._core
        )
        is_text_container = (
            parent.tag == "article"
            or is_below_headline
            or levels_above_text <= min(depth, 1)
        )
        return (
            is_text_container
            and self._is_running_text(child)
            or (parent.tag, child.tag) == ("article", "section")
        )

    def _is_running_text(self, branch: Branch) -> bool:
        is_styled_paragraph = branch in self._in_core and not _is_repeated(branch)
        is_plain = (
            not branch.names
            or branch.names == self._main_text.names
            or is_styled_paragraph
        )
        return is_plain and (branch.tag in _CONTENT_TAGS or branch.tag == "table")

    def _within(self, branch: Branch) -> list[Node]:
        if branch not in self._visible:
            return self._within(self._headline[-1]) if branch in self._headline else []
        leaves = [
            *self._own_leaves(branch),
            *(leaf for child in branch.children for leaf in self._within(child)),
        ]
        is_link_dense = sum(
            leaf.link_chars for leaf in leaves
        ) > _MAX_LINK_DENSITY * sum(len(leaf.text) for leaf in leaves)
        return (
            []
            if is_link_dense and branch.tag != FLOW and branch not in self._headline
            else leaves
        )

    def _own_leaves(self, branch: Branch) -> list[Node]:
        """Return the branch's direct leaves, excluding template text.

        Two articles may share a paragraph or title, so those count as template only if nearly all pages have them.
        """
        slot = branch.slot
        page_count = self._core[-1].slot.pages
        if not self._varies:
            return branch.leaves
        is_title = branch.tag == "h1" and branch in self._in_core
        is_main_content = is_title or slot in (
            self._core[-1].slot,
            self._main_text.slot,
        )
        if (
            not is_main_content
            and 4 * slot.pages >= page_count
            and _is_template_text(branch)
        ):
            return []
        return [
            leaf
            for leaf in branch.leaves
            if slot.texts[leaf.text] < max(_ENOUGH_PAGES, _NEARLY_ALL * page_count)
        ]


def _are_similar_blocks(left: Branch, right: Branch) -> bool:
    """Check whether both are sections or paragraphs of the same text. A bare `div` could also be a layout column."""
    is_same_sequence = left.outline == right.outline and (
        left.leaves or _is_repeated(left) or _is_repeated(right)
    )
    return (
        left.tag == right.tag
        and left.names == right.names
        and bool(left.names or left.tag == "section" or is_same_sequence)
    )


def _is_repeated(branch: Branch) -> bool:
    return branch.slot.repeats > branch.slot.uses


def _is_record(branch: Branch) -> bool:
    """Check whether the branch is a repeated item with multiple texts, such as a comment but not a paragraph."""
    return (
        _is_repeated(branch)
        and sum(node.slot.texts.total() for node in branch) > branch.slot.repeats
    )


def _contains_records(branch: Branch) -> bool:
    return any(node.tag in ("article", "div") and _is_record(node) for node in branch)


def _is_template_text(branch: Branch) -> bool:
    return branch.slot.variety < _MIN_TEXT_VARIETY


def _prose_score_per_record(branch: Branch) -> float:
    """Return the prose score, averaged per record for repeated records such as comments."""
    return _prose_score(branch) * (
        branch.slot.uses / branch.slot.repeats if _is_record(branch) else 1
    )


def _prose_score(branch: Branch) -> float:
    content_children = (
        child
        for child in branch.children
        if child.tag in _CONTENT_TAGS and not child.is_furniture
    )
    return branch.slot.prose + sum(map(_prose_score, content_children))


def _count_non_link_chars(branch: Branch) -> int:
    return sum(
        len(leaf.text) - leaf.link_chars for node in branch for leaf in node.leaves
    )
