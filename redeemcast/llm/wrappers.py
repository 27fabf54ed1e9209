"""Wrapper induction: learn which nodes of a site's pages belong to its template.

Each page is converted to a tree of template nodes, where siblings with the same structure, such as
the paragraphs of an article, share one node. Trees are merged by simple tree matching (Yang,
"Identifying Syntactic Differences Between Two Programs", 1991): matched nodes combine their
statistics, and unmatched nodes are inserted. Merged trees can be merged again, so a site's pages
can be partitioned arbitrarily.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from redeemcast.llm.html_tree import TEXT_TAG, Page, serialize, deserialize

_LENGTH_BITS = 32
# Nodes and texts on less than these fractions of a site's pages are not template and are pruned.
_RARE_SLOT, _RARE_TEXT = 0.01, 0.25
# In order: the maximum variants per article for rotating content, the link density above which a
# node is a menu, and the minimum text size, relative to the largest node, for a node to be used in
# estimating the article count.
_ROTATING_SHARE = 0.6
_LINK_SHARE = 0.6
_TELLING_SHARE = 0.05
# Limits for constant text: the maximum pages missing it per article, and the minimum article count.
_LACKING_SHARE, _FEWEST_ARTICLES = 0.2, 3.5


@dataclass(eq=False)
class TemplateNode:
    """A position in a site's layout, with text statistics over the `pages` that contain it.

    `fresh_chars` counts each distinct text once. `texts` maps text fingerprints to page counts.
    """

    label: str
    pages: int = 1
    chars: int = 0
    fresh_chars: int = 0
    link_chars: int = 0
    texts: dict[int, int] = field(default_factory=dict)
    children: list[TemplateNode] = field(default_factory=list, repr=False)

    @property
    def variants(self) -> float:
        """The estimated number of text variants, from 1 (all identical) to `pages` (all unique)."""
        return self.pages * self.fresh_chars / self.chars

    def walk(self) -> list[TemplateNode]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes


class SiteTemplate:
    """Classifies text as boilerplate or content using a site's merged template tree.

    Thresholds are relative to the number of distinct articles rather than pages, so a heavily
    duplicated article is not mistaken for boilerplate.
    """

    def __init__(self, root: TemplateNode) -> None:
        self.root, nodes = root, root.walk()
        non_link_chars = {
            node: node.chars - node.link_chars for node in nodes if node.chars
        }
        min_chars = _TELLING_SHARE * max(non_link_chars.values(), default=0)
        self._articles = max(
            (
                node.variants
                for node in non_link_chars
                if non_link_chars[node] >= min_chars
            ),
            default=1,
        )
        self._varying = {}
        for node in reversed(nodes):
            own_chars = (
                node.chars
                and not self.rotates(node)
                and not is_menu(node)
                and node.fresh_chars
            )
            child_chars = (
                self._varying[child]
                for child in node.children
                if child.label.endswith("/")
            )
            self._varying[node] = own_chars + sum(child_chars)

    def is_constant(self, node: TemplateNode, text: str) -> bool:
        """Return whether nearly all pages have this exact text at `node`, regardless of article."""
        page_count = node.texts.get(_fingerprint(text), 0)
        return self._articles >= _FEWEST_ARTICLES and self.are_nearly_all(page_count)

    def rotates(self, node: TemplateNode) -> bool:
        """Return whether a text node repeats the same few texts across different articles."""
        return node.variants <= _ROTATING_SHARE * min(node.pages, self._articles)

    def are_nearly_all(self, page_count: int) -> bool:
        return self.root.pages - page_count <= _LACKING_SHARE * self._articles

    def usual_content(self, node: TemplateNode) -> float:
        """Return the mean count of varying, unmarked characters under `node` per page with it."""
        return self._varying.get(node, 0) / node.pages


def is_menu(node: TemplateNode) -> bool:
    return node.link_chars > _LINK_SHARE * node.chars


def build_page_template(page: Page) -> list[TemplateNode]:
    """Build a single page's template tree and return the template node for each page node."""
    labels = [f"{node.tag}/{node.name}/{node.mark}" for node in page]
    shape_ids = {}
    shapes = [0] * len(page)
    child_shapes = defaultdict(dict)
    for i in range(len(page) - 1, 0, -1):
        shapes[i] = shape_ids.setdefault(
            (labels[i], *child_shapes.pop(i, ())), len(shape_ids)
        )
        child_shapes[page[i].parent][shapes[i]] = None

    template_nodes = [TemplateNode(labels[0])]
    nodes_by_key = {}
    for node, label, shape in zip(page[1:], labels[1:], shapes[1:]):
        key = template_nodes[node.parent], shape
        if key not in nodes_by_key:
            nodes_by_key[key] = TemplateNode(label)
            template_nodes[node.parent].children.append(nodes_by_key[key])
        template_nodes.append(template_node := nodes_by_key[key])
        if (
            node.tag == TEXT_TAG
            and (fingerprint := _fingerprint(node.text)) not in template_node.texts
        ):
            template_node.texts[fingerprint] = 1
            template_node.fresh_chars = template_node.chars = template_node.chars + len(
                node.text
            )
            template_node.link_chars += node.link_chars
    return template_nodes


def match(left: TemplateNode, right: TemplateNode) -> dict[TemplateNode, TemplateNode]:
    """Find the largest top-down, ordered matching of same-label nodes (simple tree matching)."""
    pairs = [(left, right)]
    for left_node, right_node in pairs:
        by_label = defaultdict(list)
        for child in right_node.children:
            by_label[child.label].append(child)
        pairs += [
            (child, candidate)
            for child in left_node.children
            for candidate in by_label[child.label]
        ]
    scores = {}
    for pair in reversed(pairs):
        scores[pair] = 1 + _compute_alignment_scores(*pair, scores)[-1][-1]

    matches = [(left, right)]
    for left_node, right_node in matches:
        table = _compute_alignment_scores(left_node, right_node, scores)
        i = len(left_node.children)
        j = len(right_node.children)
        while table[i][j]:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matches.append((left_node.children[i], right_node.children[j]))
    return dict(matches)


def merge_templates(trees: Iterable[TemplateNode]) -> TemplateNode:
    """Merge single-page or already merged trees into the first, then prune rare nodes and texts."""
    trees = iter(trees)
    root = next(trees)
    for tree in trees:
        matches = match(tree, root)
        for node, target in matches.items():
            _merge_children(target, node, matches)
    for node in root.walk():
        node.children = [
            child for child in node.children if child.pages >= _RARE_SLOT * root.pages
        ]
        node.texts = {
            key: n for key, n in node.texts.items() if n >= _RARE_TEXT * root.pages
        }
    return root


def serialize_template(root: TemplateNode) -> bytes:
    def to_row(node: TemplateNode) -> list:
        *scalar_fields, texts, children = vars(node).values()
        return [*scalar_fields, list(texts.items()), len(children)]

    return serialize(list(map(to_row, root.walk())))


def unpack_slots(packed: bytes) -> TemplateNode:
    rows, offset = deserialize(packed), 1
    nodes = [
        TemplateNode(*scalar_fields, dict(texts)) for *scalar_fields, texts, _ in rows
    ]
    for node, (*_, num_children) in zip(nodes, rows):
        node.children, offset = (
            nodes[offset : offset + num_children],
            offset + num_children,
        )
    return nodes[0]


def _compute_alignment_scores(
    left: TemplateNode, right: TemplateNode, scores: Mapping[tuple, int]
) -> list[list[int]]:
    """Tabulate the best score for the first i children of `left` and the first j of `right`."""
    table = [[0] * (len(right.children) + 1)]
    for left_child in left.children:
        prev_row, row = table[-1], [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    prev_row[j + 1],
                    row[j],
                    prev_row[j] + scores.get((left_child, right_child), 0),
                )
            )
        table.append(row)
    return table


def _merge_children(
    target: TemplateNode,
    source: TemplateNode,
    matches: Mapping[TemplateNode, TemplateNode],
) -> None:
    duplicate_chars = sum(
        key % 2**_LENGTH_BITS for key in source.texts if key in target.texts
    )
    target.pages += source.pages
    target.chars += source.chars
    target.fresh_chars += source.fresh_chars - duplicate_chars
    target.link_chars += source.link_chars
    for key, page_count in source.texts.items():
        target.texts[key] = target.texts.get(key, 0) + page_count
    position = 0
    for child in source.children:
        if child in matches:
            position = target.children.index(matches[child], position)
        else:
            target.children.insert(position, child)
        position += 1


def _fingerprint(text: str) -> int:
    """Return an integer with the text's hash in the high bits and its length in the low bits."""
    return xxh3_64_intdigest(text.encode()) << _LENGTH_BITS | len(text)
