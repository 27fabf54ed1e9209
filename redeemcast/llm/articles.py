"""Extract a page's main content using its site template.

The template is applied first: constant, rotating and link slots are treated as boilerplate. The
article is the region with most of the variable content. Markup resolves the ambiguous cases, such
as an article and its reader comments (both vary across pages), or a site with only one page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from redeemcast.llm.html_tree import HEADING_TAGS, LANDMARK_TAGS, TEXT_TAG, Page
from redeemcast.llm.wrappers import SiteTemplate, is_menu, match, build_page_template

_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {
    TEXT_TAG,
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}
_LABEL_TAGS = HEADING_TAGS | {"caption", "dt", "th"}
_PROSE_COMPONENT_TAGS = _PROSE_TAGS | _LABEL_TAGS | {"dd", "figcaption", "li", "td"}
# Content share a child needs to be selected as the article, with and without semantic markup.
_MARKED_SHARE, _UNMARKED_SHARE = 0.5, 0.8


class Article(NamedTuple):
    """A page's main `text` and its count of template blocks (constant, rotating or menu)."""

    text: str
    template_blocks: int


class _ArticleCandidate(NamedTuple):
    """A group of similar sibling nodes and the signals used to rank it as the article."""

    nodes: list[int]
    weight: float
    is_prose: bool
    has_headline: bool
    has_landmark: bool


def extract_article(page: Page, template: SiteTemplate) -> Article:
    alignment = _PageAlignment(page, template)
    return Article(" ".join(alignment.article_blocks()), alignment.template_blocks)


class _PageAlignment:
    """A page aligned with a site template. Nodes are identified by their index in the page."""

    def __init__(self, page: Page, template: SiteTemplate) -> None:
        self._page, self._wrapper = page, template
        page_slots = build_page_template(page)
        slot_matches = match(page_slots[0], template.root)
        self._slots = slots = [slot_matches.get(slot, slot) for slot in page_slots]
        self._children = defaultdict(list)
        for idx, node in enumerate(page[1:], start=1):
            self._children[node.parent].append(idx)

        blocks = {
            idx: node.text for idx, node in enumerate(page) if node.tag == TEXT_TAG
        }
        self._constant = {
            idx for idx in blocks if template.is_constant(slots[idx], blocks[idx])
        }
        self._recurring = self._constant | {
            idx for idx in blocks if template.rotates(slots[idx])
        }
        self._loose = {
            idx for idx in blocks if page[page[idx].parent].tag not in _PARAGRAPH_TAGS
        }
        self._links = {idx for idx in self._loose if is_menu(slots[idx])}
        variable_blocks = blocks.keys() - self._recurring - self._links
        self.template_blocks = len(blocks) - len(variable_blocks)
        self._furniture = self._believed_marks(variable_blocks)
        self._content, self._tags = self._reach(variable_blocks - self._furniture)

    def article_blocks(self) -> list[str]:
        """Return the main region's text blocks. Links count as citations unless they come first."""
        region, texts = self._main_region(), []
        is_body = region == [0]
        is_article = self._page[region[-1]].tag == "article"
        stack = region[::-1]
        while stack:
            idx = stack.pop()
            if idx in self._furniture or (
                idx in self._recurring and self._is_inset(idx, is_body)
            ):
                continue
            stack += reversed(self._children[idx])
            is_navigation = (
                idx in self._links and not is_article and (is_body or not texts)
            )
            if self._page[idx].text and not is_navigation:
                texts.append(self._page[idx].text)
        return texts

    def _is_inset(self, idx: int, is_body: bool) -> bool:
        """Check if a recurring block is site boilerplate. Articles may validly share labels."""
        parent_tag = self._page[self._page[idx].parent].tag
        if idx in self._constant:
            return is_body or parent_tag not in _LABEL_TAGS
        return parent_tag not in _PROSE_COMPONENT_TAGS and self._wrapper.are_nearly_all(
            self._slots[idx].pages
        )

    def _reach(self, blocks: Iterable[int]) -> tuple[list[int], dict[int, set[str]]]:
        """Aggregate the character counts and enclosing tags of `blocks` for each subtree."""
        char_counts = [0] * len(self._page)
        tags = defaultdict(set)
        for idx in blocks:
            char_counts[idx] = len(self._page[idx].text)
        for idx in range(len(self._page) - 1, 0, -1):
            if char_counts[idx]:
                parent, tag, *_ = self._page[idx]
                tags[idx].add(tag)
                tags[parent] |= tags[idx]
                char_counts[parent] += char_counts[idx]
        return char_counts, tags

    def _believed_marks(self, variable_blocks: set[int]) -> set[int]:
        """Return nodes marked as boilerplate, excluding the article's header and containers."""
        (char_counts, tags), boilerplate, in_landmark = (
            self._reach(variable_blocks),
            set(),
            set(),
        )

        def wraps_article(idx: int) -> bool:
            subtree_tags = tags[idx]
            share = char_counts[idx] / max(char_counts[0], 1)
            has_article = "h1" in subtree_tags and (
                "article" in subtree_tags or share > _MARKED_SHARE
            )
            if has_article or "main" in subtree_tags:
                return True
            if share < _UNMARKED_SHARE or len(variable_blocks) == 1:
                return False
            prose_chars, _ = self._reach(variable_blocks - self._loose)
            has_all_prose = (
                subtree_tags & HEADING_TAGS and prose_chars[idx] == prose_chars[0]
            )
            return has_all_prose or self._page[idx].mark == "form"

        for idx, node in enumerate(self._page):
            if node.tag in LANDMARK_TAGS or node.parent in in_landmark:
                in_landmark.add(idx)
            is_article_header = (
                node.mark == "header"
                and idx in in_landmark
                and tags[idx] & HEADING_TAGS
            )
            if node.parent in boilerplate or (
                node.mark and not is_article_header and not wraps_article(idx)
            ):
                boilerplate.add(idx)
        return boilerplate

    def _main_region(self) -> list[int]:
        """Find the article by descending from the body while one sibling group clearly contains it.

        If the selected group has no headline, include any headline among its preceding siblings.
        """
        region, headlines = [0], []
        while self._page[region[0]].tag != "article":
            children = [child for parent in region for child in self._children[parent]]
            groups = defaultdict(list)
            for child in (child for child in children if self._content[child]):
                node, slot = self._page[child], self._slots[child]
                is_named = node.name or node.tag in LANDMARK_TAGS | {"section"}
                groups[slot.label if is_named else slot].append(child)
            selected = _select_article_candidate(
                list(map(self._candidate, groups.values()))
            )
            if selected is None:
                break
            if not selected.has_headline:
                preceding = (child for child in children if child < selected.nodes[0])
                headlines += filter(self._is_headline, preceding)
            region = selected.nodes
        return headlines + region

    def _is_headline(self, idx: int) -> bool:
        """Check if the node is a non-constant `h1`. A constant `h1` is the site name."""
        return self._page[idx].tag == "h1" and self._constant.isdisjoint(
            self._children[idx]
        )

    def _candidate(self, nodes: list[int]) -> _ArticleCandidate:
        """Build a candidate, flooring its weight at typical slot size to catch short articles."""
        tags = set().union(*(self._tags[idx] for idx in nodes))
        slots = dict.fromkeys(self._slots[idx] for idx in nodes)
        typical_size = sum(map(self._wrapper.usual_content, slots))
        weight = max(typical_size, sum(self._content[idx] for idx in nodes))
        is_prose = self._page[nodes[0]].tag in _PROSE_TAGS
        return _ArticleCandidate(
            nodes, weight, is_prose, "h1" in tags, bool(tags & LANDMARK_TAGS)
        )


def _select_article_candidate(
    candidates: Sequence[_ArticleCandidate],
) -> _ArticleCandidate | None:
    def score(candidate: _ArticleCandidate) -> tuple[bool, float]:
        return candidate.has_headline and candidate.has_landmark, candidate.weight

    best = max(candidates, key=score, default=None)
    if best is None or best.is_prose:
        return None
    share = best.weight / sum(c.weight for c in candidates)
    if best.has_headline or best.has_landmark:
        return best if score(best)[0] or share > _MARKED_SHARE else None
    spans_siblings = any(c.is_prose or c.has_headline for c in candidates)
    return best if share >= _UNMARKED_SHARE and not spans_siblings else None
