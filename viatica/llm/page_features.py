"""Feature extraction for leaf blocks, based on DOM ancestors, text and position relative to the article.

The content core is the element whose direct paragraphs contain the most prose. The story container
is the lowest common ancestor of the headline and the lead paragraph. Both are found heuristically,
and the model learns how much weight to give them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from viatica.llm.page_blocks import HEADINGS, Block, Element, Page

# DOM relations between consecutive blocks: same parent, same grandparent, or neither.
NUM_DOM_RELATIONS = 3

# Page section types and the keywords that commonly identify them in tags, classes, ids and roles.
_SECTION_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay disclaimer paywall",
    "form": "form newsletter subscribe subscription signup login search",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending share sharing social",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar tags skip",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header masthead banner topbar logo byline meta",
    "story": "article main content post story entry body text prose",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own section type.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
# Tags that structure body text without starting a separate layout container.
_TEXT_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre table thead tbody tr td th caption figure figcaption section".split()
)
# Phrases typical of the boilerplate around an article.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|copyright|cookie|privacy|subscribe|newsletter|sign (?:up|in)|log ?in|advertisement"
    r"|sponsored|comments?\b|reply|(?:says|said|wrote):|read more|share (?:this|on)|related|javascript|\bago\b"
)
_MAX_BOILERPLATE_LENGTH = 240
_MIN_PROSE_LENGTH = 60
_MAX_SITE_NAME_LENGTH = 30
# Maps a parent's region to the region of a container nested inside it.
_NESTED_REGION = {"outside": "outside", "text": "child", "child": "box", "box": "box"}


class _AncestorContext(NamedTuple):
    """Tags and section types accumulated from an element and its ancestors."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    nearest_part: str = ""
    # Whether a layout container (a non-text block tag) lies between the element and its nearest section.
    is_boxed: bool = False

    @property
    def is_aside(self) -> bool:
        return not self.parts <= {"story"}


class _BlockContext(NamedTuple):
    """A block's position relative to the content core, the story container and the headline."""

    place: str
    stage: str
    # Whether its markup matches the core's paragraphs, and whether the page explicitly marks up its article.
    looks_usual: bool
    has_article: bool


def extract_block_features(page: Page) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield each block's feature names and its DOM relation to the previous block."""
    headline = _find_headline(page)
    ancestor_contexts = _build_ancestor_contexts(page, headline)
    core, paragraph_signature = _find_content_core(page, ancestor_contexts, headline)
    regions = _classify_regions(
        page, core, _story(page, ancestor_contexts, headline, core)
    )
    has_article = "story" in ancestor_contexts[core].parts
    position = "before" if headline else "headless"
    prev_container = None
    for block in page.blocks:
        container = block.element.block
        position = (
            "headline"
            if block is headline
            else "after" if position == "headline" else position
        )
        block_context = _BlockContext(
            regions[container],
            position,
            _element_signature(container) == paragraph_signature,
            has_article,
        )
        feature_names = _build_feature_names(
            container.tag,
            ancestor_contexts[block.element],
            block_context,
            *_extract_text_features(block),
        )
        yield feature_names, _classify_dom_relation(prev_container, container)
        prev_container = container


@lru_cache(maxsize=1 << 14)
def _build_feature_names(
    tag: str,
    ancestry: _AncestorContext,
    setting: _BlockContext,
    length: int,
    links: int,
    is_sentence: bool,
    has_cue: bool,
) -> tuple[str, ...]:
    region, position, matches_core_markup, has_article = setting
    section = f"{ancestry.nearest_part}{' box' * ancestry.is_boxed}{' aside' * ancestry.is_aside}"
    tag_type = "heading" if tag in HEADINGS else tag
    return (
        f"tag={tag}",
        *(f"below={name}" for name in sorted(ancestry.tags)),
        *(f"in={name}" for name in sorted(ancestry.parts)),
        f"aside={ancestry.is_aside}",
        f"part={section}",
        f"part={section},tag={tag_type}",
        f"place={region}",
        f"place={region},aside={ancestry.is_aside}",
        f"place={region},tag={tag_type}",
        f"place={region},stage={position}",
        f"place={region},part={section},article={has_article}",
        f"place={region},usual={matches_core_markup}",
        f"usual={matches_core_markup},tag={tag_type}",
        f"stage={position}",
        f"length={length}",
        f"length={length},tag={tag_type}",
        f"links={links}",
        f"links={links},tag={tag_type}",
        f"sentence={is_sentence}",
        f"cue={has_cue}",
    )


def _extract_text_features(block: Block) -> tuple[int, int, bool, bool]:
    """Return length and link density buckets, and flags for sentence-ending punctuation and boilerplate phrases."""
    text = block.text
    link_density_bucket = (
        (block.link_share > 0) + (block.link_share > 0.4) + (block.link_share > 0.8)
    )
    has_cue = len(text) <= _MAX_BOILERPLATE_LENGTH and bool(
        _BOILERPLATE_PATTERN.search(text.lower())
    )
    return (
        min((len(text) // 10).bit_length(), 6),
        link_density_bucket,
        text[-1] in '.!?"”。',
        has_cue,
    )


def _find_headline(page: Page) -> Block | None:
    """Return the most likely headline among ``h1`` blocks and blocks repeated in the page title.

    Link-only blocks are excluded. Ties favour longer text, since site names tend to be shorter.
    """

    def score_headline(block: Block) -> tuple:
        tag = block.element.block.tag
        num_words = block.text.count(" ") + 1
        matches_title = (
            3 * len(block.text) >= len(page.title) and block.text in page.title
        )
        return (
            matches_title and num_words > 2,
            tag == "h1" and num_words > 2,
            tag in HEADINGS and matches_title,
            tag == "h1",
        )

    candidates = (
        block
        for block in page.blocks
        if block.link_share < 1 and any(score_headline(block))
    )
    return max(
        candidates,
        key=lambda block: (
            score_headline(block),
            min(len(block.text), _MAX_SITE_NAME_LENGTH),
        ),
        default=None,
    )


def _build_ancestor_contexts(
    page: Page, headline: Block | None
) -> dict[Element, _AncestorContext]:
    """Build the ancestor context of every element.

    An element enclosing the headline is never treated as a boilerplate section, regardless of its
    names, if it is an ``article`` or ``main`` or contains at least half of the non-link text.
    """
    subtree_text_lengths = Counter()
    for block in page.blocks:
        subtree_text_lengths[block.element] += _non_link_text_length(block)
    for element in reversed(page.elements):
        subtree_text_lengths[element.parent] += subtree_text_lengths[element]
    headline_ancestors = _iter_self_and_ancestors(headline and headline.element)
    wrappers = {
        element
        for element in headline_ancestors
        if 2 * subtree_text_lengths[element] >= subtree_text_lengths[None]
        or element.tag in ("article", "main")
    }

    ancestor_contexts = {None: _AncestorContext()}
    for element in page.elements:
        parent_context = ancestor_contexts[element.parent]
        is_block = element.block is element
        ancestor_contexts[element] = _derive_child_context(
            parent_context, element.tag, element.names, element in wrappers, is_block
        )
    return ancestor_contexts


@lru_cache(maxsize=1 << 14)
def _derive_child_context(
    above: _AncestorContext, tag: str, names: str, is_frame: bool, is_block: bool
) -> _AncestorContext:
    tokens = (
        [tag, *_NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))]
        if tag not in ("html", "body")
        else []
    )
    matched_sections = {_SECTION_BY_KEYWORD.get(token.lower()) for token in tokens}
    section = next(
        (
            section
            for section in _SECTION_KEYWORDS
            if section in matched_sections and (section == "story" or not is_frame)
        ),
        None,
    )
    tags = above.tags | {tag} if is_block else above.tags
    if section:
        return _AncestorContext(tags, above.parts | {section}, section)
    return above._replace(
        tags=tags, is_boxed=above.is_boxed or is_block and tag not in _TEXT_TAGS
    )


def _find_content_core(
    page: Page,
    ancestor_contexts: dict[Element, _AncestorContext],
    headline: Block | None,
) -> tuple[Element | None, tuple]:
    """Return the element whose direct paragraphs contain the most prose, and the signature of those paragraphs.

    Siblings of the headline are weighted more heavily.
    """
    prose_scores = Counter()
    headline_parent = headline and headline.element.block.parent
    for block in page.blocks:
        if not ancestor_contexts[block.element].is_aside:
            container = block.element.block
            candidate = (
                container
                if container.tag in ("td", "body", "page")
                else container.parent
            )
            prose_scores[
                candidate, _element_signature(container)
            ] += _non_link_text_length(block) * (
                4 if candidate is headline_parent and block is not headline else 1
            )
    return max(prose_scores, key=prose_scores.get, default=(None, ()))


def _story(
    page: Page,
    ancestor_contexts: dict[Element, _AncestorContext],
    headline: Block | None,
    core: Element | None,
) -> Element | None:
    """Return the lowest common ancestor of the headline and the first prose block after it."""
    if headline is None:
        return core
    following_blocks = page.blocks[page.blocks.index(headline) + 1 :]
    prose_elements = (
        block.element
        for block in following_blocks
        if _non_link_text_length(block) >= _MIN_PROSE_LENGTH
    )
    lead_element = next(
        (
            element
            for element in prose_elements
            if not ancestor_contexts[element].is_aside
        ),
        core,
    )
    headline_ancestors = set(_iter_self_and_ancestors(headline.element))
    return next(
        (
            element
            for element in _iter_self_and_ancestors(lead_element)
            if element in headline_ancestors
        ),
        None,
    )


def _classify_regions(
    page: Page, core: Element | None, story: Element | None
) -> dict[Element, str]:
    """Classify each element as outside, in the body text of, or in a container nested within ``core`` and ``story``."""
    path_hashes = {None: 0}
    for element in page.elements:
        path_hashes[element] = hash(
            (path_hashes[element.parent], _element_signature(element))
        )
    regions = {None: ("outside", "outside")}
    for element in page.elements:
        parent_regions, is_layout_container = (
            regions[element.parent],
            element.tag not in _TEXT_TAGS and element.block is element,
        )
        # An article may be split across several containers with the same DOM path.
        is_core = (
            element is core
            or path_hashes[element] == path_hashes[core]
            and (element.names or parent_regions[1] != "outside")
        )
        regions[element] = tuple(
            (
                "text"
                if is_region_root
                else (
                    _NESTED_REGION[region]
                    if is_layout_container or region == "child"
                    else region
                )
            )
            for is_region_root, region in zip(
                (is_core, element is story), parent_regions
            )
        )
    return {element: "/".join(region_pair) for element, region_pair in regions.items()}


def _element_signature(element: Element) -> tuple[str, str]:
    return element.tag, element.names


def _classify_dom_relation(previous: Element | None, element: Element) -> int:
    if not (previous and previous.parent and element.parent):
        return NUM_DOM_RELATIONS - 1
    if previous.parent is element.parent:
        return 0
    return (
        1
        if {previous.parent, previous.parent.parent}
        & {element.parent, element.parent.parent}
        else 2
    )


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
