"""Site template inference from equivalence classes, and main content extraction from its slots.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
Tokens are elements and text blocks, each qualified by its DOM path. Tokens generated by the same
part of a template occur equally often on each page, so they share an occurrence vector.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from ledgerweave.llm.markup import BLOCK_TAGS, CONTAINER_TAGS, Block, Page

TEXT_TAG = ""
ROOT = 0

# Below this page count, occurrence vectors match by chance too often to justify removing content.
MIN_EVIDENCE_PAGES = 4
MIN_RECORD_SIZE = 3
RECORD_TAGS = frozenset("article blockquote div li section".split())
SECTION_HEADINGS = frozenset("h1 h2 h3".split())


class Token(NamedTuple):
    """A frequent token on one host. Text blocks have the tag ``TEXT_TAG``.

    ``regular`` is true if the token occurs equally often on all its ``pages``. For an element,
    ``prose`` measures its direct text across all pages, and ``fresh`` excludes duplicate blocks.
    """

    token: int
    parent: int
    tag: str
    vector: int
    pages: int
    regular: bool
    prose: int
    fresh: int


class Template(NamedTuple):
    """The structure shared by a host's pages, identified by token ID.

    ``fixed`` holds boilerplate text blocks and elements with rotating content. ``records`` holds
    repeated list items such as comments, and ``regions`` holds layout containers. ``slots`` weights
    each block element by the amount of deduplicated prose it holds on an average page.
    """

    fixed: frozenset[int]
    records: frozenset[int]
    regions: frozenset[int]
    slots: dict[int, float]


def infer_template(tokens: Iterable[Token]) -> Template:
    """Infer boilerplate, records, regions and slots from a host's valid equivalence classes."""
    tokens = {token.token: token for token in tokens}
    elements = [
        token
        for token in tokens.values()
        if token.tag in BLOCK_TAGS or token.token == ROOT
    ]
    fixed_texts, record_ids = [], set()
    for class_root, members in find_valid_classes(tokens).items():
        if class_root.pages >= MIN_EVIDENCE_PAGES:
            fixed_texts += [member for member in members if member.tag == TEXT_TAG]
            if _is_record(class_root, members):
                record_ids.add(class_root.token)

    # Avoid over-filtering: near-duplicate pages look like pure boilerplate, forums like pure records.
    fixed_ids = set()
    total_unique_prose = sum(element.fresh for element in elements)
    if 2 * sum(text.fresh for text in fixed_texts) < total_unique_prose:
        fixed_ids.update(text.token for text in fixed_texts)
    non_records = [
        element
        for element in elements
        if record_ids.isdisjoint(
            t.token for t in _iter_self_and_ancestors(element, tokens)
        )
    ]
    if 5 * sum(element.fresh for element in non_records) < total_unique_prose:
        record_ids.clear()
    main_slot = max(
        elements, key=lambda element: (element.fresh, element.token), default=None
    )
    fixed_ids.update(
        element.token
        for element in elements
        if _is_rotating_content(element, main_slot)
    )
    return Template(
        frozenset(fixed_ids),
        frozenset(record_ids),
        frozenset(
            element.token
            for element in elements
            if element.regular and element.tag in CONTAINER_TAGS
        ),
        {
            element.token: element.fresh**2 / max(element.prose, 1) / element.pages
            for element in elements
        },
    )


def find_valid_classes(tokens: dict[int, Token]) -> dict[Token, list[Token]]:
    """Return the members of each properly nested equivalence class, keyed by its root element.

    Tokens with the same occurrence vector are grouped by their outermost enclosing member, so any
    two classes are either disjoint or nested. Text with no enclosing member, such as a paragraph
    that some articles happen to share, belongs to no valid class.
    """
    classes = defaultdict(list)
    for token in tokens.values():
        *_, class_root = (
            node
            for node in _iter_self_and_ancestors(token, tokens)
            if node.vector == token.vector
        )
        if class_root.tag != TEXT_TAG:
            classes[class_root].append(token)
    return classes


def _iter_self_and_ancestors(token: Token, tokens: dict[int, Token]) -> Iterator[Token]:
    """Yield the token and its ancestors, all of which are at least as frequent."""
    yield token
    while token.token != ROOT:
        token = tokens[token.parent]
        yield token


def _is_record(class_root: Token, members: list[Token]) -> bool:
    """Detect repeated structured items (comments, teasers), excluding sections with headings."""
    inner_tags = {member.tag for member in members if member is not class_root}
    is_structured = len(members) >= MIN_RECORD_SIZE and bool(
        inner_tags & {TEXT_TAG, *BLOCK_TAGS}
    )
    is_section = bool(inner_tags & SECTION_HEADINGS) and "a" not in inner_tags
    return (
        class_root.tag in RECORD_TAGS
        and not class_root.regular
        and is_structured
        and not is_section
    )


def _is_rotating_content(element: Token, main_slot: Token) -> bool:
    """Return whether a container's text repeats far more than the main slot's, as with adverts."""
    repeats_more = 2 * element.fresh * main_slot.prose < main_slot.fresh * element.prose
    return (
        element.tag in ("div", "section")
        and element.pages >= MIN_EVIDENCE_PAGES
        and repeats_more
    )


def select_main_text(page: Page, template: Template) -> str:
    """Return the headline and text of the region whose slots hold the most unique prose site-wide.

    Falls back to the page's own prose for slots missing from the template, as on single-page hosts.
    """
    elements = page.elements
    blocks = select_slot_blocks(page, template)
    if not blocks:
        return ""
    regions = _assign_regions(page, template)
    region_weights = Counter()
    prose_by_slot = Counter()
    for block in blocks:
        prose_by_slot[elements[block.box].token] += block.prose
    for block in blocks:
        slot = elements[block.box].token
        prose_fraction = block.prose / max(prose_by_slot[slot], 1)
        region_weights[regions[block.box]] += prose_fraction * template.slots.get(
            slot, prose_by_slot[slot]
        )

    nearest_article = _find_nearest_ancestors(page, "article")
    nearest_main = _find_nearest_ancestors(page, "main")
    semantic_regions = [
        region
        for region in region_weights
        if nearest_article[region] or nearest_main[region]
    ]
    best_region = max(
        filter(region_weights.get, semantic_regions),
        key=region_weights.get,
        default=None,
    )
    best_region = best_region or max(region_weights, key=region_weights.get)
    content_root = nearest_article[best_region] or best_region

    subtree = {content_root}
    for index in range(content_root + 1, len(elements)):
        if elements[index].parent in subtree:
            subtree.add(index)
    body = _drop_menus(
        [block for block in blocks if block.box in subtree], regions, best_region
    )
    return "\n".join(
        block.text
        for block in [*_find_headline(page, blocks, body, content_root), *body]
    )


def select_slot_blocks(page: Page, template: Template) -> list[Block]:
    """Return the blocks left after removing template content and elements marked as boilerplate.

    The boilerplate flag is ignored for page wrappers (elements containing the headline and most of
    the page's prose) and for headers inside an article.
    """
    elements = page.elements
    subtree_prose = [0] * len(elements)
    has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
    for block in page.blocks:
        subtree_prose[block.box] += block.prose
    for index in range(len(elements) - 1, 0, -1):
        subtree_prose[elements[index].parent] += subtree_prose[index]
        has_h1_or_main[elements[index].parent] |= has_h1_or_main[index]

    nearest_article = _find_nearest_ancestors(page, "article")
    is_removed = [False] * len(elements)
    for index, element in enumerate(elements):
        is_wrapper = (
            has_h1_or_main[index] and 2 * subtree_prose[index] > subtree_prose[0]
        )
        is_exempt = is_wrapper or (element.tag == "header" and nearest_article[index])
        is_boilerplate = element.furniture and not is_exempt
        is_removed[index] = (
            is_removed[element.parent]
            or is_boilerplate
            or element.token in template.records
        )
    return [
        block
        for block in page.blocks
        if not is_removed[block.box]
        and template.fixed.isdisjoint((block.token, elements[block.box].token))
    ]


def _find_nearest_ancestors(page: Page, tag: str) -> list[int]:
    """Return the index of each element's nearest ancestor-or-self with ``tag``, or 0 if none."""
    nearest = [0] * len(page.elements)
    for index, element in enumerate(page.elements):
        nearest[index] = index if element.tag == tag else nearest[element.parent]
    return nearest


def _assign_regions(page: Page, template: Template) -> list[int]:
    """Map each element to its nearest layout container, skipping containers within the content."""
    token_counts = Counter(element.token for element in page.elements)
    regions = [0] * len(page.elements)
    for index, (token, tag, parent, *_) in enumerate(page.elements):
        is_unknown_container = (
            token not in template.slots
            and tag in CONTAINER_TAGS
            and token_counts[token] == 1
        )
        is_region = (
            token in template.regions
            or is_unknown_container
            or tag in ("article", "main")
        )
        regions[index] = index if is_region else regions[parent]
    return regions


def _drop_menus(
    blocks: list[Block], regions: list[int], best_region: int
) -> list[Block]:
    """Drop secondary regions with high link density. Blocks with no region are scored separately."""
    prose_margins = Counter()
    for block in blocks:
        prose_margins[regions[block.box] or block] += 2 * block.prose - len(block.text)
    prose_margins[best_region] = 0
    return [
        block for block in blocks if prose_margins[regions[block.box] or block] >= 0
    ]


def _find_headline(
    page: Page, blocks: list[Block], body: list[Block], content_root: int
) -> list[Block]:
    """Return the last ``h1`` block before the article, unless the body already contains one."""
    if any(page.elements[block.box].tag == "h1" for block in body):
        return []
    preceding_blocks = [block for block in blocks if block.box < content_root]
    return [
        block for block in preceding_blocks if page.elements[block.box].tag == "h1"
    ][-1:]
