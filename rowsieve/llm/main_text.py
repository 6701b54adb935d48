"""Main content extraction from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a decaying
weight. Paragraph and container scores are discounted by link density. The top-scoring container is selected, along
with any siblings that score well, contain its headline or look like prose.
"""

import re
from collections import Counter, defaultdict
from itertools import groupby

from pyspark.sql import DataFrame

from rowsieve.llm.frames import column, fields, apply_text_udf
from rowsieve.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextNode,
    parse_page,
)

# Boilerplate is identified by its tag, its ARIA role, or a keyword in its class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Class or id keywords that suggest article content.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# These containers are part of the body text, so their paragraph scores propagate without decay.
_TEXT_STRUCTURE_TAGS = frozenset("blockquote dl figure ol ul".split())
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|[-_](?:has|no|with)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMA = re.compile("[,،、，]")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Minimum fraction of the top score to keep a sibling. Lower when tag and class match, which implies the same role.
_SIMILAR_SIBLING_SCORE_RATIO = 0.2
_SIBLING_SCORE_RATIO = 0.5
# A block up to this length that is not a heading or a sentence may be a name, a date or a "Reply" link.
_MAX_BYLINE_CHARS = 60
_SENTENCE_TERMINATORS = tuple(".!?。！？")
# Down-weight reader comments so that they rank first only on pages with little other content.
_COMMENT_THREAD_WEIGHT = 0.1
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Replace the HTML column with the article text in ``text_column``, overwriting any column of that name.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order. Null or empty HTML and boilerplate-only pages yield an empty string. Malformed markup is parsed on a
    best-effort basis, and there is no limit on nesting depth.
    """
    extracted = apply_text_udf(
        lambda html: {"text": list(map(main_text, html.to_pylist()))},
        "text string",
        html_column,
    )
    replaced_names = {html_column.lower(), text_column.lower()}
    other_columns = (
        column(name) for name in pages.columns if name.lower() not in replaced_names
    )
    return pages.select(*other_columns, fields(extracted).alias(text_column))


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, text_nodes = parse_page(html)
    boilerplate = _find_boilerplate(elements, text_nodes)
    text_nodes = [node for node in text_nodes if node.element not in boilerplate]
    n_chars = _count_chars_per_element(elements, text_nodes)
    n_link_chars = _count_chars_per_element(
        elements, [node for node in text_nodes if node.is_link]
    )
    link_density = {
        element: n_link_chars[element] / max(n_chars[element], 1)
        for element in elements
    }
    blocks = _build_text_blocks(text_nodes)
    headline_containers = _find_headline_containers(blocks, n_chars, link_density)
    threads = _find_comment_threads(elements, blocks)
    scores = {
        container: base_score
        * (1 - link_density[container])
        * _score_multiplier(container, headline_containers)
        for container, base_score in _points(blocks, link_density, threads).items()
    }
    if not any(scores.values()):
        return ""
    selected = _select_content_containers(
        elements, scores, link_density, headline_containers, threads
    )
    comments = set() if max(scores, key=scores.get) in threads else threads
    for element in elements:
        is_menu = (
            element.tag in BLOCK_TAGS
            and element.tag not in PARAGRAPH_TAGS
            and link_density[element] > _MAX_LINK_DENSITY
        )
        if (
            element.parent in selected
            and element not in comments
            and (not is_menu or element.tag in ("td", "th", "tr"))
        ):
            selected.add(element)
    return "\n".join(
        text
        for _, text in _build_text_blocks(
            [node for node in text_nodes if node.element in selected]
        )
    )


def _find_boilerplate(
    elements: list[Element], text_nodes: list[TextNode]
) -> set[Element]:
    """Return the boilerplate elements and their descendants."""
    n_chars = _count_chars_per_element(elements, text_nodes)
    headline_ancestors = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)
    boilerplate, article_elements = set(), set()
    for element in elements:
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        tokens = _extract_name_tokens(element)
        is_page_header = (element.tag == "header" or "header" in tokens) and not (
            element in article_elements or tokens & _ARTICLE_KEYWORDS
        )
        is_likely_boilerplate = (
            element.tag == "form" or is_page_header or tokens & _BOILERPLATE_KEYWORDS
        )
        # Some sites wrap the whole page in a form, or in a layout element that is named after its sidebar.
        wraps_page = element.tag in ("html", "body", "main") or (
            element in headline_ancestors
            and not is_page_header
            and 2 * n_chars[element] > n_chars[elements[0]]
        )
        if (
            element.parent in boilerplate
            or _is_explicit_boilerplate(element)
            or (is_likely_boilerplate and not wraps_page)
        ):
            boilerplate.add(element)
    return boilerplate


def _is_explicit_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_hidden
    )


def _extract_name_tokens(element: Element) -> set[str]:
    names = " ".join(filter(None, map(element.attributes.get, ("class", "id"))))
    return (
        {token.lower() for token in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", names))}
        if names
        else set()
    )


def _find_headline_containers(
    blocks: list[tuple[Element, str]], n_chars: Counter, link_density: dict
) -> set[Element]:
    """Return the containers enclosing each headline, up to and including the first that has other text.

    Headlines that are entirely links are used only as a fallback, since they may be the site name.
    """
    headlines = [element for element, _ in blocks if element.tag == "h1"]
    containers = set()
    for headline in [
        element for element in headlines if link_density[element] < 1
    ] or headlines:
        ancestor = headline
        while n_chars[ancestor] == n_chars[headline] and ancestor.container.tag not in (
            "body",
            "html",
        ):
            ancestor = ancestor.container
            containers.add(ancestor)
    return containers


def _score_multiplier(container: Element, headline_containers: set[Element]) -> float:
    """Return a multiplier that boosts containers that are marked as an article or contain the headline."""
    if (
        container.tag in ("article", "main")
        or container.attributes.get("role") == "main"
        or container in headline_containers
    ):
        return 2.0
    return 1.5 if _extract_name_tokens(container) & _ARTICLE_KEYWORDS else 1.0


def _find_comment_threads(
    elements: list[Element], blocks: list[tuple[Element, str]]
) -> set[Element]:
    """Return the elements of likely comment threads: similar sibling containers that each start with a byline.

    A thread needs at least three posts, or two on their own under a subheading. Content that directly follows the
    headline is treated as the article.
    """
    first_block_index, n_blocks = {}, Counter()
    for index, (element, _) in enumerate(blocks):
        first_block_index.setdefault(element, index)
        n_blocks[element] += 1
    children = defaultdict(list)
    for element in reversed(elements):
        if element in first_block_index:
            children[element.container].append(element)
            first_block_index[element.container] = min(
                first_block_index[element],
                first_block_index.get(element.container, first_block_index[element]),
            )
            n_blocks[element.container] += n_blocks[element]

    def is_post(child: Element) -> bool:
        return (
            child.tag in ("article", "div")
            and n_blocks[child] > 1
            and _is_byline(*blocks[first_block_index[child]])
        )

    def is_thread(element: Element) -> bool:
        candidates = children[element]
        start = first_block_index[element]
        if any(block.tag == "h1" for block, _ in blocks[max(start - 1, 0) : start + 1]):
            return False
        n_posts = max(
            Counter(map(_element_signature, filter(is_post, candidates))).values(),
            default=0,
        )
        return n_posts >= max(
            2 if blocks[start][0].tag in HEADING_TAGS else 3, len(candidates) - 1
        )

    threads = set()
    for element in elements:
        if element.parent in threads or (element in children and is_thread(element)):
            threads.add(element)
    return threads


def _is_byline(element: Element, text: str) -> bool:
    is_sentence = element.tag == "p" and text.endswith(_SENTENCE_TERMINATORS)
    return (
        element.tag in ("article", "div", "header", "p")
        and len(text) <= _MAX_BYLINE_CHARS
        and not is_sentence
    )


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _count_chars_per_element(
    elements: list[Element], text_nodes: list[TextNode]
) -> Counter:
    n_chars = Counter()
    for node in text_nodes:
        n_chars[node.element] += len(node.text.strip())
    for element in reversed(elements):
        n_chars[element.parent] += n_chars[element]
    return n_chars


def _build_text_blocks(text_nodes: list[TextNode]) -> list[tuple[Element, str]]:
    """Return the element and whitespace-normalized text of each non-empty block."""
    grouped = (
        list(block) for _, block in groupby(text_nodes, lambda node: node.block_number)
    )
    normalized = (
        (block[0].element.block, " ".join("".join(node.text for node in block).split()))
        for block in grouped
    )
    return [(element, text) for element, text in normalized if text]


def _points(
    blocks: list[tuple[Element, str]], link_density: dict, threads: set[Element]
) -> Counter:
    scores = Counter()
    for element, text in blocks:
        block_score = (1 + len(_COMMA.findall(text)) + min(len(text) / 100, 3)) * min(
            len(text) / _FULL_PARAGRAPH_CHARS, 1
        )
        block_score *= (1 - link_density[element]) * (
            _COMMENT_THREAD_WEIGHT if element in threads else 1
        )
        ancestor = element.container if element.tag in PARAGRAPH_TAGS else element
        ancestor = (
            ancestor.container if ancestor.tag in _TEXT_STRUCTURE_TAGS else ancestor
        )
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is not None:
                scores[ancestor] += weight * block_score
                ancestor = ancestor.container
    return scores


def _select_content_containers(
    elements: list[Element],
    scores: dict,
    link_density: dict,
    headline_containers: set,
    threads: set,
) -> set:
    """Select the top-scoring container, or its enclosing article, and the siblings that belong to the same text."""
    top_scoring = best = ancestor = max(scores, key=scores.get)
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.container
    best = ancestor or best
    n_children = Counter(
        element.container
        for element in elements
        if element in scores or element.tag in PARAGRAPH_TAGS
    )
    while (
        best.container is not None
        and n_children[best.container] == 1
        and best.tag != "article"
    ):
        best = best.container
    siblings = [
        element
        for element in elements
        if element.container is best.container and element.tag in BLOCK_TAGS
    ]
    max_subtree_scores = Counter(scores)
    for element in reversed(elements):
        max_subtree_scores[element.parent] = max(
            max_subtree_scores[element.parent], max_subtree_scores[element]
        )
    candidates = [
        sibling
        for sibling in siblings
        if sibling is best or link_density[sibling] < _MAX_LINK_DENSITY / 2
    ]
    if best.tag in ("article", "main"):
        candidates = [
            sibling for sibling in candidates if sibling.tag in (best.tag, "h1")
        ]

    def is_main_content(sibling: Element) -> bool:
        min_ratio = (
            _SIMILAR_SIBLING_SCORE_RATIO
            if _element_signature(sibling) == _element_signature(best)
            else _SIBLING_SCORE_RATIO
        )
        has_high_score = max_subtree_scores[sibling] >= min_ratio * scores[
            top_scoring
        ] and (sibling not in threads or best in threads)
        is_headline = (
            sibling in headline_containers and best.container in headline_containers
        )
        return (
            sibling is best
            or has_high_score
            or is_headline
            or sibling.tag in PARAGRAPH_TAGS | _TEXT_STRUCTURE_TAGS
        )

    selected = list(filter(is_main_content, candidates))
    while selected[-1].tag in HEADING_TAGS and selected[-1] is not best:
        selected.pop()
    return set(selected)
