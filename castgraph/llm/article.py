"""Extract a page's article text, given the subtrees repeated across its site.

Repetition cannot identify boilerplate that varies between pages, such as comments and rotating
adverts, or any boilerplate on a single-page site. Those cases rely on markup heuristics.
"""

import re
from collections.abc import Collection, Iterable
from functools import lru_cache
from itertools import accumulate, compress

from castgraph.llm.html_tree import Element, Page

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs consent cookie
    cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_CHROME, _LIKELY_CHROME, _HEADER, _ARTICLE, _MAIN, _PLAIN = range(6)


def article_text(
    page: Page, recurring: Collection[int] = (), fixed: Collection[int] = ()
) -> str:
    """Return the article text with the site's template subtrees removed.

    ``fixed`` subtrees appear on nearly every page of the site and are always removed. ``recurring``
    subtrees are also removed, unless they are inside the article and marked up like its paragraphs.
    """
    kinds, titles = _classify_elements(page)
    content = _remove_boilerplate(page, kinds, titles)
    repeated = [element for element in page.elements[1:] if element.digest in recurring]
    unique_lines = content.without(repeated)
    # Treat a page with no unique text as a near-duplicate of other pages, not as a template.
    roots = _find_article_roots(
        page,
        kinds,
        titles,
        unique_lines if unique_lines.size(page.elements[0]) else content,
    )
    article = content.within(roots)
    half_size = article.size(page.elements[0]) / 2
    paragraphs = (
        element
        for element in page.elements
        if element.has_own_lines and unique_lines.size(element)
    )
    paragraph_markup = {(element.tag, element.attributes) for element in paragraphs}

    def is_template(element: Element) -> bool:
        is_container = (
            element.tag in ("div", "section") or "class" in element.attributes
        )
        has_distinct_markup = (
            element.tag,
            element.attributes,
        ) not in paragraph_markup and element.tag != "h1"
        return element.digest in fixed or (
            is_container and has_distinct_markup and article.size(element) < half_size
        )

    return article.without(filter(is_template, repeated)).text()


def find_unclassified_subtrees(page: Page) -> set[int]:
    """Return the digests of subtrees that still have text after markup-based boilerplate removal.

    Only these subtrees affect :func:`article_text`.
    """
    content = _remove_boilerplate(page, *_classify_elements(page))
    return {element.digest for element in page.elements[1:] if content.size(element)}


class _Lines:
    """A subset of a page's lines, stored as a boolean mask."""

    def __init__(self, page: Page, mask: list[bool]) -> None:
        self._page, self._chosen = page, mask
        self._before = [
            0,
            *accumulate(
                len(line) * selected for line, selected in zip(page.lines, mask)
            ),
        ]

    def size(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]

    def text(self) -> str:
        return "\n".join(compress(self._page.lines, self._chosen))

    def without(self, elements: Iterable[Element]) -> "_Lines":
        return self._restricted(elements, inside=False)

    def within(self, elements: Iterable[Element]) -> "_Lines":
        return self._restricted(elements, inside=True)

    def _restricted(self, elements: Iterable[Element], inside: bool) -> "_Lines":
        deltas = [0] * len(self._before)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        depths = accumulate(deltas)
        return _Lines(
            self._page,
            [
                selected and (depth > 0) == inside
                for selected, depth in zip(self._chosen, depths)
            ],
        )


def _classify_elements(page: Page) -> tuple[dict[Element, int], list[Element]]:
    """Return the kind of each element and the list of ``h1`` titles."""
    kinds = {
        element: _classify_tag(element.tag, element.attributes)
        for element in page.elements
    }
    return kinds, [element for element in page.elements if element.tag == "h1"]


def _remove_boilerplate(
    page: Page, kinds: dict[Element, int], titles: list[Element]
) -> _Lines:
    """Return the lines that the markup does not identify as boilerplate."""
    all_lines = _Lines(page, [True] * len(page.lines))
    total_size = all_lines.size(page.elements[0])
    content_lines = all_lines.within(
        element for element, kind in kinds.items() if kind in (_ARTICLE, _MAIN)
    )
    title_lines = all_lines.within(titles)
    headline = content_lines.within(titles)

    def is_boilerplate(element: Element) -> bool:
        kind = kinds[element]
        size = all_lines.size(element)
        content_size = content_lines.size(element)
        has_content_or_title = content_size > 0 or title_lines.size(element) > 0
        if kind == _PLAIN:
            is_menu = element.links >= 3 and element.link_chars >= 0.8 * size
            return is_menu and element.tag != "p" and not has_content_or_title
        if kind == _HEADER:
            is_only_title = (
                title_lines.size(element) > 0 and len(titles) == 1 and not element.links
            )
            if content_size == size or (
                is_only_title and not content_lines.size(page.elements[0])
            ):
                return False
        if kind in (_LIKELY_CHROME, _HEADER):
            # A form or a "sidebar-layout" element may wrap the whole article.
            return not headline.size(element) and not (
                has_content_or_title and 2 * size > total_size
            )
        return kind == _CHROME

    return all_lines.without(filter(is_boilerplate, page.elements[1:]))


def _find_article_roots(
    page: Page, kinds: dict[Element, int], titles: list[Element], unique_lines: _Lines
) -> list[Element]:
    """Find the article's root elements based on the page-specific text in ``unique_lines``."""
    titles = [title for title in titles if unique_lines.size(title)]
    total_size = unique_lines.size(page.elements[0])
    for target_kind in (_ARTICLE, _MAIN):
        candidates = [
            element
            for element, kind in kinds.items()
            if kind == target_kind and unique_lines.size(element)
        ]
        if len(candidates) > 1:
            title_lines = unique_lines.within(titles)
            candidates = [
                element for element in candidates if title_lines.size(element)
            ] or candidates
        candidate_lines = unique_lines.within(candidates)
        if any(map(candidate_lines.size, titles)):
            return candidates
        # Treat an article as a teaser if it lacks the title and is only a small part of the page.
        if candidates and (
            not titles or 3 * candidate_lines.size(page.elements[0]) >= total_size
        ):
            return (
                candidates
                + [title for title in titles if title.stop <= candidates[0].start][-1:]
            )
    if not titles:
        return page.elements[:1]
    root = title = titles[0]
    while root.parent and 3 * (
        unique_lines.size(root) - unique_lines.size(title)
    ) <= total_size - unique_lines.size(title):
        root = root.parent
    return [root]


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(semantic_names)}
    role = values.get("role", "").lower()
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or words & _COMMENT_WORDS:
        return _CHROME
    if "main" in (tag, role):
        return _MAIN
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return _LIKELY_CHROME
    if "article" in (tag, role) or values.get("itemprop") == "articleBody":
        return _ARTICLE
    if (tag == "header" or "header" in words) and not words & _CONTENT_WORDS:
        return _HEADER
    return _PLAIN
