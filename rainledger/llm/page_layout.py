"""Uses a page's markup to separate its body from the surrounding frame and from boilerplate."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import xxhash

from rainledger.llm.html_tree import Node, is_hidden

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|breadcrumb|comment(?!ar)|consent|cookie|footer|masthead|navbar|navigation"
    r"|newsletter|pagination|popup|sidebar|sponsor|subscribe|widget"
    r"|(?<![a-z])(?:ads?|header|menu|modal|nav|notice|promo|related|replies|reply|share|social)"
    r"(?![a-z])"
)
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and do not identify an element's role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
COMMENT_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|replies|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\))?:?"
)
HTML_LANG_PATTERN = re.compile(
    r"""<html\b[^<>]*?\blang=["']?([a-z-]+)""", re.ASCII | re.IGNORECASE
)
NUMBER_PATTERN = re.compile("[0-9]+")
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
CONTAINER_TAGS = frozenset(["article", "div", "form", "section"])
LIST_TAGS = frozenset(["ul", "ol"])


@dataclass(frozen=True)
class Layout:
    """Per-node flags: ``in_body`` marks the page body and ``is_furniture`` marks boilerplate."""

    in_body: list[bool]
    is_furniture: list[bool]


def detect_layout(nodes: list[Node]) -> Layout:
    """Detect the body: the articles, else the main element, else the one with most paragraph text.

    If the markup declares a body, everything outside it is boilerplate, except for the headline
    when the body has none. Otherwise, text outside the body is boilerplate if it is mostly links or
    lies outside the lowest common ancestor of the headline and body. Any remaining template content
    is left to frequency-based detection.
    """
    boilerplate = _flag_declared_boilerplate(nodes)
    candidates = [i for i, node in enumerate(nodes) if node.tag and not boilerplate[i]]
    declared_roots = [i for i in candidates if _is_article(nodes[i])]
    declared_roots = declared_roots or [i for i in candidates if _is_main(nodes[i])]
    roots = declared_roots or _find_content_sections(
        nodes, _find_top_content_node(nodes, boilerplate)
    )
    in_body = _subtree_mask(nodes, set(roots))

    headlines = [i for i in candidates if nodes[i].tag == "h1" and nodes[i].blocks]
    headline = min(
        headlines, key=lambda i: (not in_body[i], abs(i - roots[0])), default=0
    )
    if declared_roots:
        in_scope = _subtree_mask(nodes, {*roots, headline} - {0})
    else:
        ancestors = (
            set(_iter_self_and_ancestors(nodes, i))
            for i in (headline, roots[0], roots[-1])
        )
        in_scope = _subtree_mask(nodes, {max(set.intersection(*ancestors))})

    for i, node in enumerate(nodes):
        is_link_dense = (
            2 * node.link_chars > node.chars and nodes[node.parent].tag != "h1"
        )
        if node.text and not in_body[i] and (is_link_dense or not in_scope[i]):
            boilerplate[i] = True
    return Layout(in_body, boilerplate)


def fingerprint_layout(page: str, nodes: list[Node], layout: Layout) -> str:
    """Hash the page's language and frame structure, so pages with the same layout match.

    Text, numbers in class names and markup inside the body are ignored, so that articles are never
    grouped by content.
    """
    path_hashes = {0: b""}
    for i, node in enumerate(nodes):
        if node.tag and not layout.in_body[node.parent]:
            classes = NUMBER_PATTERN.sub(
                "", DESCRIPTIVE_CLASS_PATTERN.sub("", node.attributes.get("class", ""))
            )
            signature = " ".join([node.tag, *classes.split()])
            path_hashes[i] = xxhash.xxh3_64_digest(
                path_hashes[node.parent] + signature.encode()
            )
    language = (
        lang_match[1].lower() if (lang_match := HTML_LANG_PATTERN.search(page)) else ""
    )
    return xxhash.xxh3_64_hexdigest(
        b"".join([language.encode(), *sorted(set(path_hashes.values()))])
    )


def _subtree_mask(nodes: list[Node], roots: set[int]) -> list[bool]:
    mask = [0 in roots]
    for i, node in enumerate(nodes[1:], 1):
        mask.append(i in roots or mask[node.parent])
    return mask


def _iter_self_and_ancestors(nodes: list[Node], i: int) -> Iterator[int]:
    """Yield the index of a node, followed by the indices of its ancestors."""
    while i >= 0:
        yield i
        i = nodes[i].parent


def _flag_declared_boilerplate(nodes: list[Node]) -> list[bool]:
    wrappers = _find_content_wrappers(nodes)
    comment_sections = _find_comment_sections(nodes)
    boilerplate = [False]
    in_article = [False]
    in_article_header = [False]
    for i, node in enumerate(nodes[1:], 1):
        parent = node.parent
        in_article.append(in_article[parent] or node.tag == "article")
        # An article's own header is also boilerplate, except for the headings it contains.
        is_article_header = (
            node.tag == "header" and in_article[parent] and not boilerplate[parent]
        )
        in_article_header.append(in_article_header[parent] or is_article_header)
        if in_article_header[parent] and node.tag in HEADING_TAGS:
            boilerplate.append(False)
        elif boilerplate[parent] or not node.tag or i in wrappers:
            boilerplate.append(boilerplate[parent])
        else:
            boilerplate.append(i in comment_sections or _is_boilerplate(node))
    return boilerplate


def _find_comment_sections(nodes: list[Node]) -> set[int]:
    """Find elements that start with a subheading such as "3 comments"."""
    parents = (
        node.parent for node in nodes if COMMENT_HEADING_PATTERN.fullmatch(node.text)
    )
    subheadings = (i for i in parents if nodes[i].tag in HEADING_TAGS - {"h1"})
    return {nodes[i].parent for i in subheadings if nodes[i].parent == i - 1}


def _find_content_wrappers(nodes: list[Node]) -> set[int]:
    """Find content wrappers, even those that look like boilerplate, such as a page-wide form.

    A wrapper contains either the main element, or the first headline and most of the page's text.
    """
    main = next((i for i, node in enumerate(nodes) if node.tag and _is_main(node)), 0)
    h1_parent = next((node.parent for node in nodes if node.tag == "h1"), 0)
    candidates = (
        i
        for i in _iter_self_and_ancestors(nodes, h1_parent)
        if 2 * nodes[i].chars > nodes[0].chars
    )
    return {
        *_iter_self_and_ancestors(nodes, main),
        *(i for i in candidates if nodes[i].tag in CONTAINER_TAGS),
    }


def _is_boilerplate(node: Node) -> bool:
    is_menu = (
        node.tag in LIST_TAGS and node.blocks > 2 and node.link_chars == node.chars
    )
    if is_menu or node.tag in BOILERPLATE_TAGS:
        return True
    if not (attributes := node.attributes):
        return False
    names = DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    name_matches = bool(BOILERPLATE_NAME_PATTERN.search(names))
    return (
        name_matches
        or attributes.get("role") in BOILERPLATE_ROLES
        or is_hidden(attributes)
    )


def _is_article(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("itemprop") == "articlebody"


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _find_top_content_node(nodes: list[Node], boilerplate: list[bool]) -> int:
    """Return the index of the element with the most non-link text in its own paragraphs."""
    scores = [0] * len(nodes)
    for node, is_boilerplate in zip(nodes, boilerplate):
        if node.text and not is_boilerplate:
            element = nodes[node.parent]
            is_paragraph = element.tag == "p" or element.tag in HEADING_TAGS
            scores[element.parent if is_paragraph else node.parent] += (
                node.chars - node.link_chars
            )
    return scores.index(max(scores))


def _find_content_sections(nodes: list[Node], top_idx: int) -> list[int]:
    """Return the top content node and, if it is a section or has a class, its matching siblings."""

    def get_sibling_key(node: Node) -> tuple:
        return node.parent, node.tag, node.attributes.get("class")

    top_node = nodes[top_idx]
    if top_node.tag != "section" and not top_node.attributes.get("class"):
        return [top_idx]
    return [
        i
        for i, node in enumerate(nodes)
        if get_sibling_key(node) == get_sibling_key(top_node)
    ]
