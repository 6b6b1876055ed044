"""Parses HTML, including malformed markup, into a tree of text blocks with subtree hashes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?:\s[^<>]*+)?(?<!/)> .*? (?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A numeric character reference far outside the Unicode range, possibly too long to parse as an int.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that only wrap the document.
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Elements whose text is never prose.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


@dataclass(slots=True)
class Node:
    """A block-level element, or a leaf with one block of ``text``.

    ``parent`` is an index into the page's nodes, which are in document order. The counts and the
    ``digest`` cover the whole subtree. The digest depends on tags and text, not on attributes.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    blocks: int = 0
    digest: bytes = b""
    child_digests: list[bytes] = field(default_factory=list)


def parse_html(page: str) -> list[Node]:
    """Parse a page into a list of nodes, root first. Unclosed elements end with their parent."""
    builder = _TreeBuilder()
    tokens = TOKEN_PATTERN.split(page)
    builder.add_text(tokens[0])
    for slash, tag, raw_attrs, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), raw_attrs)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("", {}, -1)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        # Stack of open tags in the subtree being skipped, outermost first.
        self.skipped: list[str] = []
        self.pieces: list[str] = []
        self.link_chars = 0
        # Depth of the open-element stack when the current link started; 0 outside links.
        self.link_depth = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and not self.skipped:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.nodes[self.open[-1]].tag
            ) == "p" or current_tag in tags_to_close:
                self._close()
            self.nodes.append(
                Node(
                    tag,
                    _parse_attributes(raw_attrs) if raw_attrs else {},
                    self.open[-1],
                )
            )
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
        elif tag in ("br", "hr") and not self.skipped:
            self._end_block()
        elif tag == "a":
            self.link_depth = len(self.open)
        elif (
            tag not in VOID_TAGS
            and tag not in DOCUMENT_TAGS
            and not raw_attrs.endswith("/")
        ):
            if (
                self.skipped
                or tag in NON_TEXT_TAGS
                or (raw_attrs and is_hidden(_parse_attributes(raw_attrs)))
            ):
                self.skipped.append(tag)
                self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def add_text(self, text: str) -> None:
        if not self.skipped:
            if "&" in text:
                text = html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            self.pieces.append(text)
            if self.link_depth:
                self.link_chars += len(text)

    def finish(self) -> list[Node]:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        return self.nodes

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            parent = self.open[-1]
            digest = xxhash.xxh3_64_digest(f"{self.nodes[parent].tag} {text}".encode())
            leaf = Node(
                "",
                {},
                parent,
                text,
                len(text),
                min(self.link_chars, len(text)),
                1,
                digest,
            )
            self.nodes.append(leaf)
            self._add_to_parent(leaf)
        self.pieces, self.link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost open element and return its tag."""
        if self.skipped:
            self.open_tags[self.skipped[-1]] -= 1
            return self.skipped.pop()
        self._end_block()
        node = self.nodes[self.open.pop()]
        self.open_tags[node.tag] -= 1
        if self.link_depth > len(self.open):
            self.link_depth = 0
        if node.blocks:
            # A wrapper with a single child reuses that child's digest.
            node.digest = b"".join(node.child_digests)
            if len(node.child_digests) > 1:
                node.digest = xxhash.xxh3_64_digest(node.tag.encode() + node.digest)
            self._add_to_parent(node)
        return node.tag

    def _add_to_parent(self, node: Node) -> None:
        parent = self.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.blocks += node.blocks
        parent.child_digests.append(node.digest)


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether the element has a ``hidden`` attribute or an inline ``display:none`` style."""
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
