"""Parse HTML into text leaves and build their feature vectors. Malformed markup is handled as in a browser."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kickstand.llm.words import split_words

# HTML elements grouped by layout behaviour.
BLOCK_TAGS = """
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul
""".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text a browser does not render as part of the page.
NON_RENDERED_TAGS = frozenset("audio canvas datalist object svg template video".split())
# Tags, and words in class names, ids and roles, that usually indicate boilerplate.
BOILERPLATE_TAGS = "aside button dialog footer label menu nav select".split()
BOILERPLATE_WORDS = """
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget
""".split()
CONTENT_WORDS = "article content entry main post story".split()
# Marks the main-text elements of hand-labelled pages. Never used as a feature.
LABEL_ATTRIBUTE = "data-main-text"

NAME_BUCKETS = 16
WORD_BUCKETS = 16

# A tag path is a bitmask of the tags and categories of a leaf's ancestors.
PATH_BITS = {
    name: 1 << bit for bit, name in enumerate([*BLOCK_TAGS, "furniture", "content"])
}
_PATH_WIDTH = len(PATH_BITS) + NAME_BUCKETS
LABELLED, _IN_LINK, _HIDDEN = (1 << bit for bit in range(_PATH_WIDTH, _PATH_WIDTH + 3))
VECTOR_WIDTH = _PATH_WIDTH + WORD_BUCKETS + 3

_CONTAINERS = PATH_BITS["article"] | PATH_BITS["main"] | PATH_BITS["content"]
# The HTML standard does not allow these as ancestors of the main element.
_NEVER_AROUND_MAIN = sum(
    PATH_BITS[tag]
    for tag in ("article", "aside", "dialog", "footer", "li", "main", "nav")
)

_BLOCKS = frozenset(BLOCK_TAGS)
_WRAPPERS = frozenset(["html", "head", "body"])
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_CLOSED_BY["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\S*(?<![a-z])(?:has|with|no)[-_]\S*")
# On a post, classes such as `category-social` describe the topic.
_TOPIC_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|tag)-\S*")
_HIDING_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Leaf:
    """A run of text under one tag path. Leaves with the same `block` number are rendered as one block."""

    text: str
    path: int
    block: int
    link_characters: int


class _Element(NamedTuple):
    tag: str
    path: int
    # Tag of the nearest block-level ancestor, or of the element itself if it is a block.
    block_tag: str


class _OpenElements:
    def __init__(self) -> None:
        self.stack = [_Element("", 0, "")]
        self._counts: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.close("p")
            while self.stack[-1].block_tag in _CLOSED_BY.get(tag, ()):
                self.close(self.stack[-1].block_tag)
        if (
            tag not in VOID_TAGS
            and tag not in _WRAPPERS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            _, path, block_tag = self.stack[-1]
            element_bits = _element_path_bits(tag, attributes)
            if element_bits & _CONTAINERS:
                path = _clear_layout_bits(path, element_bits)
            self.stack.append(
                _Element(tag, path | element_bits, tag if tag in _BLOCKS else block_tag)
            )
            self._counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._counts.get(tag) and closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self._counts[closed_tag] -= 1


def parse_leaves(html: str) -> list[Leaf]:
    """Return visible text leaves in document order, decoding character references and treating `<br>` as whitespace."""
    leaves: list[Leaf] = []
    leaf_fragments: list[list[str]] = []
    elements = _OpenElements()
    block = 0
    pending_space = ""
    parts = [None, None, None, *_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))]
    for raw_tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], strict=True
    ):
        if raw_tag:
            tag = raw_tag.lstrip("/").lower()
            if tag == "br":
                text = f" {text}"
            elif raw_tag[0] == "/":
                elements.close(tag)
            else:
                elements.open(tag, attributes)
            block += tag in _BLOCKS
        if not text or (path := elements.stack[-1].path) & _HIDDEN:
            continue
        text = unescape(text)
        link_characters = len(text) if path & _IN_LINK else 0
        path = path & ~_IN_LINK
        # Forms are marked as boilerplate only here, once it is known that they do not wrap the whole page.
        if path & PATH_BITS["form"]:
            path |= PATH_BITS["furniture"]
        if leaves and leaves[-1].block == block and leaves[-1].path == path:
            leaf_fragments[-1].append(pending_space + text)
            leaves[-1].link_characters += link_characters
        elif text.strip():
            leaf_fragments.append([pending_space + text])
            leaves.append(Leaf("", path, block, link_characters))
        # Whitespace-only text does not create a leaf, but still separates adjacent words.
        pending_space = " " if text.isspace() else ""
    for leaf, fragments in zip(leaves, leaf_fragments, strict=True):
        leaf.text = "".join(fragments)
    return leaves


def _clear_layout_bits(path: int, container_bits: int) -> int:
    """Clear page layout bits from the path that a content container inherits.

    A form or `sidebar-layout` element that wraps the page does not make its article boilerplate.
    """
    if container_bits & PATH_BITS["main"] and not path & _NEVER_AROUND_MAIN:
        return path & ~(
            PATH_BITS["furniture"] | PATH_BITS["header"] | PATH_BITS["form"]
        )
    return path if path & _CONTAINERS else path & ~PATH_BITS["form"]


@lru_cache(maxsize=4096)
def _element_path_bits(tag: str, attributes: str) -> int:
    """Return the bits an element adds to its descendants' paths. Inline formatting adds none, so it splits no leaf."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    if tag == "article" or "post" in names.split():
        names = _TOPIC_CLASS_PATTERN.sub("", names)
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_LAYOUT_CLASS_PATTERN.sub("", names))
    }
    bits = _IN_LINK if tag == "a" else 0
    if tag in _BLOCKS:
        bits |= PATH_BITS[tag] | (
            0 if words.isdisjoint(CONTENT_WORDS) else PATH_BITS["content"]
        )
        for word in words:
            bits |= 1 << len(PATH_BITS) + zlib.crc32(word.encode()) % NAME_BUCKETS
    if attrs.get("role") == "main":
        bits |= PATH_BITS["main"]
    if "header" in words:
        bits |= PATH_BITS["header"]
    if tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS):
        bits |= PATH_BITS["furniture"]
    if (
        tag in NON_RENDERED_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        bits |= _HIDDEN
    return bits | LABELLED if LABEL_ATTRIBUTE in attrs else bits


def vectorize_leaves(leaves: Sequence[Leaf]) -> np.ndarray:
    """Return one feature row per leaf: tag path, hashed word frequencies, length, link density and sentence ending."""
    paths = np.array([leaf.path for leaf in leaves], dtype="<u8")
    bits = np.unpackbits(
        paths.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=_PATH_WIDTH,
        bitorder="little",
    )
    words = split_words(pa.array([leaf.text for leaf in leaves], pa.string()))
    buckets = words.rows * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).astype(np.int64)
    counts = np.bincount(buckets, minlength=len(leaves) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    lengths = np.diff(words.offsets)
    link_density = [leaf.link_characters / len(leaf.text) for leaf in leaves]
    ends_sentence = [leaf.text.rstrip()[-1] in ".!?" for leaf in leaves]
    columns = [
        bits,
        counts / np.maximum(lengths, 1)[:, None],
        np.log1p(lengths) / 4,
        link_density,
        ends_sentence,
    ]
    return np.column_stack([np.asarray(column, dtype=np.float32) for column in columns])


def join_leaves(leaves: Iterable[Leaf]) -> str:
    """Join leaves into one line per block, trimming and collapsing whitespace."""
    blocks = (
        "".join(leaf.text for leaf in block)
        for _, block in groupby(leaves, lambda leaf: leaf.block)
    )
    return "\n".join(" ".join(block.split()) for block in blocks)
