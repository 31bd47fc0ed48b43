"""Generate training pages for the labeller without manual annotation.

Labels are inferred from semantic markup where a page uses it. A crawl's few templates would generalize poorly to
other sites, so their text is also rendered into random templates, many of them without any semantic markup.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from html import escape
from random import Random

import numpy as np

from kickstand.llm.html.leaves import (
    PATH_BITS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    LABEL_ATTRIBUTE,
    LABELLED,
    Leaf,
)

# Tag nestings for a text block. The most common is repeated to increase its sampling weight.
_NESTINGS = [
    *[["p"]] * 12,
    *[
        [tag]
        for tag in (
            "h2",
            "h3",
            "h4",
            "h5",
            "h6",
            "div",
            "pre",
            "blockquote",
            "center",
            "address",
        )
    ],
    *[
        ["ul", "li"],
        ["ol", "li"],
        ["ul", "li", "p"],
        ["dl", "dt"],
        ["dl", "dd"],
        ["blockquote", "p"],
        ["section", "p"],
    ],
    *[
        ["table", "tr", "td"],
        ["table", "tr", "th"],
        ["table", "caption"],
        ["figure", "figcaption"],
        ["div", "p"],
    ],
    *[["details", "summary"], ["hgroup", "h2"], ["fieldset", "legend"]],
]
_BOILERPLATE_BLOCKS = ("aside", "footer", "form", "nav", "dialog", "menu")


def infer_labels_from_markup(leaves: Sequence[Leaf]) -> np.ndarray | None:
    """Return a mask of the leaves that the markup identifies as main text, or None if there are none.

    Main text is the non-boilerplate text in the first of these containers that has any: an explicitly labelled
    element, `<article>`, `<main>`, or an element with a content-like name. Within a header, only the `<h1>` counts.
    """
    paths = np.array([leaf.path for leaf in leaves], dtype=np.int64)
    is_boilerplate = (paths & PATH_BITS["furniture"] != 0) | (
        paths & (PATH_BITS["header"] | PATH_BITS["h1"]) == PATH_BITS["header"]
    )
    for container in (
        LABELLED,
        PATH_BITS["article"],
        PATH_BITS["main"],
        PATH_BITS["content"],
    ):
        if (labels := (paths & container != 0) & ~is_boilerplate).any():
            return labels
    return None


class LayoutGenerator:
    """Generate synthetic pages from the given words, labelling the element that holds the main text."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._random = Random(seed)
        self._words = [escape(word) for word in words] or [
            self._name() for _ in range(100)
        ]

    def page(self) -> str:
        rng = self._random
        container = rng.choice(
            ["article", "article", "article", "main", "content", "div", "div"]
        )
        # Unrelated prose can only be distinguished from the article when the article has distinctive markup.
        allow_distractors = container != "div"
        body = self._article(container) if rng.random() < 0.97 else self._furniture()
        if container == "article" and rng.random() < 0.4:
            body = self._element("main", self._surround(body, 1, allow_distractors))
        if container in ("article", "main") and rng.random() < 0.3:
            body = self._element(
                "div",
                self._surround(body, 1, allow_distractors),
                rng.choice(CONTENT_WORDS),
            )
        if LABEL_ATTRIBUTE not in body or rng.random() < 0.1:
            return body
        return self._wrap(
            self._masthead() + self._surround(self._wrap(body), 2, allow_distractors)
        )

    def _masthead(self) -> str:
        parts = [
            self._element("h1", self._text(1, 5)),
            self._links(),
            self._block(),
            self._prose(),
        ]
        content = "".join(self._random.sample(parts, self._random.randint(1, 2)))
        return self._random.choice(
            [
                "",
                "",
                self._element("header", content),
                self._element("div", content, "header"),
            ]
        )

    def _article(self, container: str) -> str:
        rng = self._random
        parts = [self._element("h1", self._text(2, 12))] if rng.random() < 0.7 else []
        if parts and container != "div" and rng.random() < 0.3:
            parts = [
                self._element("header", parts[0] + self._block() * rng.randint(0, 1))
            ]
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            parts.append(self._block())
            if rng.random() < 0.12:
                parts.append(self._furniture())
        content = self._wrap("".join(parts))
        if container == "div" and rng.random() < 0.3:
            return f"<span {LABEL_ATTRIBUTE}>{content if rng.random() < 0.8 else self._prose()}</span>"
        has_content_class = (
            container == "content" or container != "div" and rng.random() < 0.3
        )
        tag = "div" if container == "content" else container
        return self._element(
            tag,
            content,
            rng.choice(CONTENT_WORDS) if has_content_class else "",
            LABEL_ATTRIBUTE,
        )

    def _surround(self, body: str, max_per_side: int, allow_distractors: bool) -> str:
        builders = (
            [self._furniture] * 4 + [self._links] + [self._block] * allow_distractors
        )
        before, after = (
            self._random.choices(builders, k=self._random.randint(0, max_per_side))
            for _ in range(2)
        )
        return "".join(
            [*(build() for build in before), body, *(build() for build in after)]
        )

    def _furniture(self) -> str:
        rng = self._random
        content = rng.choice([self._links, self._prose, self._block, self._comments])()
        if rng.random() < 0.5:
            return self._element(rng.choice(_BOILERPLATE_BLOCKS), content)
        return self._element(
            rng.choice(["div", "div", "section", "ul"]),
            content,
            rng.choice(BOILERPLATE_WORDS),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["article", "div", "li"])
        css_class = self._random.choice(["", "", *CONTENT_WORDS[:2]])
        heading = self._element(self._random.choice(["h1", "h3"]), self._text(1, 6))
        return heading + "".join(
            self._element(tag, self._block(), css_class)
            for _ in range(self._random.randint(1, 3))
        )

    def _links(self) -> str:
        links = [
            f"<a href=/>{self._text(1, 4)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        if self._random.random() < 0.3:
            return self._element("div", " | ".join(links))
        return self._wrap(
            self._element("ul", "".join(f"<li>{link}</li>" for link in links))
        )

    def _block(self) -> str:
        *outer, inner = self._random.choice(_NESTINGS)
        content = "".join(
            self._element(inner, self._prose())
            for _ in range(self._random.randint(1, 1 + len(outer)))
        )
        for tag in reversed(outer):
            content = self._element(tag, content)
        return content

    def _prose(self) -> str:
        random_value = self._random.random()
        if random_value < 0.15:
            return f"{self._text(1, 20)} <a href=/>{self._text(1, 4)}</a> {self._text(2, 20)}"
        if random_value < 0.18:
            return self._text(3, 40) + self._element(
                "span", self._text(1, 6), self._random.choice(BOILERPLATE_WORDS)
            )
        return self._text(1, self._random.choice([4, 20, 60, 200]))

    def _wrap(self, content: str) -> str:
        while self._random.random() < 0.25:
            for tag in self._random.choice(
                [["div"], ["div"], ["section"], ["td", "tr", "table"]]
            ):
                content = self._element(tag, content)
        return content

    def _element(
        self, tag: str, content: str, css_class: str = "", label: str = ""
    ) -> str:
        css_classes = (
            f"{css_class} {self._name()}" if self._random.random() < 0.25 else css_class
        )
        return f'<{tag} class="{css_classes}" {label}>{content}</{tag}>'

    def _name(self) -> str:
        return "x" + self._random.choice(string.ascii_lowercase) * self._random.randint(
            1, 3
        )

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[start : start + self._random.randint(min_words, max_words)]
        )
