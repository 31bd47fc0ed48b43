import html
import re

import numpy as np
import pytest

from kickstand.llm import queries
from kickstand.llm.html.extraction import (
    extract_main_text,
    fit_labeller,
    fit_labeller_on_sample,
    extract_text_batch,
)
from kickstand.llm.html.labeller import Labeller
from kickstand.llm.html.leaves import join_leaves, parse_leaves
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import make_pages_df, read_rows

# Synthetic test pages with layouts that do not appear in the sample corpus.
FIRST_PARAGRAPH = "The river rose for three days and covered the lower fields, which had just been sown with barley."
SECOND_PARAGRAPH = "By the end of the week the water had gone, and the farmers began to count what they had lost."
UNRELATED_PARAGRAPH = "This is a long sentence that reads like an article, although it has nothing to do with this one at all."
ARTICLE = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport and games</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article></main><aside><p>{UNRELATED_PARAGRAPH}</p></aside>",
    f"<div class='cookie-notice'><p>{UNRELATED_PARAGRAPH}</p><button>OK</button></div><div id=content>{ARTICLE}</div>",
    f"<article>{ARTICLE}<section id=comments><h2>Comments</h2><article><p>{UNRELATED_PARAGRAPH}</p></article></section></article>",
    f"<article><h1>High water</h1><p>{FIRST_PARAGRAPH}<div class=adSlot>{UNRELATED_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}<form>Mail <input></form>",
    f"<body class=has-sidebar><div class='with-sidebar'><main>{ARTICLE}</main><div class=sidebar>{UNRELATED_PARAGRAPH}</div></div>",
    f"<div>{MENU}</div><div>{ARTICLE}</div><div><a href=/a>About</a> | <a href=/c>Contact</a></div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}</table><footer>{UNRELATED_PARAGRAPH}",
    f"<div><p>{UNRELATED_PARAGRAPH}</p></div><article>{ARTICLE}</article><div class=xyz><p>{UNRELATED_PARAGRAPH}</p></div>",
    f"<nav>{MENU}</nav><article><header><h1>High water</h1></header><p>{FIRST_PARAGRAPH}</p><ul><li>{SECOND_PARAGRAPH}</ul></article>",
    ARTICLE,
    f"<form id=page><nav>{MENU}</nav><div id=content>{ARTICLE}</div><footer>{UNRELATED_PARAGRAPH}</footer></form>",
    f"<div class=content-sidebar-wrap><main>{ARTICLE}</main><aside>{UNRELATED_PARAGRAPH}</aside></div>",
    f"<div class=sidebar-layout><div role='main'>{ARTICLE}</div><aside>{UNRELATED_PARAGRAPH}</aside></div>",
    f"<nav>{MENU}</nav><article class='post category-social tag-ads'>{ARTICLE}</article>",
    f"<article>{ARTICLE}<form><div class=entry><p>{UNRELATED_PARAGRAPH}</p></div></form></article>",
    f"<main>{ARTICLE}</main><dialog><main><p>{UNRELATED_PARAGRAPH}</p></main></dialog><div class=category-menu><p>{UNRELATED_PARAGRAPH}</p></div>",
]


@pytest.fixture(scope="module")
def labeller(sample_dir):
    return fit_labeller_on_sample(
        [page for (page,) in read_rows(sample_dir, "pages", "html")][:200]
    )


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = str(data_root / "sf0.1")
    articles = [
        (page_id, url, extract_article(page))
        for page_id, url, page in read_rows(data_dir, "pages", "page_id", "url", "html")
    ]
    assert collect_sorted_rows(queries.html_main_text(spark, data_dir)) == sorted(
        (*row, len(row[2])) for row in articles
    )


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_text_from_unseen_layouts(labeller, page):
    assert extract_text_batch([page], labeller) == [
        f"High water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_block_classification_depends_on_subsequent_content(labeller):
    page_without_article = f"<div><p>{UNRELATED_PARAGRAPH}</p></div><nav>{MENU}</nav>"
    assert [
        UNRELATED_PARAGRAPH in text
        for text in extract_text_batch(
            [
                page_without_article,
                f"{page_without_article}<article>{ARTICLE}</article>",
            ],
            labeller,
        )
    ] == [True, False]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a<b>b</b> <i>c</i><br>d\n\t e<p>f", "ab c d e\nf"),
        (
            "&lt;p&gt; &amp;amp; &copy &#x1F6F4;&nbsp;x &nope; 1 < 2",
            "<p> &amp; © 🛴 x &nope; 1 < 2",
        ),
        (
            "<!DOCTYPE html><title>t</title><SCRIPT>a='</p>'</SCRIPT ><style>p{}</style><!-- <p>c -->x<!-- open",
            "x",
        ),
        (
            "<p title='a>b' hidden>h</p><p style='display: none'>h<p class=\"x>y\">v<svg><text>s</text></svg><svg/>w",
            "vw",
        ),
        ("</div></p>x<div><div>y</div>z<script>never closed", "x\ny\nz"),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, "deep"),
        (
            "<video>no player</video><p style='DISPLAY:NONE'>h<p style='visibility: hidden'>h<p>v",
            "v",
        ),
    ],
    ids=[
        "inline",
        "references",
        "invisible",
        "attributes",
        "unbalanced",
        "deep",
        "unshown",
    ],
)
def test_parsed_text_matches_browser_rendering(markup, text):
    assert join_leaves(parse_leaves(markup)) == text


def test_handles_edge_case_rows(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article>{f'<p>{FIRST_PARAGRAPH}</p>' * 25_000}</article><footer>{UNRELATED_PARAGRAPH}</footer>"
    short_row = (3, "u", "<article><p>🛴 é</article>")
    rows = [
        (1, None, None),
        (2, "u", ""),
        short_row,
        short_row,
        (None, "u", f"<nav>{MENU}</nav>"),
        (4, "u", long_page),
    ]
    texts = ["", "", "🛴 é", "🛴 é", "", "\n".join([FIRST_PARAGRAPH] * 25_000)]
    expected = [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, texts, strict=True)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows), labeller)
    ) == sort_rows(expected)
    assert extract_text_batch(["", " "], labeller) == ["", ""]


def test_fit_on_empty_input_returns_usable_labeller(spark):
    labeller = fit_labeller(make_pages_df(spark, []))
    assert extract_main_text(make_pages_df(spark, []), labeller).collect() == []
    assert extract_text_batch(LAYOUTS[:1], labeller) == [
        f"High water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = Labeller(
        *(
            param.astype(float)
            for param in Labeller.untrained(3, rng, embedded=4, hidden=2)
        )
    )
    vectors = rng.normal(size=(8, 3))
    lengths = [2, 0, 5, 1]
    labels = rng.integers(2, size=8)

    def compute_loss() -> float:
        logits = model.logits(vectors, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    baseline_loss = compute_loss()
    for param, grad in zip(
        model, model.gradient(vectors, lengths, labels), strict=True
    ):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )
            param[index] -= 1e-7
