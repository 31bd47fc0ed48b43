import re
from random import Random

from kickstand.llm import queries
from kickstand.llm.url_filters import (
    SPAM_PATTERNS,
    index_rules,
    classify_urls,
    build_rule_table,
)
from kickstand.operators.frames import create_small_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.harness import run_and_record_plans
from tests.llm.samples import make_pages_df, read_rows

# Synthetic URLs, many of them intentionally malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://planet/",
        "http://a.net?x=/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://example.net/en",
    ),
    *(
        "http://a.net:80/",
        "http://a.org/fr/casino",
        "http://a.com/?u=http://example.com/de/",
        "http://É.net/\n#x/",
    ),
    *(
        "http://a.com/x.net/",
        "http://examplexnet/",
        "http://a.com/roads",
        "http://a.com/?ADS",
        "http://a.com/#ads",
    ),
    "http://" + "a." * 50_000 + "net/" + "b" * 100_000,
]


def apply_reference_url_filter(page_id, url, site_rules, pattern_rules) -> tuple:
    """Classify a URL by checking every rule, as a brute-force reference implementation."""

    def ascii_lower(text: str) -> str:
        return text.encode().lower().decode()

    def select_best_rule(matches: list, verdicts: dict):
        return max(
            matches, key=lambda rule: (len(rule), verdicts[rule], rule), default=None
        )

    def matches_site(rule: str) -> bool:
        domain, slash, prefix = rule.partition("/")
        return f".{host}".endswith(f".{ascii_lower(domain)}") and path.startswith(
            slash + prefix
        )

    def to_regex(rule: str) -> str:
        return "".join(
            {"*": ".*", "^": r"([^a-z0-9]|\A|\Z)"}.get(char, re.escape(char))
            for char in ascii_lower(rule)
        )

    address = (url or "").partition("://")[2].partition("#")[0]
    host, slash, path = address.partition("?")[0].partition("/")
    host, path = ascii_lower(host), slash + path
    site = select_best_rule(list(filter(matches_site, site_rules)), site_rules)
    pattern = select_best_rule(
        [
            rule
            for rule in pattern_rules
            if re.search(to_regex(rule), ascii_lower(address), re.DOTALL)
        ],
        pattern_rules,
    )
    return (
        page_id,
        host,
        path,
        site,
        site_rules.get(site) or pattern_rules.get(pattern) or "allow",
        pattern,
    )


def test_sample_pages_match_reference_without_python_udfs(spark, sample_dir):
    rows = read_rows(sample_dir, "pages", "page_id", "url")
    result_df, plans = run_and_record_plans(
        lambda: queries.url_verdicts(spark, sample_dir)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        apply_reference_url_filter(*row, queries.SITE_RULES, SPAM_PATTERNS)
        for row in rows
    )
    assert not [plan for plan in plans if "Python" in plan or "Arrow" in plan]


def test_handles_edge_case_rows_and_ignores_invalid_rules(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (5, EDGE_CASE_URLS[5]),
        (None, EDGE_CASE_URLS[5]),
    ]
    rules_df = build_rule_table(
        spark,
        {**queries.SITE_RULES, "": "block", None: "block", "com/": None, "a.com/": "?"},
        SPAM_PATTERNS,
    )
    result_df = classify_urls(
        make_pages_df(spark, [(*row, None) for row in rows]), rules_df.union(rules_df)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        apply_reference_url_filter(*row, queries.SITE_RULES, SPAM_PATTERNS)
        for row in rows
    )


def test_indexed_lookup_matches_reference_for_large_rule_set(spark, no_broadcasts):
    rng = Random(1)

    def make_random_string(extra_parts: list[str], max_parts: int) -> str:
        return "".join(
            rng.choices(
                ["a", "b", "ab", "B", ".", ".", "/", "/", "-", *extra_parts],
                k=rng.randint(2, max_parts),
            )
        )

    site_rules = {
        make_random_string(["+"], 5): rng.choice(["allow", "block"]) for _ in range(300)
    }
    pattern_rules = {
        make_random_string(["*", "^", "?", "\\"], 6): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    rows = list(
        enumerate(
            [
                *(
                    "x://" + make_random_string(["?", "\\", "+"], 10)
                    for _ in range(500)
                ),
                *["x://a.b/ab"] * 500,
            ]
        )
    )
    result_df = classify_urls(
        make_pages_df(spark, [(*row, None) for row in rows]),
        build_rule_table(spark, site_rules, pattern_rules),
    )
    expected = {
        url: apply_reference_url_filter(None, url, site_rules, pattern_rules)[1:]
        for url in {url for _, url in rows}
    }
    assert collect_sorted_rows(result_df) == [
        (page_id, *expected[url]) for page_id, url in rows
    ]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = create_small_df(
        spark,
        [[token] for token in ["net"] * 3 + ["example"] * 2 + ["en"]],
        "token string",
    )
    rules_df = build_rule_table(
        spark,
        {"example.net/en/": "allow", "example.net/en": "allow"},
        {"ad*net": "block"},
    )
    assert collect_sorted_rows(
        index_rules(rules_df, tokens_df).select("rule", "token")
    ) == [
        ("ad*net", ""),
        ("example.net/en", "example"),
        ("example.net/en/", "en"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, queries.SITE_RULES, {})
        ).collect()
        == []
    )
    result_df = classify_urls(
        make_pages_df(spark, [(1, "http://a/b", None)]),
        build_rule_table(spark, {}, {}),
        default="block",
    )
    assert collect_sorted_rows(result_df) == [(1, "a", "/b", None, "block", None)]
