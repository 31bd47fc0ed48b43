import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickstand.llm import queries
from kickstand.llm.definitions import SQL
from tests.compare import assert_matches_sql
from tests.harness import run_concurrently
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

CASES = [(name, corpus) for name in SQL for corpus in ("sample", "awkward")]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write synthetic texts and URLs with nulls, duplicate texts and IDs, and passages at window-size boundaries."""
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(generate_prose(1, num_words) for num_words in (9, 10, 60, 19, 20, 60)),
        "x y " * 40,
    ]
    rows = [
        *enumerate(texts),
        (1, generate_prose(1, 25).upper()),
        (2, texts[2]),
        (None, generate_prose(1, 30)),
    ]
    ids, texts = zip(*rows, strict=True)
    urls = [
        None,
        "example.net/en/",
        "HTTP://A.Example.NET/en/",
        "x://a.net?/",
        "x://a.org/fr/ads",
        "x://a/?XXX+bets",
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "benchmark": {
            "item_id": [9, 10, 10, 11, None],
            "text": [generate_prose(1, 12), *[generate_prose(1, 3)] * 2, None, "x y"],
        },
        "pages": {
            "page_id": ids,
            "url": [urls[i % len(urls)] for i in range(len(ids))],
            "html": texts,
        },
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, awkward_corpus):
    def check_case(case):
        query_name, corpus = case
        data_dir = sample_dir if corpus == "sample" else awkward_corpus
        assert_matches_sql(
            getattr(queries, query_name)(spark, data_dir), SQL[query_name], data_dir
        )

    return run_concurrently(check_case, CASES)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
