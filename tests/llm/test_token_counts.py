import pytest
from tokenizers import Tokenizer

from kickstand.llm import queries, token_counts
from kickstand.llm.corpus import resolve_tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_prose,
    read_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def compiled(path):
    return token_counts.CompiledTokenizer(path.read_text(encoding="utf-8"))


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, sample_dir, library_counts
):
    doc_ids, texts = zip(
        *sorted(read_rows(sample_dir, "documents", "doc_id", "text")), strict=True
    )
    rows = zip(doc_ids, texts, library_counts(texts), strict=True)
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in rows
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected


def test_edge_case_counts_match_reference_tokenizer(compiled, library_counts):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(4000)]
    assert compiled.count(texts).tolist() == library_counts(texts)


def test_counts_match_reference_tokenizer_across_unicode_scripts(
    compiled, library_counts
):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, 0x13000),
        *range(0x16000, 0x1FC00),
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}." for code_point in code_points[start : start + 16]
        )
        for start in range(0, len(code_points), 16)
    ]
    assert compiled.count(texts).tolist() == library_counts(texts)


def test_transition_cache_eviction_does_not_change_counts(
    compiled, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 7)
    texts = ["unbelievablyextraordinarily zzzzzzzzzzzzzq", *generate_fuzz_texts(200)]
    assert compiled.count(texts).tolist() == library_counts(texts)


def test_chunked_scanning_does_not_change_counts(compiled, library_counts, monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 5)
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(1000)]
    assert compiled.count(texts).tolist() == library_counts(texts)


def test_handles_edge_case_rows(spark, path, library_counts):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "no id"),
        (4, generate_prose(1, 1000) * 400),
        (5, "after"),
    ]
    byte_sizes = [len((text or "").encode()) for _, text in rows]
    counts = library_counts(text for _, text in rows)
    expected = zip((doc_id for doc_id, _ in rows), byte_sizes, counts, strict=True)
    assert collect_sorted_rows(
        token_counts.count_tokens(documents(spark, rows).coalesce(1), path)
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(token_counts.count_tokens(documents(spark, {}), path)) == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        token_counts.CompiledTokenizer(
            resolve_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
        )
