import pytest
from pyspark.errors import AnalysisException

from kickstand.llm import queries
from kickstand.llm.cli import main
from kickstand.llm.corpus import resolve_tokenizer_path
from kickstand.llm.warc import CorruptArchiveError
from kickstand.operators.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.samples import documents, make_pages_df, generate_prose


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, target, *options):
        main(
            [command, *map(str, [tmp_path / source, tmp_path / target, *options])],
            spark,
        )
        return spark.read.parquet(str(tmp_path / target))

    return run_command


def test_document_commands_clean_encode_and_decode_end_to_end(spark, run, tmp_path):
    original = generate_prose(1, 30)
    other = generate_prose(2, 30)
    contaminated = generate_prose(3, 30)
    docs_df = documents(
        spark,
        {
            1: original,
            2: original.upper(),
            3: f"{other} {generate_prose(1, 5)}",
            4: contaminated,
        },
    )
    docs_df.write.parquet(str(tmp_path / "raw"))
    benchmark_df = create_small_df(
        spark,
        [(1, f"{generate_prose(3, 4)} {generate_prose(4, 20)}")],
        "item_id bigint, text string",
    )
    benchmark_df.write.parquet(str(tmp_path / "items"))
    model_path = resolve_tokenizer_path(queries.PIECE_MODEL)

    run("drop-near-copies", "raw", "distinct")
    run("cut-repeats", "distinct", "cut", "--min-words", 5)
    run(
        "decontaminate",
        "cut",
        "clean",
        "--benchmark",
        tmp_path / "items",
        "--window-words",
        4,
    )
    run("encode", "clean", "ids", "--model", model_path)
    assert collect_sorted_rows(
        run("decode", "ids", "texts", "--model", model_path)
    ) == [(1, original), (3, other)]


def test_archive_commands_round_trip_pages_and_reject_invalid_input(
    spark, run, tmp_path
):
    def run_archive_command(command, source, target):
        main([command, str(tmp_path / source), str(tmp_path / target)], spark)

    make_pages_df(
        spark, [(1, "a", "same"), (2, "b", "same"), (3, "c", "own")]
    ).write.parquet(str(tmp_path / "pages"))
    run_archive_command("write-archives", "pages", "whole")
    with pytest.raises(FileNotFoundError, match="normalise-archives"):
        run("read-archives", "whole", "records")
    run_archive_command("normalise-archives", "whole", "splittable")
    records_df = run("read-archives", "splittable", "records").select(
        "url", "record_type", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        ("a", "revisit", b"same"),
        ("b", "response", b"same"),
        ("c", "response", b"own"),
    ]

    # Add an intentionally corrupt archive.
    (tmp_path / "whole" / "broken.warc.gz").write_bytes(b"no gzip")
    with pytest.raises(CorruptArchiveError, match="broken.warc.gz"):
        run_archive_command("normalise-archives", "whole", "again")


def test_url_command_reads_rules_file_and_does_not_overwrite_output(
    spark, run, tmp_path
):
    make_pages_df(
        spark, [(1, "http://a.example/x", ""), (2, "http://b.example/", "")]
    ).write.parquet(str(tmp_path / "pages"))
    (tmp_path / "rules.csv").write_text("verdict,kind,rule\nallow,site,a.example/\n")
    options = ["--rules", tmp_path / "rules.csv", "--default", "block"]

    verdicts_df = run("judge-urls", "pages", "judged", *options)
    with pytest.raises(AnalysisException, match="already exists"):
        run("judge-urls", "pages", "judged", *options)
    assert collect_sorted_rows(verdicts_df.select("page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]
