from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kickstand.operators.frames import EmptyInputError, create_small_df
from kickstand.sources import csv_files, documents, scratch
from kickstand.sources.files import StoragePath
from kickstand.sources.tables import PartitionedTable
from tests.compare import collect_sorted_rows
from tests.harness import get_file_mtimes, run_and_record_plans, stopped_at
from tests.rows import table

# Synthetic strings that are often corrupted by a CSV round trip.
EDGE_CASE_TEXTS = [None, "", " ", " a ", "\\N", "null", "a\r\nb", "\r", "\n"]
EDGE_CASE_TEXTS += ["a\\", '\\"', '""', "#x", "007", "я,🛴", "\t"]


def test_csv_round_trip_preserves_strings_ids_and_microseconds(spark, tmp_path):
    timestamp = datetime(2024, 10, 6, 2, 30, 0, 1)
    rows = [
        (text, n, 2**53 + n, timestamp, "2024-01-02", 0.1, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_df(
        spark,
        rows,
        "a string, n bigint, id bigint, at timestamp_ntz, label string, x double, z string",
    )
    assert csv_files.write_csv_if_not_empty(df, f"{tmp_path}/out")
    reloaded_df = csv_files.read_csv_inferred(
        spark, f"{tmp_path}/out", timestamps=["at"]
    )
    assert (reloaded_df.dtypes, collect_sorted_rows(reloaded_df)) == (
        df.dtypes,
        collect_sorted_rows(df),
    )
    with pytest.raises(ValueError, match="no columns named"):
        csv_files.read_csv_inferred(spark, f"{tmp_path}/out", timestamps=["when"])


def test_skips_csv_write_for_empty_dataframe(spark, tmp_path):
    assert not csv_files.write_csv_if_not_empty(spark.range(0), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_line_numbers_are_sequential_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 7)
    csv_files.write_csv(
        spark.range(1, 101, numPartitions=3).withColumn("text", F.lit("a\nb")),
        f"{tmp_path}/out",
    )
    numbered_df = csv_files.read_csv_numbered(
        spark, f"{tmp_path}/out", "id bigint, text string"
    )
    assert collect_sorted_rows(numbered_df) == [
        (line, line, "a\nb") for line in range(1, 101)
    ]


class TestPartitionedTable:
    SCHEMA = "key int, value string, part string"
    STORED = [(1, "old", "a"), (2, "old", "b"), (3, "old", "c")]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        partitioned_table = PartitionedTable(spark, str(tmp_path), self.SCHEMA, "part")
        partitioned_table.append(create_small_df(spark, self.STORED, self.SCHEMA))
        return partitioned_table

    def test_is_readable_as_plain_parquet(self, spark, stored, tmp_path):
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == self.STORED

    def test_edge_case_partition_values_round_trip(self, spark, stored):
        values = ["", " x ", "1/2=3%", "*", "{a,b}", "2024-01-02"]
        stored.append(
            create_small_df(spark, [(9, "odd", value) for value in values], self.SCHEMA)
        )
        assert stored.partitions() == {"a", "b", "c", *values}
        assert collect_sorted_rows(stored.read(values)) == [
            (9, "odd", value) for value in sorted(values)
        ]

    def test_merge_rewrites_only_changed_partitions(self, spark, stored, tmp_path):
        original_mtimes = get_file_mtimes(tmp_path / "part=c")
        changes_df = create_small_df(
            spark, [(1, "new", "a"), (None, "new", "a"), (2, "drop", "b")], self.SCHEMA
        )
        for _ in range(2):
            assert stored.merge(
                changes_df, ["key"], delete_where=F.col("value") == "drop"
            ) == ["a", "b"]
            assert collect_sorted_rows(stored.read()) == [
                (None, "new", "a"),
                (1, "new", "a"),
                (3, "old", "c"),
            ]
        assert get_file_mtimes(tmp_path / "part=c") == original_mtimes

    def test_insert_missing_does_not_rewrite_existing_files(
        self, spark, stored, tmp_path
    ):
        original_mtimes = get_file_mtimes(tmp_path)
        stored.insert_missing(
            create_small_df(spark, [(1, "again", "a"), (4, "new", "a")], self.SCHEMA),
            ["key"],
        )
        assert collect_sorted_rows(stored.read()) == [*self.STORED, (4, "new", "a")]
        assert original_mtimes.items() < get_file_mtimes(tmp_path).items()

    def test_interrupted_staging_leaves_table_unchanged(self, spark, stored):
        with stopped_at(StoragePath, "write"):
            stored.append(create_small_df(spark, [(4, "new", "d")], self.SCHEMA))
        stored.recover()
        assert (stored.partitions(), collect_sorted_rows(stored.read())) == (
            {"a", "b", "c"},
            self.STORED,
        )

    @pytest.mark.parametrize("move", range(1, 6))
    def test_interrupted_append_is_atomic_and_retryable(
        self, spark, stored, tmp_path, move
    ):
        new_rows = [(4, "new", "a"), (5, "new", "d"), (6, "new", "e")]
        with stopped_at(StoragePath, "move_to", call=move):
            stored.append(create_small_df(spark, new_rows, self.SCHEMA))
        reopened_table = PartitionedTable(spark, str(tmp_path), self.SCHEMA, "part")
        assert (
            reopened_table.partitions(),
            collect_sorted_rows(reopened_table.read()),
        ) == ({"a", "b", "c"}, self.STORED)
        reopened_table.append(create_small_df(spark, new_rows, self.SCHEMA))
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path)))
            == self.STORED + new_rows
        )

    @pytest.mark.parametrize("move", range(2, 8))
    def test_replace_is_atomic_even_if_rollback_is_interrupted(
        self, spark, stored, tmp_path, move
    ):
        with stopped_at(StoragePath, "move_to", call=move):
            stored.replace(
                create_small_df(spark, [(1, "new", "a"), (4, "new", "d")], self.SCHEMA),
                ["a", "b"],
            )
        assert (stored.partitions(), collect_sorted_rows(stored.read())) == (
            {"a", "b", "c"},
            self.STORED,
        )
        with stopped_at(StoragePath, "move_to", call=2):
            stored.recover()
        assert (stored.partitions(), collect_sorted_rows(stored.read())) == (
            {"a", "b", "c"},
            self.STORED,
        )
        stored.recover()
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == self.STORED

    def test_replace_writes_once_and_deletes_only_its_own_files(
        self, spark, stored, tmp_path
    ):
        replacement_df = create_small_df(spark, [(1, "new", "a")], self.SCHEMA)
        _, (*write_plans, _) = run_and_record_plans(
            lambda: stored.replace(replacement_df) or replacement_df
        )
        assert len(write_plans) == 1 and not (tmp_path / "_replaced").exists()
        PartitionedTable(spark, str(tmp_path), self.SCHEMA, "part").replace(
            replacement_df
        )
        assert len(list(tmp_path.glob("_replaced/*/part=a/part-*"))) == 1

    def test_supports_date_partitions(self, spark, tmp_path):
        partitioned_table = PartitionedTable(
            spark, str(tmp_path), "day date, n int", "day"
        )
        assert collect_sorted_rows(partitioned_table.read()) == []
        partitioned_table.append(
            create_small_df(
                spark,
                [(date(2024, 1, 2), 1), (date(2024, 1, 3), 2)],
                partitioned_table.schema,
            )
        )
        assert collect_sorted_rows(
            partitioned_table.read([date(2024, 1, 3), date(2024, 1, 4)])
        ) == [(date(2024, 1, 3), 2)]


def test_scratch_dir_is_created_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_dir = Path(scratch.create_scratch_path(spark, "kept")).parent
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_path(spark, "rows")).parent
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_new_folder_raises_if_folder_exists(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        StoragePath(spark, str(tmp_path)).new_folder("theirs")


def test_load_tax_ids_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        documents.load_tax_ids(table(spark, "vendor_docs", []), str(tmp_path))


def test_reads_documents_from_json_lines(spark, tmp_path):
    (tmp_path / "vendors.json").write_text(
        '{"_id": {"$oid": "a1"}}\n\n{"_id": {"$oid": "b2"}, "Na\n'
    )
    assert collect_sorted_rows(
        documents.read_document_lines(spark, str(tmp_path)).select("doc_id")
    ) == [(None,), ("a1",)]
