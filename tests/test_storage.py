from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from pricewright import schemas
from pricewright.sources import formats, scratch
from pricewright.sources.versioned import VersionedTable, partition_by_month
from tests import shop
from tests.compare import assert_tables_equal

DAY_NOTES_SCHEMA = schemas.record(day=schemas.DATE, note=schemas.TEXT)
JANUARY = date(2024, 1, 31)
MARCH = date(2024, 3, 1)


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    texts = [
        "007",
        "",
        None,
        " pad ",
        "a,b",
        '"q"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "NaN",
        "null",
        "Côte 霧",
    ]
    rows = [(text, text, i / 7) for i, text in enumerate([*texts, "\0"])] + [
        (None, None, None)
    ]
    prices = shop.table(spark, schemas.PRICE_LIST, *rows)
    assert_tables_equal(
        formats.write_csv(prices, str(tmp_path / "prices")), prices, tolerance=0
    )


@pytest.mark.parametrize(
    "content", [None, "", "stock_code,country_top,proposed_price\n"]
)
def test_read_csv_returns_no_rows_for_missing_empty_or_header_only_file(
    spark, tmp_path, content
):
    if content is not None:
        (tmp_path / "prices.csv").write_text(content)
    prices = formats.read_csv(spark, str(tmp_path / "prices.csv"), schemas.PRICE_LIST)
    assert (prices.schema, prices.collect()) == (schemas.PRICE_LIST, [])


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "country_top,stock_code,proposed_price\nUK,A,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        formats.read_csv(
            spark, str(tmp_path / "prices.csv"), schemas.PRICE_LIST
        ).collect()


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    versioned = VersionedTable(
        spark, str(tmp_path), DAY_NOTES_SCHEMA, partition_by_month("day")
    )
    assert versioned.read().collect() == []
    versioned.replace(
        "first",
        shop.table(
            spark, DAY_NOTES_SCHEMA, (JANUARY, "old"), (MARCH, "old"), (None, "undated")
        ),
    )
    return versioned


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    before = table.read()
    for _ in range(2):
        table.merge(
            "second",
            shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, "new")),
            DataFrame.unionByName,
        )
    assert sorted(row.note for row in table.read().collect()) == [
        "new",
        "old",
        "old",
        "undated",
    ]
    replaced_files = set(before.inputFiles()) - set(table.read().inputFiles())
    assert [Path(file).parent.name for file in replaced_files] == ["part=2024-03-01"]
    assert before.count() == 3


def test_merge_can_delete_all_rows_in_partition(spark, table):
    table.merge(
        "second",
        shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, "old")),
        DataFrame.subtract,
    )
    assert {row.day for row in table.read().collect()} == {JANUARY, None}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    incoming = shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, "new"))
    before = table.read()
    failing_col = raise_error("interrupted").cast("string")
    with pytest.raises(Exception, match="interrupted"):
        table.merge(
            "second",
            incoming,
            lambda existing, _: existing.withColumn("note", failing_col),
        )
    assert_tables_equal(table.read(), before)
    table.merge("second", incoming, DataFrame.unionByName)
    assert table.read().count() == 4


def test_merge_cannot_overwrite_concurrent_commit(spark, table):
    def union_with_concurrent_append(existing, incoming):
        table.append("fast", shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, "fast")))
        return existing.unionByName(incoming)

    with pytest.raises(FileExistsError):
        table.merge(
            "slow",
            shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, "slow")),
            union_with_concurrent_append,
        )
    assert {row.note for row in table.read().collect()} == {"old", "undated", "fast"}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.resolve_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_many_loads_keep_journal_entries_small_and_vacuum_old_versions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark, str(tmp_path), DAY_NOTES_SCHEMA, partition_by_month("day")
        )

    open_table().replace(
        "earlier run", shop.table(spark, DAY_NOTES_SCHEMA, (JANUARY, "earlier"))
    )
    (previous_run_dir,), table = tmp_path.glob("data/*"), open_table()
    for i in range(10, 30):
        table.append(f"add {i}", shop.table(spark, DAY_NOTES_SCHEMA, (MARCH, str(i))))
        table.merge(
            f"set {i}",
            shop.table(spark, DAY_NOTES_SCHEMA, (JANUARY, "latest")),
            lambda existing, incoming: incoming,
        )
    assert sorted(row.note for row in open_table().read().collect()) == [
        *map(str, range(10, 30)),
        "latest",
    ]
    # The 20 appends leave two compacted and four uncompacted directories; January retains two readable versions.
    assert len(list(tmp_path.glob("data/*"))) == 6 + 2 + 1 and previous_run_dir.exists()
    assert max(entry.stat().st_size for entry in tmp_path.glob("journal/*.json")) < 600
    assert (
        open_table().has_load("add 10")
        and open_table().has_load("earlier run")
        and not open_table().has_load("add 30")
    )


def test_read_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(ValueError, match="is split by"):
        VersionedTable(spark, table.folder, DAY_NOTES_SCHEMA).read()


def test_workspace_is_deleted_on_context_exit(spark):
    with scratch.workspace(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).parents[1].exists()
