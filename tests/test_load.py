"""Tests for exactly-once loading of landing files into bronze and silver, including crash recovery."""

from __future__ import annotations

import hashlib
from datetime import date
from random import Random

import pyarrow as pa
import pytest

from tests.builders import (
    get_compression_codecs,
    customer,
    data_files,
    item,
    write_landing_file,
    local,
    make_changelog,
    order,
    product,
    corrupt_files,
    values,
)
from tests.comparison import assert_matches_sql
from varve import Feed, Lake, Table
from varve.cli import main
from varve.frames import create_small_df
from varve.lake import MergeRulesChangedError
from varve.operators.merge import BatchRejectedError
from varve.plans import load
from varve.plans.bootstrap import unpack_logs
from varve.plans.ingest import ingest, ingest_archive
from varve.plans.load import load_day, load_days
from varve.plans.rebuild import rebuild_silver
from varve.queries.loads import BRONZE_FILES_SQL, ingest_ledger
from varve.session import settings_applied
from varve.shop import ENTITIES_WITH_PARTITION_MOVES, ORDERS
from varve.sources.checksums import compute_file_checksums
from varve.sources.ledger import FileLedger


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def md5(path) -> str:
    return hashlib.md5(path.read_bytes()).hexdigest()


def test_ingest_stores_raw_rows_from_every_file_with_lineage(lake):
    rows = [order(1), order(1), order(2, "Delivered ")]
    files = [
        write_landing_file(lake, "orders", "2025-01-10", rows, f"data_{n}.parquet")
        for n in (0, 1)
    ]
    files.append(write_landing_file(lake, "customers", "2025-01-10", [customer(1)]))

    result = ingest(lake)

    assert result.files == {"orders": 2, "customers": 1}
    assert result.rows == {"orders": 6, "customers": 1}
    orders_df = lake.bronze("orders").read()
    assert values(
        orders_df.distinct().filter("order_id = 2"), "_source_file", "_batch_id"
    ) == [
        ("orders/arrival_day=2025-01-10/data_0.parquet", "b20250110"),
        ("orders/arrival_day=2025-01-10/data_1.parquet", "b20250110"),
    ]
    customers_df = lake.bronze("customers").read()
    assert (
        len({*values(orders_df, "_ingested_at"), *values(customers_df, "_ingested_at")})
        == 1
    )
    assert get_compression_codecs(lake.bronze("orders").path) == {"ZSTD"}
    assert values(lake.ledger.read(), "file_md5") == sorted(map(md5, files))


def test_rerun_is_noop_even_if_ingested_file_changed(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_day(lake, date(2025, 1, 10))
    write_landing_file(lake, "orders", "2025-01-10", [order(2)])
    files_before = data_files(lake.folder)

    report = load_day(lake, date(2025, 1, 10))

    assert (report.files, report.bronze_rows, report.partitions_written) == (0, 0, 0)
    assert data_files(lake.folder) == files_before


def test_load_day_reads_only_new_files_for_that_day(lake):
    ingested_file = write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_days(lake)
    bronze_files = data_files(lake.bronze("orders").path)
    other_day_file = write_landing_file(lake, "orders", "2025-01-11", [order(3)])
    partial_upload = write_landing_file(
        lake, "orders", "2025-01-10", [order(4)], "_data_2.parquet"
    )
    for path in (ingested_file, other_day_file, partial_upload):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    write_landing_file(lake, "orders", "2025-01-10", [order(2)], "data_1.parquet")

    assert load_day(lake, date(2025, 1, 10)).bronze_rows == 1
    assert values(lake.log("orders"), "order_id") == [1, 2]
    assert data_files(lake.bronze("orders").path) > bronze_files


def test_file_name_breaks_ties_regardless_of_ingestion_order(lake):
    for index in (1, 0):
        write_landing_file(
            lake,
            "orders",
            "2025-01-10",
            [order(1, cents=index)],
            f"data_{index}.parquet",
        )
        load_days(lake)
    assert values(lake.current("orders"), "total_cents") == [1]


def test_empty_and_unusually_named_files_are_ingested_once(lake):
    file_names = ["a b+c%20é.parquet", "part[1]{x,y}.parquet", "007"]
    files = [
        write_landing_file(lake, "orders", "2025-01-10", [order(1)], name)
        for name in file_names
    ]
    files.append(write_landing_file(lake, "customers", "2025-01-11", []))

    assert load_days(lake).files == 4
    assert load_days(lake).files == 0
    assert values(lake.log("orders"), "file_name") == sorted(file_names)
    assert values(lake.ledger.read(), "file_md5") == sorted(map(md5, files))


def test_unpacking_archive_restores_original_files(lake):
    file_names = ["data_0.parquet", "a b%=[1].parquet"]
    changelog_df = make_changelog(
        lake.spark, [order(n, file_name=name) for n, name in enumerate(file_names)]
    )
    for _ in range(2):
        lake.landing.unpack("orders", changelog_df)
    assert sorted(path.name for path in data_files(lake.landing.path)) == sorted(
        file_names
    )
    assert sorted(lake.landing.log(lake.entities["orders"]).collect()) == sorted(
        changelog_df.collect()
    )


def test_load_skips_files_already_ingested_from_archive(lake):
    ingest_archive(lake, {"orders": make_changelog(lake.spark, [order(1)])})
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    write_landing_file(lake, "orders", "2025-01-10", [order(2)], "data_1.parquet")
    load_days(lake)
    assert values(lake.log("orders"), "order_id") == [1, 2]
    assert values(lake.current("orders"), "order_id") == [1, 2]


def test_new_column_in_landing_file_propagates_to_silver(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    write_landing_file(
        lake, "orders", "2025-01-11", [order(2, remark="gift")], remark=pa.string()
    )
    load_days(lake)
    assert values(lake.current("orders"), "order_id", "remark") == [
        (1, None),
        (2, "gift"),
    ]


def test_null_partition_key_blocks_batch_until_screening_is_enabled(lake, capsys):
    write_landing_file(lake, "orders", "2025-01-10", [order(1), order(2, placed=None)])
    assert main(["load", "--lake", lake.folder]) == 1
    assert "have no order_month" in capsys.readouterr().err

    for job in ("load", "rebuild"):
        assert main([job, "--lake", lake.folder, "--screen"]) == 0
        assert values(lake.current("orders"), "order_id") == [1]
    assert values(lake.log("orders"), "order_id") == [1, 2]


def test_load_command_fails_when_lake_does_not_exist(lake, capsys):
    with pytest.raises(SystemExit):
        main(["load", "--lake", lake.folder])
    assert "there is no lake" in capsys.readouterr().err


def test_ingested_changelogs_match_source_feed(spark, awkward_dir, lake):
    feed = Feed(spark, awkward_dir)
    unpack_logs(feed.logs(), lake.landing)
    ingest(lake)
    for entity, changelog_df in lake.logs().items():
        assert_matches_sql(changelog_df, f"SELECT * FROM landed_{entity}", awkward_dir)


def test_backfill_splits_batches_by_size_and_reports_metrics(lake):
    sizes = [
        write_landing_file(lake, "orders", f"2025-01-1{n}", [order(n)]).stat().st_size
        for n in range(3)
    ]
    summary = load_days(lake, batch_bytes=sizes[0] + sizes[1]).summary()
    durations = summary.pop("seconds")
    assert summary == dict(
        days=3, batches=2, files=3, bronze_rows=3, partitions_written=2
    )
    assert durations["bronze"] > 0 and durations["silver"] > 0


CRASH_POINTS = {
    "before the ledger": (FileLedger, "append"),
    "before the merge": (load, "merge"),
    "before the receipt": (Table, "_sign"),
    "before the note": (load, "_note_merged"),
}


@pytest.mark.parametrize("step", CRASH_POINTS)
def test_load_recovers_from_crash_without_data_loss_or_duplication(
    lake, monkeypatch, step
):
    write_landing_file(lake, "orders", "2025-01-10", [order(1), order(1)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*CRASH_POINTS[step], stop)
        load_days(lake)
    assert values(lake.log("orders"), "order_id") == [1, 1]

    write_landing_file(lake, "orders", "2025-01-10", [order(2)], "data_1.parquet")
    write_landing_file(lake, "orders", "2025-01-11", [order(3)])
    reopened_lake = Lake(lake.spark, lake.folder)
    load_day(reopened_lake, date(2025, 1, 11))
    load_days(reopened_lake)

    assert values(lake.log("orders"), "order_id") == [1, 1, 2, 3]
    assert values(lake.current("orders"), "order_id") == [1, 2, 3]
    assert lake.ledger.read().count() == 3


def test_partition_lost_during_swap_is_restored_from_bronze(
    lake, monkeypatch, tmp_path
):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_days(lake)
    write_landing_file(lake, "orders", "2025-01-11", [order(2)])
    ingest(lake)

    def crash_during_swap(table, *_):
        (local(table.path) / "order_month=2025-01").rename(tmp_path / "lost")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "write", crash_during_swap)
        load_days(lake)
    load_days(lake)

    assert values(lake.current("orders"), "order_id") == [1, 2]


def test_inherited_manifest_matches_by_path_only_and_is_imported_once(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    duplicate_file = write_landing_file(
        lake, "orders", "2025-01-10", [order(1)], "copy.parquet"
    )
    manifest_rows = [
        ("orders/arrival_day=2025-01-10/data_0.parquet", "0" * 32),
        ("gone.parquet", "1" * 32),
    ]
    for _ in range(2):
        lake.ledger.inherit(
            create_small_df(
                lake.spark, manifest_rows, "source_file string, file_md5 string"
            )
        )
        load_days(lake)

    assert values(lake.log("orders"), "file_name") == ["copy.parquet"]
    assert values(lake.ledger.read(), "inherited", "file_md5") == [
        (False, md5(duplicate_file)),
        (True, "0" * 32),
        (True, "1" * 32),
    ]


def test_ledger_query_lists_inherited_and_new_files(spark, awkward_dir):
    ledger_df = ingest_ledger(spark, awkward_dir)
    expected_sql = f"""
        SELECT source_file, file_md5 IS NOT NULL AS inherited, entity IS NOT NULL AS still_landed
        FROM ingest_manifest FULL JOIN ({BRONZE_FILES_SQL}) USING (source_file)"""
    assert_matches_sql(ledger_df.drop("file_md5"), expected_sql, awkward_dir)
    assert (
        ledger_df.filter("file_md5 RLIKE '^[0-9a-f]{32}$'").count() == ledger_df.count()
    )


def test_checksums_use_session_filesystem_for_any_file_size_or_name(spark, tmp_path):
    contents = {
        "large one": Random(1).randbytes(20 * 2**20),
        "ends in a separator.parquet": b"PAR1\x15\x15\r\n\xff\x15",
        "only named.parquet.gz": b"PAR1 not gzip",
        "only named.parquet.gzip": b"PAR1 not gzip either",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    settings = {
        "fs.viewfs.mounttable.hashing.link./in": tmp_path.as_uri(),
        "spark.sql.files.maxPartitionBytes": 2**20,
    }
    with settings_applied(spark, settings):
        sizes = {
            f"viewfs://hashing/in/{name}": len(content)
            for name, content in contents.items()
        }
        checksums = dict(compute_file_checksums(spark, sizes).collect())
    assert checksums == {
        f"viewfs://hashing/in/{name}": md5(tmp_path / name) for name in contents
    }


def test_deliver_writes_and_counts_only_new_rows(lake):
    def deliver(rows, **options):
        return lake.landing.deliver(
            "orders", make_changelog(lake.spark, rows).drop("file_name"), **options
        )

    first_batch = [order(n) for n in range(3)]
    second_batch = [order(n) for n in range(3, 10)]
    assert [
        deliver(rows)
        for rows in (first_batch, second_batch, first_batch, second_batch + [order(10)])
    ] == [3, 7, 0, 1]
    assert [deliver([order(0, cents=n)], key=["order_id"]) for n in (5, 100, 100)] == [
        1,
        1,
        0,
    ]
    assert lake.landing.log(ORDERS).count() == 13
    load_days(lake)
    assert values(lake.current("orders"), "total_cents") == [100] * 11


def test_rejected_batch_is_reported_and_does_not_block_other_batches(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_days(lake)
    write_landing_file(
        lake, "orders", "2025-01-10", [order(2), order(None)], "data_1.parquet"
    )
    write_landing_file(lake, "order_items", "2025-01-11", [item(1, 1, placed=None)])
    write_landing_file(lake, "orders", "2025-01-11", [order(3)])

    error_pattern = (
        "(?s)b20250110 of orders.*order_id.*b20250111 of order_items.*ordered_at"
    )
    with pytest.raises(BatchRejectedError, match=error_pattern):
        load_days(lake, batch_days=1)
    write_landing_file(lake, "orders", "2025-01-12", [order(4)])
    load_days(lake)

    assert values(lake.current("orders"), "order_id") == [1, 3, 4]
    assert [rejection.entity for rejection in lake.exclusions.rejections()] == [
        "orders",
        "order_items",
    ]
    rebuild_silver(lake)
    assert values(lake.current("orders"), "order_id") == [1, 3, 4]
    assert lake.log("orders").count() == 5


def test_incompatible_type_change_is_rejected_before_bronze_write(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)], total_cents=pa.int32())
    load_days(lake)
    write_landing_file(lake, "orders", "2025-01-11", [order(2, cents=2**40)])
    load_days(lake)
    write_landing_file(
        lake,
        "orders",
        "2025-01-12",
        [order(3, total_cents="1.00")],
        total_cents=pa.string(),
    )
    with pytest.raises(TypeError, match="total_cents"):
        load_days(lake)
    for df in (lake.log("orders"), lake.current("orders")):
        assert values(df, "total_cents") == [100, 2**40]


def test_changing_merge_rules_requires_rebuild(lake):
    write_landing_file(lake, "orders", "2025-01-10", [order(1)])
    load_days(Lake(lake.spark, lake.folder, ENTITIES_WITH_PARTITION_MOVES))
    write_landing_file(lake, "orders", "2025-02-10", [order(1, placed="2025-02-10")])
    with pytest.raises(MergeRulesChangedError):
        load_days(lake)
    load_days(Lake(lake.spark, lake.folder))
    assert lake.silver("orders").partitions() == ["2025-02"]

    rebuild_silver(lake)
    assert not Lake(lake.spark, lake.folder).entities["orders"].follow_moves


def test_load_day_has_bounded_job_count_and_skips_historical_ledger_files(lake):
    row_by_entity = {
        "orders": order(1),
        "order_items": item(1, 1),
        "customers": customer(1),
    }
    for day in ("2025-01-10", "2025-01-11"):
        for entity, row in (row_by_entity | {"products": product(1)}).items():
            write_landing_file(lake, entity, day, [row])
    load_day(lake, date(2025, 1, 10))
    corrupt_files(data_files(lake.ledger.path))
    sc = lake.spark.sparkContext

    sc.setLocalProperty("spark.jobGroup.id", "one day")
    assert load_day(lake, date(2025, 1, 11)).partitions_written == 4
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one day")) <= 25
