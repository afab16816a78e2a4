"""Date-partitioned tables and versioned releases."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from pricetrail.schemas import DAILY_PRICES, HISTORY, RAW
from pricetrail.session import checkpoint, get_checkpoint_folder
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.folder import Folder
from pricetrail.sources.releases import ReleaseStore, VersionedTable
from tests.builders import at, day, make_raw_rows, make_raw_df, make_version
from tests.compare import collect_rows


@pytest.fixture
def raw(spark, tmp_path):
    return DatePartitionedTable(spark, str(tmp_path / "raw table"), RAW)


def test_unwritten_table_reads_as_empty(raw):
    assert raw.days() == [] and raw.read().isEmpty()
    assert raw.read().dtypes == list(RAW.columns.items())


def test_replace_days_overwrites_only_matching_partitions(spark, raw):
    raw.replace_days(make_raw_df(spark, {1: {"a": 1, "b": 1}, 2: {"a": 1, "b": 1}}))
    stamps_before = raw.stamps()
    raw.replace_days(make_raw_df(spark, {2: {"c": 5}, 3: {"c": 5}}))
    assert collect_rows(raw.read()) == make_raw_rows(
        {1: {"a": 1, "b": 1}, 2: {"c": 5}, 3: {"c": 5}}
    )
    assert [
        raw.stamps()[partition_date] == stamp
        for partition_date, stamp in stamps_before.items()
    ] == [True, False]


def test_read_prunes_unrequested_partitions(spark, raw):
    raw.replace_days(make_raw_df(spark, {1: {"a": 1}, 2: {"a": 1}}))
    (path,) = raw.read([day(2), day(9)]).inputFiles()
    assert "snapshot_date=2026-10-02" in path


def test_null_in_required_column_raises_and_leaves_table_unchanged(spark, raw):
    raw.replace_days(make_raw_df(spark, {1: {"a": 1}}))
    with pytest.raises(PySparkException, match="raw_json is required"):
        raw.replace_days(
            make_raw_df(spark, {1: {"b": 1}}).withColumn("raw_json", lit(None))
        )
    assert collect_rows(raw.read()) == make_raw_rows({1: {"a": 1}})


def test_withdrawn_partition_is_hidden_until_rewritten(spark, raw):
    df = make_raw_df(spark, {1: {"a": 1}})
    raw.replace_days(df)
    raw.withdraw([day(1), day(2)])
    assert raw.days() == []
    raw.replace_days(df)
    assert raw.days() == [day(1)]


def test_large_provider_is_split_into_files_with_disjoint_key_ranges(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4_000).selectExpr(
        "DATE '2026-10-01' AS snapshot_date",
        "'big' AS provider",
        "md5(string(id)) AS model_id",
    )
    fact_table = DatePartitionedTable(spark, str(tmp_path), DAILY_PRICES)
    fact_table.replace_days(
        DAILY_PRICES.empty(spark).unionByName(df, allowMissingColumns=True)
    )

    grouped_by_file = fact_table.scan(spark.read.format("parquet")).groupBy("file_path")
    key_ranges = collect_rows(
        grouped_by_file.agg(F.min("model_id"), F.max("model_id")).drop("file_path")
    )
    assert len(key_ranges) > 4
    assert all(
        previous[1] < current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )


def test_failed_write_keeps_previous_release_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), HISTORY)
    table.replace(HISTORY.from_rows(spark, [make_version("a", 1, at(1))]), step=1)
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("provider", raise_error("stopped")))
    assert (collect_rows(table.read()), table.notes()) == (
        [make_version("a", 1, at(1))],
        {"step": 1},
    )

    table.replace(table.read().withColumn("valid_to", lit(at(2))))
    assert collect_rows(table.read()) == [make_version("a", 1, at(1), at(2))]


def test_release_appends_to_previous_release_without_copying(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    for day_number in (1, 2, 3):
        release = releases.begin()
        appended_df = release.write(
            RAW, make_raw_df(spark, {day_number: {"a": 1}}), onto=releases.current()
        )
        assert appended_df.count() == 1
        release.publish()
    assert [release.read(RAW).count() for release in releases.published()] == [3, 2, 1]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("marker", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("marker", "second")
    assert folder.read_text("marker") == "first"


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint_folder = Folder(spark, get_checkpoint_folder(spark))
    checkpoints_before = set(checkpoint_folder.find("rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir", "") in checkpoint_folder.path
    assert (
        set(checkpoint_folder.find("rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
