from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txwatch import workspace
from txwatch.session import preferring
from txwatch.sources.lake import IdempotencyKey, Table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_by_query_on_itself(spark, lake):
    table = lake.table("numbers").replace(spark.range(4))
    assert ids(table.replace(table.read().where("id > 1")).read()) == [2, 3]
    assert table.leftovers() == []


def test_plain_parquet_reader_sees_only_current_rows(spark, lake):
    for num_rows in (6, 2):
        lake.save(
            "numbers",
            spark.range(num_rows).withColumn("third", F.col("id") % 3),
            "third",
        )
    parquet_df = spark.read.parquet(lake.path("numbers"))
    assert (ids(parquet_df), parquet_df.columns) == ([0, 1], ["id", "third"])
    assert sorted(folder.name for folder in Path(lake.path("numbers")).glob("*/")) == [
        "third=0",
        "third=1",
    ]


def test_interrupted_commit_is_recovered_and_retry_is_idempotent(
    spark, lake, monkeypatch, later_run
):
    lake.save("numbers", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_retire", lambda *_: 1 / 0)
        lake.table("numbers").replace(spark.range(5, 7), IdempotencyKey("job", 0))
    later_run()
    assert (ids(lake.read("numbers")), lake.view("numbers").leftovers()) == ([5, 6], [])
    assert ids(
        lake.table("numbers").append(spark.range(5, 7), IdempotencyKey("job", 0)).read()
    ) == [5, 6]
    assert ids(
        lake.table("numbers")
        .append(spark.range(1), IdempotencyKey("other job", 0))
        .read()
    ) == [0, 5, 6]


def test_overwrite_preserves_unmanaged_files(spark, lake):
    lake.save("numbers", spark.range(2))
    readme_path = Path(lake.path("numbers"), "_README")
    readme_path.write_text("mine")
    lake.save("numbers", spark.range(1))
    assert readme_path.read_text() == "mine"
    spark.range(3).write.parquet(lake.path("foreign"))
    with pytest.raises(FileExistsError):
        lake.save("foreign", spark.range(1))
    assert (ids(lake.read("foreign")), lake.table_names()) == ([0, 1, 2], ["numbers"])


def test_failed_write_preserves_existing_table(spark, lake):
    lake.save("numbers", spark.range(2))
    with pytest.raises(Exception, match="last row"):
        lake.save(
            "numbers",
            spark.range(9).where(F.assert_true(F.col("id") < 8, "last row").isNull()),
        )
    assert ids(lake.read("numbers")) == [0, 1]


def test_files_from_previous_run_are_archived_not_deleted(spark, lake, later_run):
    lake.save("numbers", spark.range(2))
    later_run()
    for number in (4, 5):
        lake.save("numbers", spark.range(number, number + 1))
    assert ids(spark.read.parquet(lake.path("numbers"))) == [5]
    assert ids(spark.read.parquet(*lake.table("numbers").leftovers())) == [0, 1]


def test_partition_overwrite_replaces_only_partitions_with_new_rows(spark, lake):
    partition_col = F.nullif(F.col("id") % 2, F.lit(0))
    table = lake.table("numbers", "odd").replace(
        spark.range(4).withColumn("odd", partition_col)
    )
    assert ids(
        table.replace_partitions(
            spark.range(10, 11).withColumn("odd", partition_col)
        ).read()
    ) == [1, 3, 10]
    assert ids(
        table.replace_partitions(spark.range(0).withColumn("odd", partition_col)).read()
    ) == [1, 3, 10]
    assert lake.table("numbers").leftovers() == []


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, lake):
    table = (
        lake.table("numbers")
        .append(spark.range(1))
        .append(spark.range(1, 2).withColumn("name", F.lit("one")))
    )
    assert sorted(map(tuple, table.read().collect())) == [(0, None), (1, "one")]
    with pytest.raises(ValueError, match="name"):
        table.append(spark.range(1).withColumn("name", F.lit(1)))


def test_materialized_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.short_lived():
        files = [
            Path(uri.removeprefix("file://"))
            for uri in workspace.materialize(spark.range(3)).inputFiles()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_conf_defaults_respect_user_settings_and_are_unset_on_exit(spark, setting):
    setting("spark.txwatch.chosen", "user")
    defaults = {"spark.txwatch.chosen": "library", "spark.txwatch.open": "library"}
    with preferring(spark, defaults):
        with preferring(spark, defaults):
            pass
        assert [spark.conf.get(key) for key in defaults] == ["user", "library"]
    assert [spark.conf.get(key, None) for key in defaults] == ["user", None]
