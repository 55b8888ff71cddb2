"""Tests that files round-trip, invalid input raises errors, and existing output is never overwritten."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from foresift import runtime
from foresift.sources.files import (
    MULTILINE_CSV_SETTING,
    to_ddl,
    read_csv,
    read_table,
    write_csv,
)
from foresift.sources.keyed_table import KeyedTable
from foresift.sources.tables import RECIPES, SALARY_REPORTS
from tests.support import assert_same_rows


def write(path: Path, content: str) -> str:
    path.write_text(content, encoding="utf-8")
    return str(path)


def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    path = write(tmp_path / "numbers.csv", "\n".join(["id", *map(str, range(2_000))]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = read_table(session, path, {"id": "int"})
    assert df.rdd.getNumPartitions() > 1 and df.count() == 2_000
    multiline_path = write(
        tmp_path / "notes.csv",
        "\n".join(["note", *['"a ""b"""'] * 2_000, '"two\nlines"']),
    )
    note_counts_df = (
        read_table(session, multiline_path, {"note": "string"}).groupBy("note").count()
    )
    assert dict(note_counts_df.collect()) == {'a "b"': 2_000, "two\nlines": 1}
    session.conf.set(MULTILINE_CSV_SETTING, "true")
    assert read_table(session, path, {"id": "int"}).rdd.getNumPartitions() == 1


def test_csv_round_trip_preserves_special_characters_and_microseconds(
    spark, table, tmp_path
):
    schema = {"id": "int", "name": "string", "at": "timestamp_ntz", "x": "double"}
    names = ['a, "b"', " Мебель ", "two\nlines", "back\\slash\\", "#1", "null", None]
    rows = (
        (i, name, datetime(2025, 9, 1, 3, 4, 5, i), 0.1 + i / 3)
        for i, name in enumerate(names)
    )
    df = table(rows, to_ddl(schema))
    write_csv(df, f"{tmp_path}/new/rows.csv")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/new/rows.csv", schema), df, tolerance=0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, f"{tmp_path}/new/rows.csv")


def test_csv_columns_are_matched_by_name_and_blank_headers_dropped(spark, tmp_path):
    path = write(tmp_path / "list.csv", ',Цена,Unnamed: 2,name\n0,5,x,"a,b"\n1,,y,""\n')
    assert read_csv(spark, path).dtypes == [("Цена", "int"), ("name", "string")]
    assert read_csv(spark, path, {"name": "string", "Цена": "double"}).collect() == [
        ("a,b", 5),
        (None, None),
    ]


def test_nan_is_read_as_null(spark, tmp_path):
    assert read_csv(
        spark, write(tmp_path / "x.csv", "x\nNaN\n1.5\n"), {"x": "double"}
    ).collect() == [(None,), (1.5,)]


def test_csv_with_semicolons_and_day_first_dates(spark, tmp_path):
    path = write(
        tmp_path / "salary_reports.csv",
        "line_id;series_id;month_text;salary\n1;2;01.02.1996;15.3\n",
    )
    assert SALARY_REPORTS.load(spark, str(tmp_path)).collect() == [
        (1, 2, "01.02.1996", 15.3)
    ]
    dates_df = read_csv(
        spark,
        path,
        {"month_text": "date"},
        sep=";",
        date_format="dd.MM.yyyy",
        multiline=False,
    )
    assert dates_df.first()[0] == date(1996, 2, 1)


def test_missing_files_missing_columns_and_malformed_values_raise(spark, tmp_path):
    path = write(tmp_path / "events.csv", "at\n2025-09-01 10:00:00\nyesterday\n")
    with pytest.raises(FileNotFoundError):
        RECIPES.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, path, {"other": "int"})
    with pytest.raises(Exception, match="yesterday"):
        read_csv(spark, path, {"at": "timestamp_ntz"}).collect()


@pytest.mark.parametrize(
    ("suffix", "layout"), [("json", "[\n{},\n{}\n]"), ("jsonl", "{}\n{}\n")]
)
def test_reads_json_arrays_and_json_lines(spark, tmp_path, suffix, layout):
    records = (
        '{"recipe_id": 1, "cuisine": "é", "ingredients": ["a b", null]}',
        '{"recipe_id": 2}',
    )
    write(tmp_path / f"recipes.{suffix}", layout.format(*records))
    assert RECIPES.load(spark, str(tmp_path)).collect() == [
        (1, "é", ["a b", None]),
        (2, None, None),
    ]


def test_upserts_are_idempotent_across_compactions(spark, table, tmp_path):
    store = KeyedTable(
        spark, str(tmp_path), ["key"], {"total": "sum", "top": "max"}, compact_every=2
    )
    for batch_num in range(1, 5):
        batch_df = table(
            [("all", batch_num, batch_num), (f"only{batch_num}", 1, 1)],
            "key string, total bigint, top int",
        )
        assert store.upsert(batch_df, f"batch-{batch_num}")
        assert not store.upsert(batch_df, "batch-1")
    assert sorted(map(tuple, store.read().collect())) == [
        ("all", 10, 4),
        *((f"only{n}", 1, 1) for n in range(1, 5)),
    ]


def test_storage_stays_bounded_when_superseded_directories_are_removed(
    spark, table, tmp_path
):
    store = KeyedTable(spark, str(tmp_path), ["key"], {"total": "sum"}, compact_every=2)
    batch_df = table([("a", 1)], "key string, total bigint")
    for batch_num in range(7):
        assert store.upsert(batch_df, f"batch-{batch_num}")
        for directory in store.superseded():
            shutil.rmtree(directory)
        assert len(list(tmp_path.rglob("_SUCCESS"))) <= 3
    assert not any(
        store.upsert(batch_df, f"batch-{batch_num}") for batch_num in range(7)
    )
    assert store.read().collect() == [("a", 7)]


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, table, tmp_path):
    store = KeyedTable(spark, str(tmp_path), ["key"], {"total": "sum"})
    batch_df = table([("a", 1)], "key string, total bigint")
    store.upsert(batch_df, "first")
    store.upsert(batch_df, "second")
    next(tmp_path.glob("*second*/_SUCCESS")).unlink()
    assert store.read().collect() == [("a", 1)]
    assert store.upsert(batch_df, "second")
    assert store.read().collect() == [("a", 2)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    assert runtime.materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
    assert checkpoint_dir in runtime.new_scratch_path(spark, "anything")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_fails_fast(spark):
    assert runtime.run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [30, 1, 20]
    ) == [30, 1, 20]
    started = []

    def count_unless_zero(divisor):
        started.append(divisor)
        return spark.range(10 // divisor).count()

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, count_unless_zero, range(1_000))
    assert len(started) < 1_000
