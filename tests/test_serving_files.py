"""Tests for single-file submission output and the bucketed factor store."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name

from starcast.models.factor_store import FactorStore
from starcast.models.factors import Factors
from starcast.sources import single_file
from starcast.sources.csv_files import read_submission_file, write_submission_file
from starcast.sources.single_file import publish_file
from tests.comparison import collect_by_pair
from tests.tables import PAIRS_SCHEMA, make_df


@pytest.mark.parametrize("store", ["chaining", "copying", "mounted"])
def test_publish_file_merges_part_files(spark, tmp_path, monkeypatch, store):
    output_dir = str(tmp_path)
    output_file = tmp_path / "joined.csv"
    if store != "chaining":
        monkeypatch.setattr(single_file, "CHAINING", "fs.capability.of.no.store")
    if store == "mounted":
        mount_key = "fs.viewfs.mounttable.results.link./out"
        spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        output_dir = "viewfs://results/out"
    output_file.write_text("an earlier file")
    df = spark.range(0, 500, numPartitions=12).filter("id NOT BETWEEN 100 AND 299")
    publish_file(spark, f"{output_dir}/{output_file.name}", b"id\n", df.write.csv)
    assert output_file.read_text().split() == [
        "id",
        *map(str, [*range(100), *range(300, 500)]),
    ]
    assert [path for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        output_file
    ]


def test_publish_file_keeps_existing_file_on_failure_and_rejects_directory(
    spark, tmp_path
):
    def write_then_fail(path):
        spark.range(3).write.csv(path)
        raise InterruptedError

    output_file = tmp_path / "submission.csv"
    output_file.write_text("an earlier file")
    with pytest.raises(InterruptedError):
        publish_file(spark, str(output_file), b"id\n", write_then_fail)
    with pytest.raises(IsADirectoryError):
        publish_file(spark, str(tmp_path), b"id\n", write_then_fail)
    assert (
        list(tmp_path.iterdir()) == [output_file]
        and output_file.read_text() == "an earlier file"
    )


def test_submission_file_is_sorted_numerically_and_can_be_empty(spark, tmp_path):
    output_file = tmp_path / "submission.csv"
    schema = f"{PAIRS_SCHEMA}, prediction double"
    rows = [(1, 10, 1.5), (10, 9, None), (9, 9, 5.0)]
    write_submission_file(make_df(spark, rows, schema), str(output_file))
    assert output_file.read_text() == "Id,Prediction\nr9_c9,5.0\nr10_c9,\nr1_c10,1.5\n"
    expected = [(2, "r9_c9", 5.0), (3, "r10_c9", None), (4, "r1_c10", 1.5)]
    assert sorted(read_submission_file(spark, str(output_file)).collect()) == expected

    write_submission_file(make_df(spark, [], schema), str(output_file))
    assert output_file.read_text() == "Id,Prediction\n"
    assert read_submission_file(spark, str(output_file)).collect() == []


def vectors(spark, scale: int) -> Factors:
    users_df, movies_df = (
        spark.range(3_200).selectExpr(
            f"id AS {id_col}", f"array(double(id), {scale}D) AS features"
        )
        for id_col in ("user_id", "movie_id")
    )
    return Factors(users_df, movies_df, 2)


def test_small_batch_reads_only_matching_buckets(spark, tmp_path):
    store = FactorStore.publish(vectors(spark, 1), str(tmp_path), rows_per_bucket=100)
    pairs_df = make_df(spark, [(3, 5), (3, 7), (-1, 5)], "user_id int, movie_id int")
    all_files = set(tmp_path.glob("v*/*/rows/bucket=*/*.parquet"))
    scanned_files = {
        row[0]
        for table in store.tables
        for row in table.buckets_for(pairs_df)
        .select(input_file_name())
        .distinct()
        .collect()
    }
    assert len(all_files) == 2 * 32 and len(scanned_files) <= 4

    # Corrupt all remaining files so that reading any of them would fail.
    for file in all_files:
        if not any(
            name.endswith(f"{file.parent.name}/{file.name}") for name in scanned_files
        ):
            file.write_bytes(bytes(file.stat().st_size))
    scored_df = store.only_for(pairs_df, 3).score(pairs_df)
    assert collect_by_pair(scored_df, "prediction") == {
        (3, 5): 16,
        (3, 7): 22,
        (-1, 5): None,
    }


def test_open_store_is_pinned_to_its_version(spark, tmp_path):
    old_store, new_store = (
        FactorStore.publish(vectors(spark, scale), str(tmp_path)) for scale in (1, 2)
    )
    pair_df = make_df(spark, [(0, 0)], PAIRS_SCHEMA)
    stores = (old_store, new_store, FactorStore(spark, str(tmp_path)))
    assert [store.whole().score(pair_df).first().prediction for store in stores] == [
        1,
        4,
        4,
    ]
