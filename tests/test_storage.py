"""Text round trips, keyed lookups, upserts and single-file publishing."""

from __future__ import annotations

import os

import pytest

from marquee.jobs import storage, votes
from marquee.session import work_dir
from marquee.sources import files
from marquee.sources.tsv import publish_single_file, read_lines, read_tsv, write_tsv
from tests.conftest import assert_same_rows

CASES = {
    "titles_text_round_trip": (storage.titles_text_round_trip, storage.TITLES_TEXT_ROUND_TRIP_SQL),
    "credited_people_lookup": (storage.credited_people_lookup, storage.CREDITED_PEOPLE_LOOKUP_SQL),
    "people_with_credit_counts": (storage.people_with_credit_counts, storage.PEOPLE_WITH_CREDIT_COUNTS_SQL),
    "published_refreshed_ratings": (storage.published_refreshed_ratings, votes.REFRESHED_RATINGS_ROUNDED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_storage_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), root, sql)


def test_text_keeps_quotes_spaces_empty_and_null(spark):
    # Made-up rows with a leading quote, padding, an empty string and nulls.
    rows = [("tt1", '"Gamma', "  x  ", ""), ("tt2", None, "\\", "a,b"), ("tt3", "", None, " ")]
    df = spark.createDataFrame(rows, "id STRING, a STRING, b STRING, c STRING")
    out = f"{work_dir(spark, 'test_text')}/t"
    write_tsv(df, out)
    back = read_tsv(spark, out, df.schema, header=False)
    assert sorted(back.collect()) == sorted(df.collect())


def test_reader_skips_each_file_header_but_keeps_embedded_ones(spark, tmp_path):
    dump = tmp_path / "dump.tsv"
    dump.write_text("tconst\tordering\nt1\t1\ntconst\t\\N\nt2\tx\r\n", encoding="utf-8")
    lines = [r[0] for r in read_lines(spark, str(dump)).collect()]
    assert lines == ["t1\t1", "tconst\t\\N", "t2\tx\r"]


def test_publish_refuses_to_replace_and_writes_one_file(spark):
    df = spark.range(100).selectExpr("CAST(id AS STRING) AS k", "id % 7 AS v").repartition(5)
    folder = work_dir(spark, "test_publish")
    target = f"{folder}/out.tsv"
    publish_single_file(df, target, ["k"])
    assert files.list_files(spark, folder) == ["out.tsv"]
    assert read_lines(spark, target, header=False).count() == 100
    with pytest.raises(FileExistsError):
        publish_single_file(df, target)


def test_upsert_never_overwrites_its_input(spark):
    from marquee.sources import tables

    base = work_dir(spark, "test_upsert_guard")
    stored = tables.write_keyed(spark.createDataFrame([("a", 1)], "k STRING, v INT"), f"{base}/t", "k")
    updates = spark.createDataFrame([("a", 2), ("b", 3)], "k STRING, v INT")
    with pytest.raises(ValueError):
        tables.upsert_columns(stored, updates, "k", f"{base}/t")
    merged = tables.upsert_columns(stored, updates, "k", f"{base}/t2")
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 2), ("b", 3)]


def test_compacted_upserts_equal_the_latest_rows(spark):
    from marquee.streaming import runner

    base = work_dir(spark, "test_compact")
    first = spark.createDataFrame([("x", 1), ("y", 1)], "k STRING, n BIGINT")
    second = spark.createDataFrame([("x", 5)], "k STRING, n BIGINT")
    first.write.parquet(f"{base}/log/batch=0")
    second.write.parquet(f"{base}/log/batch=1")
    table = runner.compact(spark, f"{base}/log", ["k"], first, f"{base}/compact")
    assert sorted(tuple(r) for r in table.collect()) == [("x", 5), ("y", 1)]
