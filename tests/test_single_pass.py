"""Jobs that read their input once: dumps without their header lines, counts beside top titles, lookups of few keys."""

from __future__ import annotations

from decimal import Decimal

from marquee.operators import cast
from marquee.sources import tables, tsv


def test_only_the_first_line_of_each_file_is_dropped(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tname\n1\tone\nid\tname\n\n \t \n")
    (tmp_path / "b.tsv").write_text("\nid\tname\n2\ttwo\n")
    (tmp_path / "c.tsv").write_text("id\tname\n")
    lines = sorted(row[0] for row in tsv.read_lines(spark, str(tmp_path)).collect())
    assert lines == [" \t ", "1\tone", "2\ttwo", "id\tname", "id\tname"]


def test_counts_and_top_titles_of_a_busy_person(spark):
    rows = [("p", "P", f"t{i:03}", f"T{i}", Decimal(i % 7)) for i in range(100)]
    rows += [("p", "P", "t006", "T6", Decimal(6)), ("q", "Q", "t001", "T1", Decimal(0))]
    film = spark.createDataFrame(rows, "person_id string, name string, title_id string, title string, rating decimal(3,1)")
    found = {row["person_id"]: row for row in cast.top_titles_with_count(film).collect()}
    assert found["p"]["film_count"] == 101
    assert [(t["rank"], t["title_id"]) for t in found["p"]["top_titles"]] == [(1, "t006"), (2, "t013"), (3, "t020")]
    wide = {row["person_id"]: tuple(row)[1:] for row in cast.top_titles_wide(film).collect()}
    assert wide == {"p": ("T6%6.0", "T13%6.0", "T20%6.0", 101), "q": ("T1%0.0", None, None, 1)}


def test_lookup_of_few_many_and_no_keys(spark, tmp_path):
    rows = spark.range(1000).selectExpr("format_string('k%04d', id) AS key", "id")
    stored = tables.write_keyed(rows, str(tmp_path / "stored"), "key", partitions=4)

    def ids(*wanted):
        keys = spark.createDataFrame([(k,) for k in wanted], "key string")
        return sorted(row["id"] for row in tables.lookup(stored, keys, "key").collect())

    assert ids("k0003", "k0999", "k0999", None, "other") == [3, 999]
    assert ids(*[f"k{i:04}" for i in range(0, 1000, 50)]) == list(range(0, 1000, 50))
    assert ids() == []
