"""Cast operators: filmographies, film counts, top titles, co-stars and people rankings.

"Cast" means credits whose category is exactly actor, actress or self (see
``cast_credits``).  Two join shapes recur:

* credit info: cast joined to title info (every id in titles or ratings), with
  people not consulted;
* filmography: cast joined to people and to titles (both inner), rating 0.0
  for unrated titles.

Per-person work is written so that a person with a huge share of the credits
does not land in one task: counts use partial aggregation, top-k lists use a
dense rank with a group limit applied before the shuffle, and numbering uses
the range-sorted helpers of ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    is_cast_contains,
    is_cast_exact,
    pack_list,
    title_rating_text,
)
from marquee.operators.ranking import global_rank, rank_within, top_k, top_k_per_group
from marquee.operators.titles import title_info, zero_rating

HEADER_TITLE_ID = "tconst"
# Parts into which one person's titles are dealt.
PARTS = 16



def top_order() -> list:
    """Best rating first, ties by title id."""
    return [F.col("rating").desc(), F.col("title_id").asc()]


def count_order() -> list:
    """Highest count first, ties by person id."""
    return [F.col("n").desc(), F.col("person_id").asc()]


# --------------------------------------------------------------------------
# Filters


def cast_credits(credits: DataFrame, contains: bool = False) -> DataFrame:
    """Cast credits: exact categories by default, substring match on request."""
    return credits.where(is_cast_contains() if contains else is_cast_exact())


def drop_header_rows(credits: DataFrame) -> DataFrame:
    """Drop header lines left inside concatenated dumps (title_id 'tconst')."""
    return credits.where(F.col("title_id") != HEADER_TITLE_ID)


# --------------------------------------------------------------------------
# Joins


def credit_info(cast: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cast rows with title and rating from title info; people not consulted."""
    info = title_info(titles, ratings)
    return cast.select("person_id", "title_id").join(info, "title_id").select(
        "person_id", "title_id", "title", "rating"
    )


def filmography(
    cast: DataFrame, people: DataFrame, titles: DataFrame, ratings: DataFrame | None = None
) -> DataFrame:
    """One row per cast credit of a known person in a known title.

    The title-side joins share the title_id partitioning; the people join
    follows.  Adaptive execution turns either into a broadcast only when the
    runtime size of a side is under the broadcast threshold.
    """
    titled = cast.select("person_id", "title_id").join(
        titles.select("title_id", F.col("primary_title").alias("title")), "title_id"
    )
    if ratings is not None:
        titled = titled.join(ratings.select("title_id", "rating"), "title_id", "left").withColumn(
            "rating", F.coalesce("rating", zero_rating())
        )
    else:
        titled = titled.withColumn("rating", zero_rating())
    named = titled.join(people.select("person_id", "name"), "person_id")
    return named.select("person_id", "name", "title_id", "title", "rating")


def costar_pairs(credit_rows: DataFrame) -> DataFrame:
    """Ordered pairs of different people credited in the same title.

    (title_id, person_id) is deduplicated first (a partial aggregation), so a
    person credited twice is never their own co-star and a pair appears once
    per shared title.  The self-join is an equi-join on title_id; every output
    row is a pair the result must contain.
    """
    members = credit_rows.select("title_id", "person_id", "title").dropDuplicates(
        ["title_id", "person_id"]
    )
    others = members.select("title_id", F.col("person_id").alias("costar_id"))
    pairs = members.join(others, "title_id").where(F.col("person_id") != F.col("costar_id"))
    return pairs.select("person_id", "costar_id", "title_id", "title")


# --------------------------------------------------------------------------
# Counts


def credit_counts(cast: DataFrame) -> DataFrame:
    """Cast rows per person, repeats included, with no join."""
    return cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))


def filmography_counts(film: DataFrame) -> DataFrame:
    """Filmography rows per person."""
    return film.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))


def distinct_title_id_counts(cast: DataFrame) -> DataFrame:
    """Exact number of distinct title ids per person, with no join.

    Planned as two aggregations (by person and title, then by person), both
    with map-side partial aggregation, so a hot person is counted by many tasks.
    """
    return cast.groupBy("person_id").agg(F.count_distinct("title_id").alias("n"))


def approx_distinct_title_id_counts(cast: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of the distinct title ids per person, from one mergeable sketch each.

    No per-title state crosses the shuffle.  A sketch grows with what it has
    seen, up to 2**``lg_k`` slots, and is all but exact for small counts; for
    large ones the standard error is about 0.8 / sqrt(2**``lg_k``), under 1 %.
    """
    sketch = F.hll_sketch_agg("title_id", F.lit(lg_k))
    return cast.groupBy("person_id").agg(F.hll_sketch_estimate(sketch).alias("n"))


def distinct_title_name_counts(cast: DataFrame, people: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct exact title names per known person in known titles."""
    film = filmography(cast, people, titles)
    return film.groupBy("person_id", "name").agg(F.count_distinct("title").alias("n"))


# --------------------------------------------------------------------------
# Per-person top titles


def with_rated_film(info: DataFrame) -> DataFrame:
    """All rows of the people who have at least one title rated above 0.

    The test is a partial aggregation (max rating per person) and a semi
    join, not a window over each person's rows.
    """
    rated = info.groupBy("person_id").agg(F.max("rating").alias("_best")).where(F.col("_best") > 0)
    return info.join(rated.select("person_id"), "person_id", "left_semi")


def top_titles(info: DataFrame, k: int = 3, require_rated: bool = True) -> DataFrame:
    """Each person's ``k`` best distinct titles: (person_id, rank, title_id, title, rating).

    A dense rank over (rating desc, title_id) gives every repeat of a title the
    same rank, so a title credited twice fills one slot; the rank filter is
    applied per task before the shuffle.  With ``require_rated`` people whose
    best title is unrated (rating 0) are dropped, judged on the surviving rows.
    """
    ranked = top_k_per_group(
        info.select("person_id", "title_id", "title", "rating"), ["person_id"], top_order(), k, dense=True
    )
    distinct = ranked.dropDuplicates(["person_id", "rank"])
    if require_rated:
        # At most k rows per person, already partitioned by person: no shuffle.
        best = F.max("rating").over(Window.partitionBy("person_id"))
        distinct = distinct.withColumn("_best", best).where(F.col("_best") > 0).drop("_best")
    return distinct.select("person_id", "rank", "title_id", "title", "rating")


def _counted_top_titles(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per person, in one pass: ``n`` rows and ``top``, the ``k`` best distinct titles as a ranked list.

    A person's titles are dealt into ``PARTS`` parts.  Each part is counted and
    ranked on its own, so that no task gets all rows of a busy person, and hands
    on its best titles only.
    """
    part = Window.partitionBy("person_id", "_part")
    ranked = (
        rows.withColumn("_part", F.pmod(F.xxhash64("title_id"), F.lit(PARTS)))
        .withColumn("_n", F.count(F.lit(1)).over(part))
        .withColumn("_place", F.dense_rank().over(part.orderBy(*top_order())))
        .where(F.col("_place") <= k)
        .dropDuplicates(["person_id", "_part", "_place"])
    )
    entry = F.struct((-F.col("rating")).alias("order"), "title_id", "title", "rating")
    found = ranked.groupBy(*keys).agg(
        F.sum(F.when(F.col("_place") == 1, F.col("_n"))).alias("n"),
        F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("top"),
    )
    numbered = F.transform(
        "top",
        lambda t, i: F.struct((i + 1).cast("int").alias("rank"), *[t[c].alias(c) for c in ("title_id", "title", "rating")]),
    )
    return found.withColumn("top", numbered)


def top_titles_with_count(film: DataFrame, k: int = 3) -> DataFrame:
    """Film count and the top-``k`` list for every person in the filmography."""
    found = _counted_top_titles(film, ["person_id", "name"], k)
    return found.select("person_id", "name", F.col("n").alias("film_count"), F.col("top").alias("top_titles"))


def top_titles_wide(info: DataFrame, k: int = 3) -> DataFrame:
    """Top titles as columns r1..rk ('title%rating'), with the credit count c."""
    found = _counted_top_titles(info, ["person_id"], k)
    slots = [F.get("top", F.lit(i)) for i in range(k)]
    texts = [title_rating_text(slot["title"], slot["rating"]).alias(f"r{i}") for i, slot in enumerate(slots, 1)]
    return found.select("person_id", *texts, F.col("n").alias("c"))


def packed_top_titles(info: DataFrame, k: int = 3) -> DataFrame:
    """Each rated person's top title ids joined by '%' in rank order."""
    top = top_titles(info, k, require_rated=True)
    ids = top.groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title_id"))).alias("_top")
    )
    return ids.select("person_id", pack_list(F.col("_top.title_id")).alias("packed"))


def unpack_top_titles(packed: DataFrame) -> DataFrame:
    """Inverse of ``packed_top_titles``: (person_id, rank, title_id)."""
    parts = F.posexplode(F.filter(F.split("packed", "%", -1), lambda x: x != ""))
    return packed.select("person_id", parts.alias("_pos", "title_id")).select(
        "person_id", (F.col("_pos") + 1).cast("int").alias("rank"), "title_id"
    )


# --------------------------------------------------------------------------
# Co-stars


def collaborators(film: DataFrame) -> DataFrame:
    """Each person's sorted list of (costar_id, title_id, title) entries.

    The pair table is the scalable form; this nested form collects one list
    per person (partially per task, merged per person).
    """
    pairs = costar_pairs(film)
    entry = F.struct("costar_id", "title_id", "title")
    return pairs.groupBy("person_id").agg(F.array_sort(F.collect_list(entry)).alias("collaborators"))


def collaborators_numbered(info: DataFrame) -> DataFrame:
    """(person_id, i, costar_id, title_id, title): entries numbered 1..N per person.

    Only ids are sorted and numbered; the titles' names are added afterwards.
    """
    pairs = costar_pairs(info).drop("title")
    numbered = rank_within(pairs, ["person_id"], [F.col("costar_id"), F.col("title_id")], "i")
    numbered = numbered.join(info.select("title_id", "title").distinct(), "title_id")
    return numbered.select("person_id", "i", "costar_id", "title_id", "title")


# --------------------------------------------------------------------------
# People rankings


def people_by_film_count(film: DataFrame) -> DataFrame:
    """All filmography people ranked by count (desc), then id."""
    counts = film.groupBy("person_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, count_order()).select("rank", "person_id", "name", "n")


def top_people_by_credits(film: DataFrame, k: int = 10) -> DataFrame:
    """The k people with the most filmography credits."""
    counts = film.groupBy("person_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, count_order(), k).select("rank", "person_id", "name", "n")


def top_people_by_title_names(cast: DataFrame, people: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k known people credited in the most distinct title names."""
    counts = distinct_title_name_counts(cast, people, titles)
    return top_k(counts, count_order(), k).select("rank", "person_id", "name", "n")


def top_people_by_title_ids(cast: DataFrame, k: int = 10) -> DataFrame:
    """The k people cast in the most distinct titles."""
    return top_k(distinct_title_id_counts(cast), count_order(), k).select("rank", "person_id", "n")


def top_people_names_after_cut(cast: DataFrame, people: DataFrame, k: int = 10) -> DataFrame:
    """Rank by distinct titles first, then look up names for the k winners only.

    The top-k side holds at most k rows, so broadcasting it is bounded.
    """
    top = top_people_by_title_ids(cast, k)
    named = people.select("person_id", "name").join(F.broadcast(top), "person_id")
    return named.select("rank", "person_id", "name", "n")
