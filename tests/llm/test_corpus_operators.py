"""Corpus operators on small tables with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import archive, components, decontamination, jaccard_join, language, mixing, passages, quality, quality_rules, toxicity
from marquee.llm import personal_data as personal
from marquee.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, key string, node string"


def prose(seed: int, n: int) -> list[str]:
    digits = str.maketrans("0123456789", "abcdefghij")
    return [f"w{k}".translate(digits) for k in np.random.default_rng(seed).integers(0, 5000, n)]


def table(spark, texts: dict[int | None, str | None] | list[tuple]):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    sources = ("a", None, "b")
    return spark.createDataFrame(
        [(i, t, "en", sources[k % 3], len(t or ""), 9, "x", "y") for k, (i, t) in enumerate(rows)], SCHEMA
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a chain of two links, odd texts and a repeated row."""
    base = prose(1, 200)
    near, far = [*base[:190], *prose(2, 10)], [*base[:172], *prose(2, 10), *prose(3, 18)]
    rows = [
        (10, " ".join(base)), (4, " ".join(base).upper()), (7, " ".join(near)), (9, " ".join(far)), (9, " ".join(far)),
        (20, " ".join(prose(5, 120))), (21, "one two three"), (22, "One  two\nthree"), (23, ""), (24, None), (None, None),
    ]
    return table(spark, rows).cache()


def linked(rows: list[tuple]) -> list[tuple]:
    """Key, set size and smallest reachable key, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    smallest = {p: min(rows[i][0] for i in range(len(rows)) if part[i] == p) for p in set(part) if rows[p][0] is not None}
    return [(key, len(sets[i]), smallest.get(part[i])) for i, (key, _) in enumerate(rows)]


def test_similar_documents_match_brute_force(docs):
    found = [tuple(row) for row in jaccard_join.similar_documents(docs).collect()]
    expected = linked([(row["doc_id"], row["text"]) for row in docs.collect()])
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns
    expected = {c for k, _, c in linked([(r["doc_id"], r["text"]) for r in docs.collect()]) if k is not None}
    ids = [row["doc_id"] for row in kept.where("doc_id is not null").collect()]
    assert sorted(ids) == sorted(expected)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(chain)
    assert found.count() == 59 and found.select("root").distinct().collect() == [(1,)]


def test_recurring_passages_are_found_inside_lines(spark):
    passage = " ".join(prose(8, 60))
    texts = {k: " ".join([*prose(10 + k, 40 + k), passage, *prose(50 + k, 30)]) for k in range(4)}
    docs = table(spark, texts | {8: " ".join(prose(99, 150)), 9: None, 11: ""})
    found = passages.repeated_passages(docs).collect()
    assert {row["doc_id"]: row["removed"] for row in found} == {0: False, 1: True, 2: True, 3: True}
    assert all(40 + row["doc_id"] <= row["first_word"] <= 55 + row["doc_id"] for row in found)


def kept_copies(found: list, texts: dict[int, str], part: list[str]) -> dict[int, float]:
    """Share of the part's words that stays in each document that holds it."""
    kept = {}
    for key, text in texts.items():
        if " ".join(part) in text:
            first = text[: text.index(" ".join(part))].count(" ")
            gone = {w for r in found if r["doc_id"] == key and r["removed"] for w in range(r["first_word"], r["first_word"] + r["n_words"])}
            kept[key] = 1 - len(gone & set(range(first, first + len(part)))) / len(part)
    return kept


@pytest.mark.parametrize(("phrase_holder", "passage_holder"), [(1, 9), (9, 1)])
def test_one_copy_of_a_passage_stays_beside_a_phrase_of_another_document(spark, phrase_holder, passage_holder):
    phrase, passage = prose(300, 30), prose(301, 80)
    texts = {
        5: " ".join([*prose(302, 40), *phrase, *prose(303, 4), *passage, *prose(304, 40)]),
        phrase_holder: " ".join([*prose(305, 50), *phrase, *prose(306, 50)]),
        passage_holder: " ".join([*prose(307, 50), *passage, *prose(308, 50)]),
    }
    found = passages.repeated_passages(table(spark, texts)).collect()
    kept = kept_copies(found, texts, passage)
    assert kept[min(kept)] == 1 and kept[max(kept)] < 0.4


def test_phrases_of_different_documents_are_no_passage(spark):
    phrases = [prose(seed, 19) for seed in (320, 323, 325)]
    texts = {k: " ".join([*prose(330 + k, 60), *phrase, *prose(340 + k, 60)]) for k, phrase in enumerate(phrases)}
    mixed = " ".join(word for k, phrase in enumerate(phrases) for word in [*phrase, *prose(350 + k, 2)])
    assert passages.repeated_passages(table(spark, texts | {9: mixed})).count() == 0


def test_a_passage_is_whole_though_its_phrases_stand_elsewhere(spark):
    passage = prose(360, 90)
    texts = {k: " ".join([*prose(370 + k, 60), *passage[15 * k : 15 * k + 15], *prose(380 + k, 60)]) for k in range(6)}
    texts |= {k: " ".join([*prose(390 + k, 40), *passage, *prose(400 + k, 40)]) for k in (10, 11)}
    found = passages.repeated_passages(table(spark, texts)).collect()
    kept = kept_copies(found, texts, passage)
    assert kept[10] == 1 and kept[11] < 0.3


def test_similar_paragraphs_are_linked_beside_strangers_with_the_same_phrase(spark):
    # Words in the order of their hashes are cut nowhere, so every text is one paragraph.
    some = sorted(set(prose(500, 2000)))
    hashes, _ = word_hashes(np.frombuffer(" ".join(some).encode(), np.uint8), np.array([0, len(" ".join(some))]))
    *some, last = (some[k] for k in np.argsort(hashes))
    picked = [np.sort(np.random.default_rng(k).choice(np.arange(6, len(some)), 4, replace=False)) for k in range(40)]
    texts = [" ".join([*some[:6], *(some[k] for k in places)]) for places in picked]
    docs = table(spark, dict(enumerate(texts + [f"{text} {last}" for text in texts]))).withColumn("key", F.col("doc_id"))
    near = passages._near_clusters(docs, passages.tuned_bands(75, 0.98), 75)
    assert near.count() == 40 and near.select("root").distinct().count() == 40


def test_rules_remove_lines_that_recur_on_a_host(spark):
    menu = "Home About Contact"
    rows = [(k, "\n".join([menu, " ".join(prose(k, 60)), "a b c a b c"])) for k in range(9)]
    docs = table(spark, [*rows, (None, None), (50, "")]).withColumn("source", F.lit("a"))
    found = {row["doc_id"]: row for row in quality_rules.judge_documents(docs, max_documents=5).collect()}
    assert found[3]["removed_lines"] == [0, 2] and found[3]["kept"] and found[3]["n_repeat_words"] == 6
    assert found[50]["base_failed"] and not found[50]["kept"] and found[None]["n_words"] == 0
    cleaned = spark.range(1).select(quality_rules.without_lines(F.lit("a\nb\nc"), F.array(F.lit(0), F.lit(2))))
    assert cleaned.first()[0] == "b"


def test_water_filling_reshares_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 100, 1.0)], "source string, source_size long, weight double")
    found = {row["source"]: row["target"] for row in mixing.water_fill(sources, 3.0).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(120.0), None: pytest.approx(60.0)}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise(F.lit(None)).alias("source"), F.lit(1).alias("passes")
    )
    mix = mixing.mix_sources(docs, F.lit(10), cycle=[1.0, 4.0])
    rows = sorted(map(tuple, mix.collect()))
    taken = mix.groupBy("source").agg(F.sum(F.col("mix_size") * F.col("mix_copies")).alias("n"), F.first("mix_target").alias("t"))
    assert all(abs(row["n"] - row["t"]) <= 10 for row in taken.collect()) and max(row[-1] for row in rows) <= 3
    assert rows == sorted(map(tuple, mixing.mix_sources(docs.repartition(5), F.lit(10), cycle=[1.0, 4.0]).collect()))


def words_by_hash(seed: int, n: int) -> list[str]:
    """Words in the order of their hashes: in this order they are cut nowhere."""
    some = sorted(set(prose(seed, n)))
    text = " ".join(some)
    hashes, _ = word_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    return [some[k] for k in np.argsort(hashes)]


def test_similar_paragraphs_of_one_template_are_linked(spark):
    some, texts = words_by_hash(510, 4000), []
    for k in range(100):
        places = np.sort(np.random.default_rng(k).choice(np.arange(25, len(some)), 18, replace=False))
        # The two texts differ in one word inside.
        texts += [" ".join([*some[:25], *(some[place] for place in np.delete(places, skip))]) for skip in (8, 9)]
    docs = table(spark, dict(enumerate(texts))).withColumn("key", F.col("doc_id"))
    near = passages._near_clusters(docs, passages.tuned_bands(75, 0.98), 75)
    assert near.count() == 100 and near.select("root").distinct().count() == 100


def test_similar_paragraphs_match_brute_force(spark):
    draw = np.random.default_rng(520)
    some, texts = words_by_hash(521, 300), [" ".join(draw.choice(list("abc"), size)) for size in draw.integers(1, 30, 150)]
    texts += [f"{text} {text[:size]}" for text, size in zip(texts, draw.integers(1, 20, 150), strict=True)]
    for _ in range(150):
        # Parts of one sequence, some with a word left out or repeated.
        first, size, place = draw.integers(0, 12), draw.integers(5, 50), draw.integers(0, 60)
        part = some[first : first + size]
        texts.append(" ".join([*part[:place], *part[place + draw.integers(-3, 2) :]] if place > 3 else part))
    sets = {}
    for text in texts:
        hashes, _ = word_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        for start, size, node in zip(*passages.paragraphs(hashes), strict=True):
            words = text.split()[start : start + size]
            sets[int(node.astype(np.int64))] = {tuple(words[k : k + 5]) for k in range(size - 4)}
    root = {node: node for node in sets}
    while True:
        before = dict(root)
        for a, one in sets.items():
            for b, other in sets.items():
                if 100 * len(one & other) >= 75 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    near = passages._near_clusters(table(spark, dict(enumerate(texts))).withColumn("key", F.col("doc_id")), 3, 75)
    assert dict(near.collect()) == {node: low for node, low in root.items() if node != low}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert mixing.mix_sources(none, F.lit(1)).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert not language.fit(none).languages
    assert personal.fit(none).find("call +1 (555) 555-1234")[0].kind == "phone"
    labels = none.withColumns({"toxic": F.lit(1), "quality": F.lit(1)})
    assert toxicity.with_toxicity(docs, toxicity.fit(labels)).count() == docs.count()
    assert not quality.fit(labels).any()
    assert decontamination.with_matches(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where(F.size("matches") > 0).count() == 0


def test_models_are_right_on_held_out_documents(spark, sf001):
    from marquee.llm import queries

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality_found = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert quality_found.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    toxic_found = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert toxic_found.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9
    languages = queries.identified_languages(spark, sf001).where("held_out")
    languages = languages.join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert languages.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_pipeline_keeps_the_columns_of_documents(spark, odd):
    mix = corpus_pipeline.run(spark, odd)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "repetition"]
    assert mix.where(F.col("text").rlike(r"@mail[0-9]\.example\.com")).count() == 0 and mix.count() > 500


def test_text_after_an_open_head_is_kept():
    page = archive.Page("<head><title>T</title><script>x</script><p>Hello <b>text</b></p>")
    assert page.title == ["T"] and "".join("".join(line) for line in page.lines) == "Hello text"


def test_quality_learns_from_rows_with_text_ids(spark):
    rows = [(f"doc-{k}", " ".join(prose(k, 30)) + (" good" if k % 2 else " bad"), k % 2) for k in range(40)]
    weights = quality.fit(spark.createDataFrame(rows, "doc_id string, text string, quality int"))
    assert len(weights.nonzero()[0]) > 0


def test_pipeline_hands_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "'made up' AS text").write.parquet(f"{tmp_path}/documents.parquet")

    def batch_sizes(spark, docs, root):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

        return docs.mapInArrow(sizes, "n long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", batch_sizes), ("last", lambda spark, docs, root: docs)])
    assert [row["n"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [1000, 1000, 1000]


def test_languages_are_identified_once_per_text(spark):
    docs = table(spark, {1: "made up words of one language", 2: "other made up words"}).withColumn("lang", F.lit("en"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
