"""The text algorithms inside the corpus operators, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import archive, decontamination, language, passages, toxicity
from marquee.llm import personal_data as personal
from marquee.llm.shingles import mixed, shingle_sets, shingles, word_hashes

TEXTS = st.text(alphabet="abAB \n\té", max_size=60)


def words(text: str) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


@given(st.lists(st.none() | TEXTS, max_size=8))
@settings(max_examples=150, deadline=None)
def test_shingle_sets_match_word_tuples(texts):
    known: dict[frozenset, tuple] = {}
    for text, found in zip(texts, shingle_sets(pa.array(texts, pa.string()), 5), strict=True):
        own = words(text or "")
        expected = frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()
        assert len(found) == len(expected)
        assert known.setdefault(expected, tuple(found)) == tuple(found)
    assert len(set(known.values())) == len(known)


@given(st.text("abc", min_size=1, max_size=10), st.text("abcd", max_size=18))
@settings(max_examples=300, deadline=None)
def test_closest_end_is_the_edit_distance_to_a_part(item, text):
    last = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
        last = row
    assert decontamination.closest_end(item, text) == min((edits, end) for end, edits in enumerate(last))


def test_edited_items_are_found_and_strangers_are_not():
    item = "the quick brown fox jumps over the lazy dog and runs far away into the deep dark forest"
    matcher = decontamination.Matcher([(7, item)], 0.06)
    edited = item.replace("quick", "quack").replace("deep", "dep")
    assert [m["edits"] for m in matcher.find(f"One, two. {edited.upper()}! Three")] == [2]
    assert matcher.find(f"one two {item}")[0] == {"item_id": 7, "edits": 0, "first_word": 2, "n_words": 18}
    assert matcher.find("the quick brown fox sleeps") == matcher.find(None) == matcher.find("") == []


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@given(st.text("0123456789012345678. -+()@ab,%", max_size=50))
@settings(max_examples=500, deadline=None)
def test_strict_spans_match_plain_patterns(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    valid = {
        "email": lambda v: True,
        "ip": lambda v: all(int(part) <= 255 for part in v.split(".")),
        "card": lambda v: 14 <= len(digits(v)) <= 19 and personal.passes_luhn(digits(v)),
        "phone": lambda v: 10 <= len(digits(v)) <= 15,
    }
    expected = {
        (kind, *match.span())
        for kind, pattern in (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))
        for match in pattern.finditer(text)
        if valid[kind](match.group())
    }
    assert {span[:3] for span in personal.candidates(text) if span.strict} == expected


def test_a_passage_is_cut_alike_wherever_it_stands():
    numbers = np.random.default_rng(4).integers(0, 10_000, 400)
    passage = " ".join(f"w{n}" for n in numbers[:60])

    def cuts(before: int) -> set[int]:
        text = " ".join([*(f"w{n}" for n in numbers[100 : 100 + before]), passage, *(f"w{n}" for n in numbers[300:340])])
        hashes, _ = word_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        return set(passages.paragraphs(hashes)[2].tolist())

    assert len(cuts(0) & cuts(33) & cuts(150)) >= 3


@given(st.lists(st.integers(0, 9), min_size=5, max_size=16), st.integers(0, 3), st.integers(0, 3), st.integers(0, 9))
@settings(max_examples=300, deadline=None)
def test_similar_paragraphs_share_a_trimmed_form(word_ids, front, back, other):
    def forms(ids: list[int]) -> tuple[set, dict]:
        grams = shingles(mixed(np.array(ids, np.uint64)), 5)
        _, found, left = passages.trimmed_forms(grams, np.array([0]), np.array([len(grams)]), 75)
        return set(grams.tolist()), dict(zip(found.tolist(), left.tolist(), strict=True))

    ids = [10 * k + n for k, n in enumerate(word_ids)]
    (one, known), (two, found) = forms(ids), forms([*range(900, 900 + other % 2), *ids[front : max(front + 5, len(ids) - back)]])
    common = len(one & two)
    likes = max((n for form, n in known.items() if form in found), default=0)
    assert (4 * likes >= 3 * (len(one) + len(two) - likes)) == (4 * common >= 3 * len(one | two))


def test_bands_reach_the_wanted_recall():
    bands = passages.tuned_bands(75, 0.98)
    assert 1 - 0.25**bands >= 0.98 > 1 - 0.25 ** (bands - 1)


def test_cutting_words_keeps_the_rest_of_the_text():
    assert passages.cut_words("a  b\nc d", [{"first_word": 1, "n_words": 2}]) == "a  d"
    assert passages.cut_words(None, None) is None


def test_texts_without_letters_have_no_grams():
    assert not len(language.letter_grams("12 !?")) and not len(language.letter_grams(None))
    assert Counter(language.letter_grams("ab")) == Counter(language.letter_grams(" AB."))


def test_toxic_features_see_disguised_words_and_tolerate_empty_texts():
    # Insults made up for the test.
    plain, hidden = toxicity.features("you are an idiot", {}), toxicity.features("you are an id1ot", {})
    assert plain[0] > 0 and plain[6] > 0 and hidden[10] > plain[10]
    assert toxicity.features(None, {}) == toxicity.features("...", {}) == [0.0] * 12


def test_archive_records_refer_to_their_response():
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><script>x</script><p>a&amp;b<p>c <a href=/d>e</a>"
    about, text = archive.derive("<urn:uuid:1>", "http://example.org/x/", "2024-03-01T00:00:00Z", page)
    assert text["block"] == "a&b\nc e" and text["refers_to"] == about["refers_to"] == "<urn:uuid:1>"
    assert text["block_digest"] == archive.digest(b"a&b\nc e") and text["content_length"] == 7
    assert '"url": "http://example.org/d"' in about["block"] and archive.digest(page.encode()) in about["block"]
    assert [record["type"] for record in archive.derive("<urn:uuid:2>", None, None, None)] == ["metadata"]
