"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from ordersight.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words: dict[str, int], ratio: int = 10) -> list[tuple]:
    near = {w: sorted((-words[v], v) for v in words if v != w and one_edit(w, v)) for w in words}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= ratio * words[w] and -v[0][0] > words[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def found(words) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(words).collect())


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): 10 ** rng.randint(0, 4) for _ in range(500)}
    words |= {"": 3, "aaaa": 50, "aaaaa": 5, "aaaaaa": 500, "𝒳bcd": 2, "ybcd": 30}
    # The long words differ at the start, in the middle and at the end; all others share one long start.
    long = "ab" * 700
    words |= {long: 1000, long[1:]: 10, long[:700] + "x" + long[701:]: 10, long[:-1]: 1, long + "c": 1, long + "cd": 5}
    words |= {"samestart" + "".join(rng.choices("xyz", k=4)): rng.randint(1, 90) for _ in range(60)}
    assert found(spark.createDataFrame(list(words.items()), "word string, n bigint")) == expected(words)


def test_forms_lead_to_one_root(spark):
    words = {"colour": 10_000, "colou": 1000, "colo": 100, "col": 10, "co": 1}
    rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {r.root for r in rows} == {"colour"}


def test_null_repeated_and_no_words(spark):
    rows = [("harbour", 4, 1), ("harbour", 16, 2), ("harbor", None, 3), ("harbor", 2, 4), (None, 9, 5)]
    words = spark.createDataFrame(rows, "word string, n bigint, id int")
    assert found(words) == [("harbor", "harbour", "harbour", 2, 1, 20), ("harbour", "", "harbour", 20, 1, 0)]
    assert found(words.limit(0)) == []
