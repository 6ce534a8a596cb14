"""Spelling forms against a plain comparison of all words with each other."""

from __future__ import annotations

import random

import pytest

from tessera.llm.spelling import count_words, near_words, spelling_forms


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _near(counts: dict[str, int]) -> dict[str, set[str]]:
    return {a: {b for b in counts if _one_edit(a, b)} for a in counts}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words over few letters with single mistakes: short, long and repetitive ones."""
    dice = random.Random(4)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "ab", "ba", "abc", "éèàüñßö", "éèàüñßöÿ"}
    for length in (2, 3, 4, 7, 8, 9, 14, 15, 16, 17, 31, 32, 63, 64, 65, 200):
        for _ in range(6):
            word = "".join(dice.choice("abé") for _ in range(length))
            words.add(word)
            for _ in range(4):
                at = dice.randrange(length)
                words.add(word[:at] + dice.choice(["", "a", "bé"]) + word[at + dice.randrange(2):])
    return {word: dice.choice([1, 2, 3, 20, 30, 400, 400, 9000]) for word in words if len(word) > 1}


def test_all_near_words_are_found(spark, counts):
    rows = near_words(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert len(rows) == len({(r["word"], r["near"]) for r in rows})
    found = {word: {r["near"] for r in rows if r["word"] == word} for word in counts}
    assert found == _near(counts)
    assert all((r["n"], r["near_n"]) == (counts[r["word"]], counts[r["near"]]) for r in rows)


def test_forms_and_roots(spark, counts):
    near, form = _near(counts), {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling_forms(table).collect()}
    assert got == {word: (form.get(word), root(word), n, len(near[word]), counts.get(form.get(word)))
                   for word, n in counts.items()}
    assert any(root(word) != form[word] for word in form)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Straßen, straßen! STRASSEN", "x1straßen" * 2, "short words only",
             "elephant-elephant ELEPHANT", "ÉLÉPHANT élÉphant"]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    assert dict(count_words(docs, "text").collect()) == {"straßen": 3, "elephant": 3}
    assert dict(count_words(docs, "text", 7, 1).collect())["ÉlÉphant"] == 1


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_forms(none).collect() == []
    with pytest.raises(ValueError):
        spelling_forms(none, times=1)
