"""Examples that fill in a middle: cuts by pattern, exact way back, odd texts."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from tessera.llm.fill_in_middle import (
    code_points, fill_in_middle, rearrange, restore, unit_ends, with_restored_text)

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Invented texts with odd white space, wide characters, sentinels and parts of sentinels.
TEXTS = [None, "", " ", "\n\t one", "one two ", "a b c d", "né à Genève 🎉 \n\n x" * 50,
         "has <P> inside", "<P <S < M> <<S ><", "word " * 300_000, "same text", "same text"]
MARKS = (b"<P>", b"<S>", b"<M>")


@pytest.mark.parametrize("text", [text for text in TEXTS if text])
def test_units_end_where_the_pattern_does(text):
    ends = [match.end() for match in UNIT.finditer(text)]
    data = text.encode()
    assert [code_points(data[:end]) for end in unit_ends(data)[:200]] == ends[:200]
    assert len(unit_ends(data)) == len(ends)


def test_every_cut_can_be_undone():
    text = "<P <S < M> é<<".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            before, middle, after = text[:first], text[first:second], text[second:]
            psm = rearrange(text, first, second, "psm", MARKS)
            spm = rearrange(text, first, second, "spm", MARKS)
            assert psm == b"<P>" + before + b"<S>" + after + b"<M>" + middle
            assert spm == b"<S>" + after + b"<P>" + before + b"<M>" + middle
            assert restore(psm, "psm", MARKS) == restore(spm, "spm", MARKS) == text


def _expected(doc, text, share, suffix_first):
    text, digits = text or "", sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    output = (f"<S>{after}<P>{before}<M>{middle}" if form == "spm"
              else f"<P>{before}<S>{after}<M>{middle}")
    return len(units), form, len(before), len(middle), output


@pytest.mark.parametrize("share, suffix_first", [(50, 80), (100, 0), (100, 100)])
def test_examples_follow_the_id(spark, share, suffix_first):
    rows = [*enumerate(TEXTS), (None, "no id here"), (3, TEXTS[3])]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "id long, text string, n string")
    made = with_restored_text(fill_in_middle(docs, "id", "text", share=share,
                                             suffix_first=suffix_first)).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    expected = [(doc, *_expected(doc, text, share, suffix_first), text or "") for doc, text in rows]
    assert sorted(map(tuple, made), key=key) == sorted(expected, key=key)


def test_text_ids_and_no_documents(spark):
    none = spark.createDataFrame([], "name string, text string")
    assert fill_in_middle(none, "name", "text").collect() == []
    named = spark.createDataFrame([("a", "some words here")], "name string, text string")
    assert with_restored_text(fill_in_middle(named, "name", "text")).first()["restored"] == "some words here"
