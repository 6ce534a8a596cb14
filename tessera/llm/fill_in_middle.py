"""Turns documents into training examples that fill in their middle.

A text is cut into prefix, middle and suffix.  Sentinels are inserted before each part, and
the parts are put into the order in which a model reads them: what surrounds the middle
first, the middle last.  The exchange happens inside the text's own buffer: reversing two
neighbouring segments and then both together swaps them.  The same rotation undoes it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import in_batches, rows_of

SENTINELS = ("<P>", "<S>", "<M>")


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white
    space at the end."""
    codes = np.frombuffer(data, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if data else ends


def code_points(data: bytes | memoryview) -> int:
    """Number of characters in a piece of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def swap_neighbours(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange two neighbouring segments of ``data`` in place by three reversals."""
    codes = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        codes[a:b] = codes[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str,
              sentinels: Sequence[bytes]) -> bytes:
    """``text``, cut at two places, with sentinels and in the order of ``form``.

    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle.
    """
    before, behind, inside = sentinels
    data = bytearray(text)
    data[second:second] = behind
    data[first:first] = inside
    data[:0] = before
    middle = first + len(before)
    suffix = second + len(before) + len(inside)
    swap_neighbours(data, middle if form == "psm" else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str, sentinels: Sequence[bytes]) -> bytes:
    """The text that ``rearrange`` was given; ``plain`` output is the text itself."""
    if form == "plain":
        return output
    before, behind, inside = sentinels
    data = bytearray(output)
    if form == "psm":
        swap_neighbours(data, data.index(behind), data.index(inside), len(data))
    else:
        swap_neighbours(data, 0, data.index(before), len(data))
    for sentinel in (behind, inside, before):
        place = data.index(sentinel)
        del data[place:place + len(sentinel)]
    return bytes(data)


def fill_in_middle(docs: DataFrame, id_col: str, text_col: str, *, seed: int = 42,
                   share: int = 50, suffix_first: int = 80,
                   sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """One training example for each document: ``id``, ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``n`` counts the units of the text, a word with the white space before it.  Of 100
    documents about ``share`` are rearranged, of these ``suffix_first`` in 100 with the suffix
    first (``spm``), the rest with the prefix first (``psm``).  The rest stays ``plain``, as do
    empty texts and texts that contain a sentinel.  Null texts are empty.  All choices follow
    from ``seed`` and the id, so equal ids are cut alike.  Sentinels must
    differ, and their first character may occur in them only there.
    """
    dice = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col).alias("id"), dice.alias("dice"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    marks = [sentinel.encode() for sentinel in sentinels]
    schema = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])

    def example(dice: str, text: bytes) -> tuple:
        cuts_and_form = [int(dice[i:i + 8], 16) for i in range(0, 32, 8)]
        ends = unit_ends(text)
        n = len(ends)
        if not text or cuts_and_form[2] % 100 >= share or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        first, second = (int(ends[k - 1]) if k else 0
                         for k in sorted(h % (n + 1) for h in cuts_and_form[:2]))
        form = "spm" if cuts_and_form[3] % 100 < suffix_first else "psm"
        view = memoryview(text)
        return (n, form, code_points(view[:first]), code_points(view[first:second]),
                rearrange(text, first, second, form, marks))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (example(*row) for row in rows_of([batch], "dice", "text"))
            start = 0
            for made in in_batches(rows, schema, size=lambda row: len(row[4])):
                ids = batch.column("id").slice(start, len(made))
                yield pa.RecordBatch.from_arrays([ids, *made.columns], names=["id", *schema.names])
                start += len(made)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(examples, f"id {kind}, n long, form string, prefix_chars long, "
                                     "middle_chars long, output binary").withColumn(
        "output", F.col("output").cast("string"))


def with_restored_text(examples: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``examples`` with the column ``restored``: the text that ``output`` and ``form`` stand for."""
    marks = [sentinel.encode() for sentinel in sentinels]
    rows = examples.withColumn("output", F.col("output").cast("binary")).withColumn(
        "restored", F.col("output"))
    place = rows.columns.index("restored")

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restore(*row, marks) for row in rows_of([batch], "output", "form")]
            yield batch.set_column(place, "restored", pa.array(texts, pa.binary()))

    return rows.mapInArrow(undo, rows.schema).withColumns(
        {name: F.col(name).cast("string") for name in ("output", "restored")})
