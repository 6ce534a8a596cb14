"""Helpers shared by the document operators: columns, words, tokens, stored tables."""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# White space of the tokenizers' split patterns (Unicode White_Space).
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}]) ")
_BLOCK_CHARS = 1 << 20
_LONGEST_CACHED = 64
_ENDS = ".,;:!?$%&#*"
_LATIN_END = "\u0130"
# Byte-level vocabularies write bytes that are no visible Latin-1 characters as the
# letters from U+0100 on, in ascending order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
_SPACE_LETTER = chr(_BYTE_LETTERS[32])


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, whatever the case of its names."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder on shared storage and read it back.

    This cuts the lineage: later steps survive lost executors without redoing
    what led to ``df``.  The folder lies below the session's checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tessera-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table below a folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each document, under fixed names."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Rows of Arrow batches, turned into Python values one at a time."""
    for batch in batches:
        for row in zip(*(batch.column(name) for name in names), strict=True):
            yield tuple(value.as_py() for value in row)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096,
               size=lambda row: 0, most_bytes: int = 1 << 25) -> Iterator[pa.RecordBatch]:
    """Gather rows into Arrow batches, bounded by rows and by their summed ``size``."""
    held: list[tuple] = []
    held_bytes = 0
    for row in rows:
        held.append(row)
        held_bytes += size(row)
        if len(held) >= most or held_bytes >= most_bytes:
            yield _batch(held, schema)
            held, held_bytes = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type)
               for column, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Token ids of whole texts, with a bounded memory of pieces seen before.

    A text is cut before single spaces, where no split pattern of the supported
    tokenizers can reach across, so the ids of its pieces in a row are the ids of
    the text.  Texts with special tokens in them are encoded in one go.
    """

    _open: dict[str, TextEncoder] = {}

    def __init__(self, path: str, most_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_pieces = most_pieces
        # Whether a leading space is part of a word's ids.
        self.space = self.tokenizer.token_to_id("Ġthe") is not None
        self.lower = self.tokenizer.normalizer is not None
        self.known = _Pieces(self)

    @classmethod
    def of(cls, path: str) -> TextEncoder:
        """The encoder of a file, opened once per Python process."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for null."""
        if not text:
            return np.empty(0, np.uint32)
        if any(token in text for token in self.special):
            return np.array(self.whole(text), np.uint32)
        if len(text) <= _BLOCK_CHARS:
            return self._block(text)
        parts, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + _BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            parts.append(self._block(text[start:end]))
            start = end
        return np.concatenate(parts)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def piece(self, piece: str) -> bytes:
        """Ids of one piece; plain Latin letters need no splitting or normalising.

        Punctuation after the letters is a token of its own to every split pattern.
        """
        letters = piece.rstrip(_ENDS)
        word = letters.removeprefix(" ")
        if not word.isalpha() or not word.isascii() and max(word) >= _LATIN_END:
            return _packed(self.whole(piece))
        if len(letters) < len(piece):
            return self.known[letters] + self.known[piece[len(letters):]]
        word = word.lower() if self.lower else word
        if self.space and len(word) < len(letters):
            word = " " + word
        if word.isascii():
            plain = word.replace(" ", _SPACE_LETTER)
        else:
            plain = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return _packed([token.id for token in self.tokenizer.model.tokenize(plain)])

    def _block(self, text: str) -> np.ndarray:
        if len(self.known) > self.most_pieces:
            self.known.clear()
        found = map(self.known.__getitem__, _PIECE.findall(text))
        return np.frombuffer(b"".join(found), np.uint32)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Pieces(dict):
    """Packed ids by piece, filled on demand."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.piece(piece)
        if len(piece) <= _LONGEST_CACHED:
            self[piece] = ids
        return ids
