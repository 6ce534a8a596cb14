"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns documents with
the same columns; the last returns the pieces of the packed sequences.

All stages take nulls in any column, empty and very long texts, repeated rows and empty
tables.  Each says what becomes of them.  Further columns travel along unchanged up to the
last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import repeat_documents
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.quality_classifier import keep_good_documents
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.texts import read_documents, stored, tokenizer_file


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other.  Documents without an id stay; of a
    repeated id, all rows stay if one of its texts is good.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good_documents(docs, "doc_id", "text", labels, F.col("quality"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Null and empty texts are copies of each other.
    """
    return drop_near_duplicates(docs, "doc_id", "text", shingle=3, distance=3)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has.

    Earlier is the smaller id; null counts as the largest, and rows with equal ids leave each
    other alone.  Documents of which nothing is left go; null and empty texts stay.
    """
    return remove_repeated_passages(docs, "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A null source is a source of its own.  Texts without a word add nothing to the mix and are
    repeated as often as their source is on average, rounded by chance.
    """
    return repeat_documents(docs, "doc_id", "text", "source", weights=[3, 1, 2], share=1.5)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024; one row per piece.

    Null and empty texts are a single end token.
    """
    return pack_documents(docs, "doc_id", "text", tokenizer=tokenizer_file("byte_bpe_50k.json"),
                          end_id=0, length=1024).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", drop_passages),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
