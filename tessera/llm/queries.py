"""Jobs over the ``documents`` table, each one operator with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import fill_in_middle, with_restored_text
from tessera.llm.language import identify_languages, learn_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack_documents
from tessera.llm.passages import strip_repeats
from tessera.llm.quality_classifier import classify_quality
from tessera.llm.quality_rules import judge_documents
from tessera.llm.recurrent_lm import score_documents
from tessera.llm.simhash import hex_digits, near_duplicate_classes
from tessera.llm.texts import WORD_PATTERN, read_documents, tokenizer_file
from tessera.llm.token_files import read_token_table, write_token_table
from tessera.llm.toxicity import learn_toxicity, score_toxicity
from tessera.session import job_dir


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources takes.

    Sources in code-point order weigh 3, 1 and 2 in turn and share 150% of all words; no
    document is taken more than twice.
    """
    docs = read_documents(spark, tables_dir)
    mix = mix_sources(docs, "doc_id", "source", F.regexp_count("text", F.lit(WORD_PATTERN)),
                      weights=[3, 1, 2], share=1.5, most_repeats=2)
    return mix.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files, read them back and list each document's ids
    by start, number and checksum."""
    import uuid

    path = job_dir(spark, tables_dir, "token_files", uuid.uuid4().hex)
    write_token_table(read_documents(spark, tables_dir), "doc_id", "text", path,
                      tokenizer=tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_table(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, at most 3 differing bits."""
    classes = near_duplicate_classes(read_documents(spark, tables_dir), "doc_id", "text",
                                     shingle=3, distance=3)
    return classes.select(F.col("id").alias("doc_id"),
                          hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out), "text", F.col("lang"))
    return identify_languages(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), fold("id", 5).eqNullSafe(0).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "shares")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens, one row per piece."""
    pieces = pack_documents(read_documents(spark, tables_dir), "doc_id", "text",
                            tokenizer=tokenizer_file("byte_bpe_50k.json"), end_id=0, length=1024)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length",
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths of the documents."""
    docs = read_documents(spark, tables_dir)
    held_out = fold("doc_id", 10) == 0
    return score_documents(docs, "doc_id", "text", ~held_out).select(
        F.col("id").alias("doc_id"), fold("id", 10).eqNullSafe(0).alias("held_out"), "n_tokens",
        "n_known", "train_tokens", "base_score", "score")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts and verdict of every document; documents marked as good and not toxic
    are the trusted ones."""
    trusted = (spark.read.parquet(f"{tables_dir}/labels.parquet")
               .where("quality = 1 and toxic = 0").select("doc_id"))
    return judge_documents(read_documents(spark, tables_dir), "doc_id", "text", trusted).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "ngram_score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = classify_quality(read_documents(spark, tables_dir), "doc_id", "text", labels,
                              F.col("quality"), learn_from=fold("doc_id", 3) != 1)
    return scores.select(F.col("id").alias("doc_id"), fold("id", 3).eqNullSafe(1).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    stripped, names = strip_repeats(docs, "doc_id", "text")
    return stripped.select("doc_id", names["n_bytes"], names["n_removed"], names["n_spans"],
                           F.sha2(names["kept"], 256).alias("kept_sha256"))


def middle_filling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as an example that fills in its middle, and of the text
    rebuilt from it."""
    examples = with_restored_text(fill_in_middle(read_documents(spark, tables_dir), "doc_id", "text"))
    return examples.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold("doc_id", 4) != 2)
    model = learn_toxicity(docs, "doc_id", "text", labels, F.col("toxic"))
    return score_toxicity(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), fold("id", 4).eqNullSafe(2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
