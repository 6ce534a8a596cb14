"""Quality rules: counts of a text's defects, and how much it reads like trusted text.

The main rule compares two multinomials over hashed word n-grams, one of trusted
documents and one of the whole corpus.  The log-likelihood ratio of a document, divided
by its number of n-grams, is held against a fixed threshold.  Everything runs in column
functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BUCKETS = 1 << 16
SAMPLE = 20_000
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
_SPACE = r"[\x20\x09-\x0D]+"


def with_words(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with its text's ``words``: runs of anything but ASCII white space."""
    return docs.withColumn("words", F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE),
                                             lambda word: word != ""))


def exploded_ngrams(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word with its hash bucket, ``one``, and that of the word and the next,
    ``two`` (null for the last word).  Rows of plain values stay in generated code."""
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = docs.select(*keep, F.inline(F.arrays_zip(F.col("words").alias("word"),
                                                     following.alias("following"))))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return pairs.select(*keep, bucket("word").alias("one"),
                        F.when(F.col("following").isNotNull(), bucket("word", "following"))
                        .alias("two"))


def bucket_counts(docs: DataFrame) -> dict[int, int]:
    """Number of n-grams of all ``docs`` in each bucket."""
    return dict(exploded_ngrams(docs).select(F.explode(F.array("one", "two")).alias("bucket"))
                .where("bucket is not null").groupBy("bucket").count().collect())


def log_ratios(every: dict[int, int], trusted: dict[int, int]) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted documents against all.

    Both multinomials are smoothed.  The trusted one leans on that of the corpus, so that a
    bucket of which little is known says little.
    """
    n, n_trusted = sum(every.values()) + BUCKETS, sum(trusted.values()) + BUCKETS
    share = [(every.get(bucket, 0) + 1) / n for bucket in range(BUCKETS)]
    return [log((trusted.get(bucket, 0) / p + BUCKETS) / n_trusted)
            for bucket, p in enumerate(share)]


def ngram_means(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``(id, text_key, ngram_mean)``: mean log-likelihood ratio of the n-grams of each document.

    The rows of a document are neighbours, so they are summed before they are shuffled.
    A document that occurs twice has twice the sum and twice the n-grams.
    """
    # One text, which the optimiser turns into a constant array; a literal for each bucket
    # would be an expression for each.
    weights = F.split(F.lit(" ".join(f"{ratio:.6f}" for ratio in ratios)), " ").cast("array<double>")
    ratio = F.get(weights, F.col("one")) + F.coalesce(F.get(weights, F.col("two")), F.lit(0.0))
    return (exploded_ngrams(docs, "id", "text_key").groupBy("id", "text_key")
            .agg((F.sum(ratio) / (F.count("one") + F.count("two"))).alias("ngram_mean")))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def may_repeat(words: Column) -> Column:
    """Whether three words in a row occur twice, as they do wherever a window does."""
    threes = F.transform(words, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.size(F.array_distinct(threes)) < F.size(words)


def windows_of(words: Column) -> Column:
    """Hash and place of a text's word windows, sorted.  Texts without a repeated window may
    get an empty list."""
    last = F.size(words) - WINDOW
    starts = F.when((last >= 0) & may_repeat(words), F.sequence(F.lit(0), last))
    return F.sort_array(F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, WINDOW)).alias("hash"), i.alias("at"))))


def repeated_words(windows: Column) -> Column:
    """Number of words in windows that occur twice or more; ``windows`` as sorted above.

    Equal windows are neighbours in the sorted list.  Each covers its words up to the start
    of the next repeated window.
    """
    repeated = F.filter(windows, lambda x, i: (
        F.coalesce(x["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get(windows, i + 1)["hash"], F.lit(False))))
    places = F.sort_array(F.transform(repeated, lambda x: x["at"].cast("long")))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda state, at: F.struct(
            (state["n"] + at + WINDOW - F.greatest(at, state["end"])).alias("n"),
            (at + WINDOW).alias("end")), lambda state: state["n"])
    return F.when(F.size(windows) > 1, covered).otherwise(F.lit(0).cast("long"))


def judge_documents(docs: DataFrame, id_col: str, text_col: str, trusted: DataFrame, *,
                    least_words: int = 20, most_repeated: int = 30,
                    threshold: float = -0.2, sample: int = SAMPLE) -> DataFrame:
    """Counts of defects and the verdict on every document.

    ``trusted (id)`` lists the documents whose text is a model for the rest; ``sample`` of
    them at most are read, chosen by a hash of the id.  The corpus is counted whole.  One row
    per document: ``id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or over ``most_repeated`` percent
    of them in repeated windows), ``ngram_score`` and ``kept``.  A null text is empty and
    fails.  Without trusted documents every score is the same and only the counts
    decide.  An empty table gives an empty result.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = trusted.select(F.col(trusted.columns[0]).alias("trusted_id")).distinct()
    chosen = marks.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(sample)
    models = plain.join(F.broadcast(chosen), plain["id"] == chosen["trusted_id"], "left_semi")
    ratios = log_ratios(*(bucket_counts(with_words(rows, F.col("text"))) for rows in (plain, models)))
    worded = with_words(plain, F.col("text")).withColumn("text_key", F.xxhash64("text"))
    counted = worded.withColumn("windows", windows_of(F.col("words")))
    text, words = F.coalesce("text", F.lit("")), F.col("words")
    measured = counted.select(
        "id", "text_key", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"))
    means = ngram_means(worded, ratios).toDF("mean_id", "mean_key", "ngram_mean")
    rows = measured.join(means, measured["id"].eqNullSafe(means["mean_id"])
                         & (measured["text_key"] == means["mean_key"]), "left")
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return (rows.drop("text_key", "mean_id", "mean_key")
            .withColumn("ngram_score", F.coalesce("ngram_mean", F.lit(0.0)))
            .drop("ngram_mean").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ngram_score") >= threshold)))
