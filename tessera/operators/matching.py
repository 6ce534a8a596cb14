"""Fuzzy name lookup against a vocabulary, address normalisation and census fallback.

Fuzzy lookup replaces a name by its best vocabulary match when the similarity
score is above a threshold.  The score is ``100 * (1 - edit distance / longer
length)`` on folded text (no accents, lower case, letters, digits and single
spaces), the better of the plain form and the form with words sorted.

The work is keyed on *distinct* names, never on rows, and candidates are found
by a join instead of scoring every name against every vocabulary entry: with a
threshold of 200/3 or more, two folded strings of at least two characters that
pass must share a character bigram (each edit destroys at most two of the
longer string's bigrams, and a passing score allows too few edits to destroy
them all), so joining on shared bigrams finds every pair that can pass.
Only a few bigrams of each string take part.  With at most ``e`` edits, each
string has at most ``2 * e`` bigrams that the other lacks; so the first bigram
that both have, in any fixed order, is among the first ``2 * e + 1`` of either.
The order goes from rare to common, which keeps frequent bigrams out of the join.
Shorter strings pass only when equal, which an equality join covers.  The join
key also carries the vocabulary entry's length, restricted to the band a
passing pair allows.  Surviving pairs are scored with Spark's bounded
``levenshtein``.  The result is exact, not an approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import bigrams, fold, sort_words
from tessera.operators import cleaning

DEFAULT_THRESHOLD = 87.0
_COUNTERS = 4096  # bigrams are counted by hash, so that the counts have a fixed size


def _forms(df: DataFrame, prefix: str) -> DataFrame:
    """Distinct (field, value) rows with folded plain and word-sorted forms."""
    raw = F.col(f"{prefix}raw")
    return (df.where(F.col("value").isNotNull()).distinct()
            .select("field", F.col("value").alias(f"{prefix}raw"))
            .withColumn(f"{prefix}plain", fold(raw))
            .withColumn(f"{prefix}sorted", sort_words(F.col(f"{prefix}plain")))
            .withColumn(f"{prefix}len", F.length(f"{prefix}plain")))


def _counter(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(_COUNTERS))


def _bigram_counts(vocabulary: DataFrame) -> DataFrame:
    """One row per field: how many vocabulary entries each bigram leads to."""
    grams = F.explode(F.concat(bigrams(F.col("v_plain")), bigrams(F.col("v_sorted"))))
    return (vocabulary.select("field", grams.alias("gram"))
            .groupBy("field", _counter(F.col("gram")).alias("counter")).agg(F.count("*").alias("n"))
            .groupBy("field").agg(F.map_from_entries(F.collect_list(F.struct("counter", "n")))
                                  .alias("counts")))


def _postings(forms: DataFrame, prefix: str, counts: DataFrame, c: float) -> DataFrame:
    """Blocking keys of each folded value: the rarest bigrams of both forms, plus the
    whole forms themselves so that equal short strings also meet."""
    longest = F.floor(F.col(f"{prefix}len") / F.lit(1.0 - c) + F.lit(1e-9))
    enough = (2 * F.floor(longest * F.lit(c) + F.lit(1e-9)) + 1).cast("int")

    def rarest(form: Column, mark: str) -> Column:
        ranked = F.array_sort(F.transform(bigrams(form), lambda g: F.struct(
            F.coalesce(F.try_element_at("counts", _counter(g)), F.lit(0)).alias("n"), g.alias("gram"))))
        return F.transform(F.slice(ranked, F.lit(1), enough), lambda x: F.concat(F.lit(mark), x["gram"]))

    plain, srt = F.col(f"{prefix}plain"), F.col(f"{prefix}sorted")
    keys = F.concat(rarest(plain, "p:"), rarest(srt, "s:"),
                    F.array(F.concat(F.lit("P="), plain), F.concat(F.lit("S="), srt)))
    return forms.join(F.broadcast(counts), "field", "left").select(
        *[forms[name] for name in forms.columns], F.explode(keys).alias("block"))


def _score(a: Column, b: Column, la: Column, lb: Column, max_edits: Column) -> Column:
    longest = F.greatest(la, lb)
    dist = F.call_function("levenshtein", a, b, max_edits)
    score = F.lit(100.0) * (F.lit(1.0) - dist / longest)
    return F.when(longest == 0, F.lit(100.0)).when(dist < 0, F.lit(None)).otherwise(score)


def best_matches(names: DataFrame, vocabulary: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each distinct (field, name), its best vocabulary entry of the same field.

    ``names`` and ``vocabulary`` have string columns ``field`` and ``value``.
    Returns ``field, original, corrected, score`` for names whose best match
    scores above ``threshold``; ties go to the smallest entry by code point.
    """
    if threshold * 3.0 < 200.0:
        raise ValueError("candidate search by shared bigrams needs a threshold of at least 200/3")
    c = (100.0 - threshold) / 100.0
    # A passing pair differs in length by at most c times the longer length, so
    # each name only meets entries of lengths in [len*(1-c), len/(1-c)]; the
    # name's postings are repeated once per such length and joined on it.
    n_len = F.col("n_len")
    lengths = F.sequence(F.ceil(n_len * F.lit(1.0 - c) - F.lit(1e-9)).cast("int"),
                         F.floor(n_len / F.lit(1.0 - c) + F.lit(1e-9)).cast("int"))
    entries = _forms(vocabulary, "v_")
    counts = _bigram_counts(entries)
    n = (_postings(_forms(names, "n_"), "n_", counts, c)
         .withColumn("band", F.explode(lengths)))
    v = (_postings(entries, "v_", counts, c).withColumnRenamed("field", "v_field")
         .withColumn("v_band", F.col("v_len")))
    # Largest edit count whose score can still pass the threshold.
    longest = F.greatest(F.col("n_len"), F.col("v_len"))
    max_edits = F.floor(longest * F.lit(c) + F.lit(1e-9)).cast("int")
    pairs = (n.join(v, (n.field == v.v_field) & (n.block == v.block) & (n.band == v.v_band))
             .where(F.abs(F.col("n_len") - F.col("v_len")) <= max_edits)
             .select("field", "n_raw", "v_raw", "n_plain", "n_sorted", "n_len",
                     "v_plain", "v_sorted", "v_len")
             .dropDuplicates(["field", "n_raw", "v_raw"]))
    score = F.greatest(
        _score(F.col("n_plain"), F.col("v_plain"), F.col("n_len"), F.col("v_len"), max_edits),
        _score(F.col("n_sorted"), F.col("v_sorted"), F.col("n_len"), F.col("v_len"), max_edits))
    scored = pairs.select("field", "n_raw", "v_raw", score.alias("score")).where(
        F.col("score") > F.lit(threshold))
    best = scored.groupBy("field", "n_raw").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("v_raw").alias("v"))).alias("b"))
    return best.select("field", F.col("n_raw").alias("original"),
                       F.col("b.v").alias("corrected"), (-F.col("b.neg")).alias("score"))


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(field, value) rows of the given string columns."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("fv")).select("fv.field", "fv.value")


def fuzzy_lookup(rows: DataFrame, vocab_source: DataFrame, columns: Sequence[str],
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Replace each value of ``columns`` by its best match in the same column of
    ``vocab_source`` when it scores above ``threshold``; otherwise keep it.

    All columns are matched in one pass over their distinct values.  The
    corrections are pivoted to one row per original text, so the joins back to
    the rows all read the same small table (its exchange is computed once).
    """
    fixes = best_matches(_stack(rows, columns), _stack(vocab_source, columns), threshold)
    wide = fixes.groupBy("original").agg(*[
        F.max(F.when(F.col("field") == c, F.col("corrected"))).alias(f"fix_{i}")
        for i, c in enumerate(columns)])
    out = rows
    for i, c in enumerate(columns):
        side = wide.select(F.col("original").alias(f"__orig_{i}"), F.col(f"fix_{i}").alias(f"__fix_{i}"))
        out = (out.join(side, out[c] == side[f"__orig_{i}"], "left")
               .withColumn(c, F.coalesce(F.col(f"__fix_{i}"), F.col(c)))
               .drop(f"__orig_{i}", f"__fix_{i}"))
    return out


def fuzzy_corrections(rows: DataFrame, vocab_source: DataFrame, columns: Sequence[str],
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every value the lookup changes: field, original, corrected, score, rows."""
    stacked = _stack(rows, columns).where(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    fixes = best_matches(counts.select("field", "value"), _stack(vocab_source, columns),
                         threshold)
    joined = fixes.join(counts, (fixes.field == counts.field) & (fixes.original == counts.value))
    return (joined.where(F.col("original") != F.col("corrected"))
            .select(fixes.field, "original", "corrected",
                    F.round("score", 1).alias("score"), "rows"))


ADMIN_LEVELS = ["province", "county", "district"]


def normalize_addresses(addresses: DataFrame, census: DataFrame,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Clean province, county, district and neighbourhood names that match the census."""
    names = cleaning.rewrite_names(cleaning.admin_names(addresses))
    fixed = fuzzy_lookup(names, census, ADMIN_LEVELS, threshold)
    return fixed.select("hex_id", *ADMIN_LEVELS, "neighbourhood")


def census_fallback_join(normalized: DataFrame, census_ratio: DataFrame,
                         probe: str = "pop_density_km2") -> DataFrame:
    """Join census by district; where the probe value is missing use the county's row.

    The first join only decides the district: where ``probe`` is null (no match,
    or a match without a value) the district becomes the county, even if the
    second join then finds nothing.  Repeated census keys multiply rows.
    """
    keys = ADMIN_LEVELS
    first = normalized.join(census_ratio.select(*keys, probe), keys, "left")
    decided = first.withColumn(
        "district", F.when(F.col(probe).isNull(), F.col("county")).otherwise(F.col("district")))
    decided = decided.select("hex_id", *keys, "neighbourhood")
    extra = [c for c in census_ratio.columns if c not in keys]
    return decided.join(census_ratio, keys, "left").select(
        "hex_id", *keys, "neighbourhood", *extra)


def fallback_with_before(normalized: DataFrame, census_ratio: DataFrame,
                         probe: str = "pop_density_km2") -> DataFrame:
    """Like ``census_fallback_join``, keeping the district before the fallback
    and whether the second join found a census row."""
    keys = ADMIN_LEVELS
    first = normalized.withColumn("district_before", F.col("district")).join(
        census_ratio.select(*keys, probe), keys, "left")
    decided = first.withColumn(
        "district", F.when(F.col(probe).isNull(), F.col("county")).otherwise(F.col("district")))
    decided = decided.select("hex_id", *keys, "neighbourhood", "district_before")
    marked = census_ratio.select(*keys, probe, F.lit(True).alias("__found"))
    return decided.join(marked, keys, "left").select(
        "hex_id", *keys, "neighbourhood", "district_before", probe,
        F.coalesce("__found", F.lit(False)).alias("census_found"))
