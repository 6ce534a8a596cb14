"""Groups the spelling variants of words around their usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found by walking all words through a trie at once.  The trie is a table of
edges and the walk a table of states (word, position, node, edits); each level joins the two.

An edit in the second half of a word leaves its first half as it is, so a word enters the
trie below its own first half, where few words are left.  Edits in the first half are found
the same way in a second trie, of the words read backwards.  What is left of a word is cut
into at most ``LEVELS`` blocks, so the number of joins doesn't depend on its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import in_batches, stored

LETTERS = "A-Za-zÀ-ÿ"
LEVELS = 8
_MOST_HELD = 500_000


def count_words(docs: DataFrame, text_col: str, least_letters: int = 7,
                least_count: int = 2) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, A-Z in lower case.

    A word is a run of Latin letters.  Words with fewer letters or occurrences than asked
    for are left out.  Null texts have none.
    """
    # A run that is long enough is matched from its first letter to its last.
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text := text.as_py():
                    lower = text.encode("utf-8", "replace").lower().decode()
                    found.update(pattern.findall(lower))
                if len(found) > _MOST_HELD:
                    yield from in_batches(iter(found.items()), schema, most=1 << 16)
                    found.clear()
        yield from in_batches(iter(found.items()), schema, most=1 << 16)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _paths(words: DataFrame, *halves: Column) -> DataFrame:
    """Each word forwards and backwards, with the length ``half`` of its untouched start and
    the length ``block`` of the blocks that the rest is cut into."""
    ways = F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("path")),
                   F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("path")))
    return (words.select("word", "n", F.inline(ways))
            .withColumn("half", F.explode(F.array_distinct(F.array(*halves))))
            .withColumn("block", F.floor((F.col("half") + LEVELS) / LEVELS).cast("int")))


def _node(path: Column, length: Column) -> Column:
    """Number of the trie node that the first letters of a path lead to."""
    return F.xxhash64("backwards", "half", F.substring(path, F.lit(1), length))


def _letter_bit(letter: Column) -> Column:
    """One of 63 bits for a letter."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 63)


def _edges(paths: DataFrame, level: int) -> DataFrame:
    """Edges of one level: from ``node`` by the letters ``label`` to ``child``.

    ``ends`` is the count of the word that ends at the child, null if none does, and
    ``onward`` has the bits of the letters that follow there.
    """
    at = F.col("half") + level * F.col("block")
    to = F.least(at + F.col("block"), F.length("path"))
    return (paths.where(at < F.length("path"))
            .select(_node(F.col("path"), at).alias("node"),
                    F.substring("path", at + 1, F.col("block")).alias("label"),
                    _node(F.col("path"), to).alias("child"),
                    F.when(to == F.length("path"), F.col("n")).alias("ends"),
                    F.when(to < F.length("path"),
                           _letter_bit(F.substring("path", to + 1, F.lit(1)))).alias("onward"))
            .groupBy("node", "label", "child")
            .agg(F.max("ends").alias("ends"), F.bit_or("onward").alias("onward")))


def _unedited(paths: DataFrame, level: int) -> DataFrame:
    """States of all words that have followed their own path up to a level."""
    at = F.col("half") + level * F.col("block")
    return paths.where(at < F.length("path")).select(
        "word", "n", "backwards", "path", at.alias("position"),
        _node(F.col("path"), at).alias("node"), F.lit(0).alias("edits"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow, replace or delete letters along the edges of one level.

    The path of an edited state is the word it may lead to.  Replacements are only made by
    letters that sort lower: the other word of the pair finds the rest.
    """
    path, at, label = F.col("path"), F.col("position"), F.col("label")
    size = F.length(label)
    own, longer = (F.substring(path, at + 1, n) for n in (size, size + 1))
    one_edit = lambda text: F.levenshtein(text, label, 1) == 1
    moves = F.when(F.col("edits") == 1, F.array(F.lit("follow"))).otherwise(
        F.array(F.lit("replace"), F.lit("delete")))
    last = at + size + 1 == F.length(path)
    allowed = (F.when(F.col("move") == "follow", own == label)
               .when(F.col("move") == "replace",
                     (own > label) & (F.length(own) == size) & one_edit(own))
               .otherwise((F.length(longer) > size) & ((own != label) | last) & one_edit(longer)))
    skipped = size + F.when(F.col("move") == "delete", 1).otherwise(0)
    edited = F.when(F.col("move") == "follow", path).otherwise(F.concat(
        F.substring(path, F.lit(1), at), label, F.substring(path, at + skipped + 1, F.length(path))))
    whole = F.col("position") == F.length("path")
    goes_on = F.col("onward").bitwiseAND(
        _letter_bit(F.substring("path", F.col("position") + 1, F.lit(1)))) != 0
    return (states.join(edges, "node").withColumn("move", F.explode(moves)).where(allowed)
            .select("word", "n", "backwards", edited.alias("path"), (at + size).alias("position"),
                    F.col("child").alias("node"), F.lit(1).alias("edits"), "ends", "onward")
            .where(F.when(whole, F.col("ends").isNotNull()).otherwise(goes_on))
            .select("word", "n", "backwards", "path", "position", "node", "edits",
                    F.when(whole, F.col("ends")).alias("near_n")))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all near words of each of the distinct ``words (word, n)``.

    Words of a single letter are near to none.  Every pair is listed from both sides.
    """
    words = words.where(F.length("word") > 1)
    length = F.length("word")
    walkers = _paths(words, F.floor(length / 2).cast("int"))
    # A word can be reached by words of its own length and by those one letter longer.
    targets = _paths(words, F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int"))
    edited, found = None, []
    for level in range(LEVELS):
        states = _unedited(walkers, level)
        if edited is not None:
            states = states.unionByName(edited.where("near_n is null").drop("near_n"))
        edited = stored(_step(states, _edges(targets, level)), f"spelling-states-{level}")
        found.append(edited.where("near_n is not null"))
    near = F.when(F.col("backwards"), F.reverse("path")).otherwise(F.col("path"))
    pairs = (reduce(DataFrame.unionByName, found).select("word", "n", near.alias("near"), "near_n")
             .where(F.levenshtein("word", "near", 1) == 1).distinct())
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of each of the distinct ``words (word, n)``.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is at
    least ``times`` as frequent as the word, else null, and ``form_n`` its count.  ``n_near``
    counts all near words.  ``root`` follows the forms to the last; it is the word itself if
    it has no form.  Null words are left out.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = stored(words.select("word", "n").where("word is not null"), "words")
    usual = F.when(F.col("near_n") >= times * F.col("n"), F.struct((-F.col("near_n")).alias("less"),
                                                                   F.col("near").alias("form")))
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(usual).alias("best")))
    known = stored(words.join(near, "word", "left").select(
        "word", F.col("best.form").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.less")).alias("form_n")), "spelling-forms")
    # Counts grow by the factor ``times`` from form to form, which bounds the way to a root.
    # Each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(2.0, log(most, times) + 1), 2))):
        ahead = roots.toDF("root", "further")
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
