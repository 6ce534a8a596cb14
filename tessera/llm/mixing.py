"""Mixing sources to target weights by dependent rounding.

A target of words for each source gives every document the same expected number of
copies.  The whole part is certain.  The fractions are rounded together: documents
are paired, and words move at random from one to the other until one of the two is in
or out, so that a source's number of words hardly changes while each document keeps its
chance.  Blocks of documents are rounded side by side; each hands on the one document
that is still open, and these are rounded in the next level of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import WORD_PATTERN, stored

BLOCK = 64


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Words to take from each row of ``sizes (source, source_size)``.

    Sources in ascending order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most_repeats`` times its source;
    the excess goes to the others by weight.  Adds ``source_number`` and ``target``.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(every)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          F.pmod(number - 1, F.lit(len(weights))) + 1)
    named = sizes.select("source", "source_size", number.alias("source_number"),
                         weight.alias("weight"),
                         (F.col("source_size") * float(most_repeats)).alias("most"))
    # In order of how soon a source reaches its limit, the first that would not reach
    # it sets the words for each unit of weight of itself and all that follow.
    ranked = Window.orderBy(F.col("most") / F.col("weight"), "source_number")
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * float(share)
              - (F.sum("most").over(ranked) - F.col("most")))
             / (F.sum("weight").over(whole) - F.sum("weight").over(ranked) + F.col("weight")))
    levels = named.withColumn("level", level).withColumn("rank", F.row_number().over(ranked))
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"),
                  F.struct("rank", "level"))
    first = F.min(free).over(whole)["level"]
    return levels.select(
        "source", "source_size", "source_number",
        F.least(F.col("most"), F.coalesce(first * F.col("weight"), F.col("most")))
        .alias("target"))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size: Column, *,
                weights: list[float], share: float = 1.0, most_repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """Number of copies of each document in a mix of sources.

    One row per row of ``docs``: ``id``, ``source``, ``size``, ``source_size``,
    ``target`` (of the source) and ``copies``, at most ``most_repeats``.  The same
    table and seed give the same mix.  Rows equal in id, source and size are taken
    equally often.  A null source is a source, a null size is 0, and an empty table
    gives an empty mix.  Documents of size 0 add nothing and are rounded on their own.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights, share, most_repeats), "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(
        F.lit(float(share)))
    wanted = F.least(wanted, F.lit(float(most_repeats)))
    items = (sized.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
             .join(targets.withColumnRenamed("source", "name"),
                   F.col("source").eqNullSafe(F.col("name")))
             .select("source_number", "id", "size", "rows", F.floor(wanted).alias("whole"),
                     (wanted - F.floor(wanted)).alias("open")))
    rounded = _round_together(items, seed)
    return (rounded.join(targets, "source_number")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.col("taken")).alias("copies")))


def _chance(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _round_together(items: DataFrame, seed: int) -> DataFrame:
    """``items`` with ``taken`` (0 or 1) in place of the fraction ``open``.

    Words move only within a source, so its total changes by one document at most.
    """
    alone = (F.col("size") == 0) | (F.col("open") == 0)
    by_itself = (_chance(F.lit(seed), "id", "size") < F.col("open")).cast("int")
    done = items.where(alone).withColumn("taken", by_itself).drop("open")
    left, level = items.where(~alone), 0
    while True:
        blocks = left.groupBy("source_number").agg(
            F.ceil(F.count("*") / BLOCK).alias("blocks"))
        largest = blocks.agg(F.max("blocks")).first()[0]
        if largest is None:
            return done
        dealt = left.join(blocks, "source_number").withColumn(
            "block", F.pmod(F.xxhash64(F.lit(seed + level), "id", "size"), F.col("blocks")))
        rounded = stored(_round_blocks(dealt, seed + level), "rounding")
        columns = ["source_number", "id", "size", "rows", "whole"]
        settled = rounded.where("taken is not null").select(*columns, "taken")
        left = rounded.where("taken is null").select(*columns, "open")
        done = done.unionByName(settled)
        if largest <= 1:
            last = (_chance(F.lit(seed - 1), "id", "size") < F.col("open")).cast("int")
            return done.unionByName(left.withColumn("taken", last).drop("open"))
        level += 1


def _round_blocks(dealt: DataFrame, seed: int) -> DataFrame:
    """Round each block of items pair by pair; one item of each block may stay open."""
    # Large documents come first, so that a small one is left to stay open.
    order = F.struct(-F.col("size") * F.col("rows"), _chance(F.lit(seed), "id", "size"))
    item = F.struct(order.alias("order"), "id", "size", "rows",
                    "whole", "open", F.lit(None).cast("int").alias("taken"))
    blocks = dealt.groupBy("source_number", "block").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    start = F.struct(F.element_at("items", 1).alias("held"),
                     F.filter("items", lambda x: F.lit(False)).alias("settled"))
    pairs = F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
                        start, lambda state, other: _pair(state, other, seed))
    return (blocks.select("source_number", pairs.alias("state"))
            .select("source_number", F.explode(F.concat(
                "state.settled", F.array("state.held"))).alias("item"))
            .select("source_number", "item.*").drop("order"))


def _pair(state: Column, other: Column, seed: int) -> Column:
    """Move words between the item held open and another until one of them is settled."""
    held = state["held"]
    a, b = held["open"], other["open"]
    words_a, words_b = (x["size"] * x["rows"] for x in (held, other))
    up = F.least((1 - a) * words_a, b * words_b)
    down = F.least(a * words_a, (1 - b) * words_b)
    rises = _chance(F.lit(seed), held["id"], other["id"], held["size"], other["size"]) \
        * (up + down) < down
    held_out = F.when(rises, (1 - a) * words_a <= b * words_b).otherwise(
        a * words_a <= (1 - b) * words_b)
    new_a = F.when(rises, a + up / words_a).otherwise(a - down / words_a)
    new_b = F.when(rises, b - up / words_b).otherwise(b + down / words_b)
    # The settled item goes to 1 when it rose and to 0 when it fell.
    settled = F.when(held_out, held.withField("taken", rises.cast("int"))).otherwise(
        other.withField("taken", (~rises).cast("int")))
    still = F.when(held_out, other.withField("open", new_b)).otherwise(
        held.withField("open", new_a))
    return F.struct(still.alias("held"),
                    F.concat(state["settled"], F.array(settled)).alias("settled"))


def repeat_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, *,
                     weights: list[float], share: float = 1.0, most_repeats: int = 2,
                     seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; columns stay as they are."""
    count = F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN))
    mix = mix_sources(docs, id_col, source_col, count, weights=weights, share=share,
                      most_repeats=most_repeats, seed=seed)
    copies = (mix.where("copies > 0").groupBy("id", "source", "size")
              .agg(F.max("copies").cast("int").alias("copies")))
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD_PATTERN)), F.lit(0))
    return (docs.join(copies, docs[id_col].eqNullSafe(copies["id"])
                      & docs[source_col].eqNullSafe(copies["source"]) & (size == copies["size"]))
            .withColumn(_copy_name(docs), F.explode(F.sequence(F.lit(1), copies["copies"])))
            .select(*[docs[name] for name in docs.columns]))


def _copy_name(docs: DataFrame) -> str:
    from tessera.llm.texts import free_name

    return free_name(docs, "copy_number")
