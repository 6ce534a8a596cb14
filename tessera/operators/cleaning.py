"""Cleaning operators for the address, census and price tables.

All rules are arguments with the values this project needs as defaults.  Every
rule is a column expression, so a cleaning step is one projection; strict steps
raise inside the task (``raise_error``) and fail the job with the bad value in
the message, before any output is committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import replace_first, strip_prefix

# ISO 3166-2 subdivision codes of Ecuador and their province names.
PROVINCE_CODES = {
    "EC-A": "Azuay", "EC-B": "Bolívar", "EC-F": "Cañar", "EC-C": "Carchi",
    "EC-H": "Chimborazo", "EC-X": "Cotopaxi", "EC-O": "El Oro", "EC-E": "Esmeraldas",
    "EC-W": "Galápagos", "EC-G": "Guayas", "EC-I": "Imbabura", "EC-L": "Loja",
    "EC-R": "Los Ríos", "EC-M": "Manabí", "EC-S": "Morona Santiago", "EC-N": "Napo",
    "EC-D": "Orellana", "EC-Y": "Pastaza", "EC-P": "Pichincha", "EC-SE": "Santa Elena",
    "EC-SD": "Santo Domingo de los Tsáchilas", "EC-U": "Sucumbíos",
    "EC-T": "Tungurahua", "EC-Z": "Zamora Chinchipe",
}

# Place columns of the geocoder, in priority order, for each admin level.
HIERARCHY = {
    "county": ["county", "city", "town"],
    "district": ["city", "town", "city_district", "municipality", "village"],
    "neighbourhood": ["locality", "suburb", "neighbourhood", "hamlet",
                      "isolated_dwelling", "quarter"],
}

# Ordered rewrite rules per admin level: ("prefix", text) strips a leading text,
# ("first", old, new) replaces the first occurrence of ``old``.
REWRITE_RULES = {
    "province": [("first", "Santo Domingo de los Tsáchilas", "Santo Domingo De Los Tsáchilas")],
    "county": [("first", "Sangolqui", "Rumiñahui"), ("first", "Machachi", "Mejía")],
    "district": [("prefix", "Parroquia "),
                 ("first", "Ibarra", "San Miguel De Ibarra"),
                 ("first", "Durán", "Eloy Alfaro"),
                 ("first", "Santo Domingo", "Santo Domingo De Los Colorados")],
}

# A plain decimal number: sign, digits, optional fraction, optional exponent; nothing else.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strict_lookup(col: Column, mapping: dict[str, str], what: str) -> Column:
    """Mapped value; null stays null; any other unknown value fails the job."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    mapped = F.create_map(*pairs)[col]
    fail = F.raise_error(F.concat(F.lit(f"unknown {what}: '"), col, F.lit("'")))
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        mapped.isNull(), fail.cast("string")).otherwise(mapped)


def strict_double(col: Column, name: str, sentinel: str | None = None) -> Column:
    """Text to double: null stays null, ``sentinel`` becomes null, non-numbers fail."""
    text = col.cast("string")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    fail = F.raise_error(F.concat(F.lit(f"column {name}: not a number: '"), text, F.lit("'")))
    out = F.when(text.isNull(), F.lit(None).cast("double"))
    if sentinel is not None:
        out = out.when(text == F.lit(sentinel), F.lit(None).cast("double"))
    return out.when(value.isNull(), fail.cast("double")).otherwise(value)


def province_from_code(addresses: DataFrame, code_col: str = "iso3166_2_lvl4",
                       mapping: dict[str, str] = PROVINCE_CODES) -> DataFrame:
    return addresses.select(
        "hex_id", F.col(code_col).alias("code"),
        strict_lookup(F.col(code_col), mapping, "province code").alias("province"))


def coalesce_hierarchy(addresses: DataFrame,
                       hierarchy: dict[str, Sequence[str]] = HIERARCHY) -> DataFrame:
    """First non-null place column per admin level; empty strings count as values."""
    return addresses.select(
        "hex_id", *[F.coalesce(*[F.col(c) for c in cols]).alias(level)
                    for level, cols in hierarchy.items()])


def apply_rules(col: Column, rules: Sequence[tuple]) -> Column:
    for rule in rules:
        if rule[0] == "prefix":
            col = strip_prefix(col, rule[1])
        elif rule[0] == "first":
            col = replace_first(col, rule[1], rule[2])
        else:
            raise ValueError(f"unknown rule kind {rule[0]!r}")
    return col


def admin_names(addresses: DataFrame, code_col: str = "iso3166_2_lvl4",
                mapping: dict[str, str] = PROVINCE_CODES,
                hierarchy: dict[str, Sequence[str]] = HIERARCHY) -> DataFrame:
    """hex_id, province (strict code lookup), county, district, neighbourhood."""
    return addresses.select(
        "hex_id",
        strict_lookup(F.col(code_col), mapping, "province code").alias("province"),
        *[F.coalesce(*[F.col(c) for c in cols]).alias(level)
          for level, cols in hierarchy.items()])


def rewrite_names(names: DataFrame, rules: dict[str, Sequence[tuple]] = REWRITE_RULES) -> DataFrame:
    """Apply each level's ordered rules; other columns pass through."""
    return names.withColumns({level: apply_rules(F.col(level), r) for level, r in rules.items()})


def census_ratios(census: DataFrame, yes: str = "_y", no: str = "_n") -> DataFrame:
    """Each ``<stem>_y`` becomes ``y / (y + n)``; the ``_n`` columns are dropped.

    Pairs are matched by stem; an unpaired column fails.  ``0 / 0`` gives null.
    """
    cols = census.columns
    ys = {c[: -len(yes)]: c for c in cols if c.endswith(yes)}
    ns = {c[: -len(no)]: c for c in cols if c.endswith(no)}
    unpaired = sorted(set(ys) ^ set(ns))
    if unpaired:
        raise ValueError(f"yes/no columns without a partner: {unpaired}")
    no_cols, yes_cols = set(ns.values()), set(ys.values())
    out = []
    for c in cols:
        if c in no_cols:
            continue
        if c in yes_cols:
            y, n = F.col(f"`{c}`").cast("double"), F.col(f"`{ns[c[: -len(yes)]]}`").cast("double")
            out.append(F.when((y + n) != 0, y / (y + n)).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return census.select(*out)


def cast_prices(prices: DataFrame, key: str = "city", sentinel: str = "-") -> DataFrame:
    """Every non-key column to double; the whole-value sentinel becomes null."""
    return prices.select(
        F.col(key), *[strict_double(F.col(f"`{c}`"), c, sentinel).alias(c)
                      for c in prices.columns if c != key])


def impute_means(df: DataFrame, key: str = "city") -> DataFrame:
    """Fill nulls of every non-key column with that column's mean over all rows.

    The means form one row of statistics computed by a single aggregate and
    become literals of the fill projection; an all-null column stays null.
    """
    values = [c for c in df.columns if c != key]
    stats = df.agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in values]).first()
    return df.select(F.col(key), *[
        F.coalesce(F.col(f"`{c}`"), F.lit(stats[c]).cast("double")).alias(c) for c in values])


def mean_per_key(df: DataFrame, key: str = "city") -> DataFrame:
    """Mean of every value column per key; a null key forms its own group."""
    values = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in values])


def price_summary(prices: DataFrame, key: str = "city") -> DataFrame:
    """Sentinel removal, strict cast, table-wide mean fill, then the mean per city."""
    return prices.transform(cast_prices, key).transform(impute_means, key).transform(
        mean_per_key, key)
