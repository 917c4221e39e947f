"""Dictionary, one-hot and multi-hot encoding of categorical values.

A dictionary is a DataFrame of ``code`` (0-based) and ``category``. Codes follow the dictionary's
order, so ordered categories can be compared by code. With ``by``, each group has its own dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import literal_array
from tablewright.functions.lookups import NOT_FOUND, indicator
from tablewright.operators.expand import create_literal_table
from tablewright.operators.grouping import with_group_aggregates
from tablewright.operators.ordering import number_rows
from tablewright.operators.reshape import Levels, get_level_column_names
from tablewright.operators.skew import look_up

# Vocabularies up to this size are inlined in the query plan as literals; larger ones are joined.
MAX_INLINE_VOCABULARY_SIZE = 2_000


def build_dictionary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a dictionary from a column's distinct non-null values, in sorted order."""
    values = df.select(*by, F.col(column).alias("category")).filter(
        F.isnotnull("category")
    )
    return _assign_codes(values.distinct(), ["category"], by)


def declare_dictionary(spark: SparkSession, categories: Sequence[str]) -> DataFrame:
    """Create a dictionary from a list of string categories, preserving their order."""
    records = [
        {"code": code, "category": category} for code, category in enumerate(categories)
    ]
    return create_literal_table(spark, records, "code: int, category: string")


def encode(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    name: str = "code",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the dictionary code of each value, using -1 for nulls and unknown values."""
    codes = dictionary.select(
        *by, F.col("category").alias(column), F.col("code").alias(name)
    )
    return look_up(df, codes, [*by, column]).withColumn(
        name, F.coalesce(name, F.lit(NOT_FOUND))
    )


def decode(
    df: DataFrame, code_col: str, dictionary: DataFrame, name: str = "category"
) -> DataFrame:
    """Add the category of each code, using null for codes that are not in the dictionary."""
    labels = dictionary.select(
        F.col("code").alias(code_col), F.col("category").alias(name)
    )
    return look_up(df, labels, [code_col])


def category_counts(
    df: DataFrame, column: str, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the dictionary with a row count ``n_rows`` per category, 0 for unused categories."""
    counts = df.groupBy(*by, F.col(column).alias("category")).agg(
        F.count("*").alias("n_rows")
    )
    return dictionary.join(counts, [*by, "category"], "left").select(
        *by, "code", "category", F.zeroifnull("n_rows").alias("n_rows")
    )


def drop_unused_categories(
    dictionary: DataFrame, df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Drop categories that do not occur in ``column`` and reassign codes, preserving order."""
    used_categories = category_counts(df, column, dictionary, by).filter(
        F.col("n_rows") > 0
    )
    return _assign_codes(used_categories, ["code"], by)


def one_hot_encode(
    df: DataFrame, column: str, levels: Levels | None = None, prefix: str = ""
) -> DataFrame:
    """Add a 0/1 indicator column per level. Null and unlisted values are encoded as all zeros."""
    names = get_level_column_names(df, column, levels)
    return df.withColumns(
        {prefix + name: indicator(column, level) for level, name in names.items()}
    )


def build_vocabulary(
    df: DataFrame, tags_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Build a dictionary from the strings in an array column, ordered by first occurrence."""
    exploded = df.select(*order_by, F.posexplode(tags_col).alias("_place", "category"))
    first_seen = exploded.groupBy("category").agg(
        F.min(F.struct(*order_by, "_place")).alias("_first")
    )
    return _assign_codes(first_seen, ["_first"])


def multi_hot_encode(
    df: DataFrame,
    keys: Sequence[str],
    tags_col: str,
    vocabulary: DataFrame,
    name: str = "indicators",
    inline_limit: int = MAX_INLINE_VOCABULARY_SIZE,
) -> DataFrame:
    """Add an array with a 0/1 indicator per vocabulary entry. ``keys`` must be a unique key."""
    entries = vocabulary.orderBy("code").take(inline_limit + 1)
    if len(entries) <= inline_limit:
        categories = literal_array([entry.category for entry in entries], "string")
        return df.withColumn(name, _build_indicator_array(categories, tags_col))

    exploded = df.select(*keys, F.explode(tags_col).alias("category"))
    encoded = look_up(exploded, vocabulary, ["category"])
    codes = encoded.groupBy(*keys).agg(F.collect_set("code").alias("_codes"))
    all_codes = F.sequence(F.lit(0), F.lit(vocabulary.count() - 1))
    with_codes = df.join(codes, list(keys), "left")
    return with_codes.withColumn(
        name, _build_indicator_array(all_codes, "_codes")
    ).drop("_codes")


def _build_indicator_array(entries: Column, array_col: str) -> Column:
    return F.transform(
        entries, lambda entry: indicator(F.array_contains(array_col, entry), True)
    )


def _assign_codes(
    categories: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    numbered = number_rows(categories, [*by, *order_by], "_code").rows
    code = F.col("_code")
    if by:
        numbered = with_group_aggregates(numbered, by, {"_start": F.min(code)})
        code -= F.col("_start")
    return numbered.select(*by, code.alias("code"), "category")
