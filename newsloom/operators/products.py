"""Linking keywords to catalogue products and unnesting the product lists.

A product matches a keyword when its description contains the keyword as a
literal, case-sensitive substring.  Per keyword, matches are taken in
catalogue order (``ord``), the first row of each (product_code, fund_code)
is kept, then the first ``top`` of those.  Lists stay arrays until output,
so a product name containing ' / ' never splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.rows import fits_broadcast, pick_per_key

CATALOGUE_BROADCAST_LIMIT = 200_000
TOP_PRODUCTS = 10
MIN_PRODUCTS = 2
LIST_SEPARATOR = " / "


def match_products(keywords: DataFrame, products: DataFrame, by: Sequence[str] = ("keyword",),
                   keyword_col: str = "keyword",
                   broadcast_rows: int = CATALOGUE_BROADCAST_LIMIT) -> DataFrame:
    """(by..., ord, product_code, product_name, fund_code) for each match.

    A catalogue of a checked size is broadcast and every description tested.  A larger one
    is joined by equality: a description holds a keyword exactly if one of its substrings
    as long as some keyword is that keyword.
    """
    cat = products.filter(F.col("description").isNotNull()).select(
        "ord", "product_code", "product_name", "fund_code", "description")
    if fits_broadcast(products, broadcast_rows):
        pairs = keywords.join(F.broadcast(cat), F.col("description").contains(F.col(keyword_col)))
    else:
        lengths = keywords.agg(F.collect_set(F.length(keyword_col)).alias("_lengths"))
        pieces = F.array_distinct(F.flatten(F.transform("_lengths", lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("description") - n + 1, F.lit(1))),
            lambda i: F.substring(F.col("description"), i, n)))))
        parts = cat.crossJoin(F.broadcast(lengths)).withColumn("_part", F.explode(pieces))
        pairs = keywords.join(parts, F.col(keyword_col) == F.col("_part"))
    return pairs.select(*by, "ord", "product_code", "product_name", "fund_code")


def product_lists(matches: DataFrame, by: Sequence[str] = ("keyword",), top: int = TOP_PRODUCTS,
                  min_products: int = MIN_PRODUCTS) -> DataFrame:
    """Per keyword the kept products as an ordered array of structs.

    First row per (product_code, fund_code) in ``ord`` order, then the first
    ``top``; keywords with fewer than ``min_products`` are dropped.  Returns
    (by..., products, n_products).
    """
    by = list(by)
    first = pick_per_key(matches, by + ["product_code", "fund_code"], [F.col("ord")],
                         latest=False, cols=["ord", "product_name"])
    place = F.row_number().over(Window.partitionBy(*by).orderBy("ord", "product_code", "fund_code"))
    first = first.withColumn("_place", place).filter(F.col("_place") <= top)
    lists = first.groupBy(*by).agg(F.array_sort(F.collect_list(
        F.struct("ord", "product_code", "product_name", "fund_code"))).alias("products"))
    return (lists.withColumn("n_products", F.size("products").cast("int"))
            .filter(F.col("n_products") >= min_products))


def joined_lists(products_col: str = "products") -> list:
    """The three aligned ' / '-joined strings: names, codes and fund codes."""
    p = F.col(products_col)
    return [F.array_join(F.transform(p, lambda s: s["product_name"]), LIST_SEPARATOR).alias("product_names"),
            F.array_join(F.transform(p, lambda s: s["product_code"]), LIST_SEPARATOR).alias("product_codes"),
            F.array_join(F.transform(p, lambda s: s["fund_code"]), LIST_SEPARATOR).alias("fund_codes")]


def unnest_products(lists: DataFrame, by: Sequence[str] = ("keyword",),
                    products_col: str = "products") -> DataFrame:
    """One row per keyword and kept product, with its 1-based position."""
    return lists.select(*by, F.posexplode(products_col).alias("_pos", "_p")).select(
        *by, (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_p.product_code").alias("product_code"), F.col("_p.fund_code").alias("fund_code"),
        F.col("_p.product_name").alias("product_name"))
