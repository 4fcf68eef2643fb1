"""Catalogue search by literal name substring, with an optional category filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import order_by_score_desc
from shelfrank.operators.recommend import DETAILS
from shelfrank.plans.lineage import materialize, measure, settled
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.skew import lookup_join

_NGRAM_LENGTH = 4


def find_products(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per search (search_id, query_text, categories) and matching product.

    To avoid a cross join, each search is indexed by the leading n-gram of its text, or by its
    categories if it has no text. A product is compared only with searches indexed by its category
    or by an n-gram of its name. Extra columns of ``products`` are preserved.
    """
    text = F.col("text")
    no_category_filter = F.coalesce(F.array_size("categories"), F.lit(0)) == 0
    search_keys = F.when(
        (text == "") & ~no_category_filter,
        F.transform(F.array_distinct("categories"), _category_index_key),
    ).otherwise(F.array(F.left(text, F.lit(_NGRAM_LENGTH))))
    search_index = materialize(
        searches.select(
            "search_id", "categories", _normalize_text("query_text").alias("text")
        ).withColumn("heading", F.explode(search_keys)),
        run_lengths=F.collect_set(F.least(F.length(text), F.lit(_NGRAM_LENGTH))),
    )

    normalized_products = products.withColumn("name", _normalize_text("product_name"))
    ngrams = [
        _char_ngrams(F.col("name"), n) for n in search_index.metrics["run_lengths"]
    ]
    index_key = F.explode(
        F.array_distinct(
            F.concat(F.array(_category_index_key(F.col("category"))), *ngrams)
        )
    )
    if search_index.is_small:
        # A broadcast join needs no shuffle, so each exploded row can carry all product columns.
        candidates = lookup_join(
            normalized_products.withColumn("heading", index_key),
            search_index,
            "heading",
        )
    else:
        product_keys = normalized_products.select(
            "product_id", index_key.alias("heading")
        )
        candidates = lookup_join(
            lookup_join(product_keys, search_index, "heading"),
            measure(normalized_products),
            "product_id",
        )
    return (
        candidates.where(F.contains("name", text))
        .where(no_category_filter | F.array_contains("categories", F.col("category")))
        .select("search_id", *DETAILS, *products.drop(*DETAILS).columns)
    )


def _normalize_text(text_col: str) -> Column:
    return F.lower(F.coalesce(text_col, F.lit("")))


def _category_index_key(category: Column) -> Column:
    """Build a category key that is longer than any n-gram, so the two key types cannot collide."""
    return F.concat(F.lit("category:"), category)


def _char_ngrams(text: Column, n: int) -> Column:
    """Extract all substrings of length ``n`` in a single pass over the text."""
    if n == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."))


def with_ranks(products: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add a nullable ``pagerank`` column, so ranks are looked up once per product rather than per match."""
    return settled(
        products.join(ranks.toDF("product_id", "pagerank"), "product_id", "left")
    )


def get_top_matches(matches: DataFrame, page_size: int = 10) -> DataFrame:
    """Return each search's top matches by ``pagerank``, with its total match count."""
    match_counts = matches.groupBy("search_id").agg(F.count("*").alias("match_count"))
    return (
        top_per_group(
            matches,
            ["search_id"],
            order_by_score_desc("pagerank", "product_id"),
            page_size,
        )
        .join(match_counts, "search_id")
        .select("search_id", "position", "product_id", "pagerank", "match_count")
    )
