"""Related products: those that the same people reviewed.

Two products are as close as the number of reviewers they share. Each reviewer's products are
paired, each pair once, and equal pairs are added up within a task before they are shuffled. A
reviewer of very many products has them cut into chunks, and each pair of chunks is a row of its own,
so that many tasks share the work on one person. Pairs are made and ranked in as many tasks as their
number asks for. Placeholder ids that stand for many people are left out, since their products have
nothing in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.rankings import top_k
from ratingsmith.session import deal_out, materialize

PLACEHOLDER_USERS = ("unknown",)
#: Products of one reviewer in a chunk; a row of two chunks gives at most its square in pairs.
CHUNK_PRODUCTS = 500


def product_chunks(reviewed: DataFrame, size: int) -> DataFrame:
    """(category, user_id, chunk, chunks, products) of distinct (category, user_id, product_id).

    Chunks are numbered from 0. Products go to them by hash, so they are about `size` long and no
    reviewer's products are ever gathered in one place.
    """
    chunks = reviewed.groupBy("category", "user_id").agg(
        F.ceil(F.count(F.lit(1)) / size).alias("chunks")).where("chunks > 1")
    dealt = reviewed.join(chunks, ["category", "user_id"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    return (dealt.withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")))
            .groupBy("category", "user_id", "chunk", "chunks")
            .agg(F.sort_array(F.collect_list("product_id")).alias("products")))


def count_pairs(chunks: DataFrame) -> int:
    """About how many pairs `chunks` give, each reviewer's counted apart."""
    size = F.size("products").cast("double")
    return int(chunks.agg(F.sum(size * size * F.col("chunks") / 2)).first()[0] or 0)


def shared_reviewers(chunks: DataFrame, pairs: int) -> DataFrame:
    """(category, a, b, shared_reviewers) for each two products a < b that share any.

    `chunks` are those of `product_chunks`, and give about `pairs` pairs.
    """
    within = deal_out(chunks.where(F.size("products") > 1), pairs, "category", "user_id", "chunk").select(
        "category", F.explode("products").alias("a"), "products").select(
        "category", "a", F.explode(F.filter("products", lambda b: b > F.col("a"))).alias("b"))
    several = chunks.where("chunks > 1")
    # Both sides of a pair of chunks meet under their own key, so one reviewer's chunks spread over tasks.
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    first = several.select("category", "user_id", "chunk", F.col("products").alias("firsts"), each.alias("other"))
    second = several.select("category", "user_id", F.col("chunk").alias("other"), F.col("products").alias("seconds"),
                            each.alias("chunk")).where("chunk < other")
    met = ["category", "user_id", "chunk", "other"]
    across = (deal_out(first, pairs, *met).join(deal_out(second, pairs, *met), met)
              .select("category", F.explode("firsts").alias("one"), "seconds")
              .select("category", "one", F.explode("seconds").alias("two"))
              .select("category", F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")))
    return within.unionByName(across).groupBy("category", "a", "b").agg(F.count(F.lit(1)).alias("shared_reviewers"))


def co_reviewed_products(clean: DataFrame, k: int = 10, chunk_products: int = CHUNK_PRODUCTS) -> DataFrame:
    """For each product, the k others with the most reviewers in common.

    Ties go to the product with fewer reviewers of its own, which is the more telling match, then
    to the smaller id. Repeated reviews by one person count once.
    """
    named = clean.where(~F.col("user_id").isin(*PLACEHOLDER_USERS))
    reviewed = materialize(named.groupBy("category", "user_id", "product_id").agg(F.min("title").alias("title")))
    products = reviewed.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("_reviewers"), F.min("title").alias("title"))
    chunks = materialize(product_chunks(reviewed.drop("title"), chunk_products))
    pairs = count_pairs(chunks)
    both_ways = shared_reviewers(chunks, pairs).select("category", "shared_reviewers", F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("_pair")).select(
        "category", "_pair.*", "shared_reviewers")
    same = ["category", "other_product_id"]
    others = deal_out(both_ways, 2 * pairs, *same).join(
        deal_out(products.withColumnRenamed("product_id", "other_product_id"), 2 * pairs, *same), same)
    order = [F.desc("shared_reviewers"), F.asc("_reviewers"), F.asc("other_product_id")]
    return top_k(deal_out(others, 2 * pairs, "category", "product_id"), ["category", "product_id"], order, k).select(
        "category", "product_id", "rank", "other_product_id", "title", "shared_reviewers")


CO_REVIEWED_PRODUCTS_SQL = """
WITH reviewed AS (SELECT category, user_id, product_id, MIN(title) AS title FROM reviews
                  WHERE product_id IS NOT NULL AND user_id <> 'unknown' AND rating IS NOT NULL AND NOT isnan(rating)
                  GROUP BY category, user_id, product_id),
products AS (SELECT category, product_id, COUNT(*) AS reviewers, MIN(title) AS title FROM reviewed GROUP BY category, product_id),
pairs AS (SELECT a.category, a.product_id, b.product_id AS other_product_id, COUNT(*) AS shared_reviewers
          FROM reviewed a JOIN reviewed b ON a.category = b.category AND a.user_id = b.user_id AND a.product_id <> b.product_id
          GROUP BY a.category, a.product_id, b.product_id),
ranked AS (SELECT p.*, o.title, CAST(row_number() OVER (PARTITION BY p.category, p.product_id
                  ORDER BY shared_reviewers DESC, o.reviewers, other_product_id) AS INTEGER) AS rank
           FROM pairs p JOIN products o ON o.category = p.category AND o.product_id = p.other_product_id)
SELECT category, product_id, rank, other_product_id, title, shared_reviewers FROM ranked WHERE rank <= 10
"""
