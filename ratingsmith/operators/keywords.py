"""Words that set a product's reviews apart from the others of its category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.rankings import top_k
from ratingsmith.session import deal_out

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Different words of a usual review, from which the number of tasks follows.
WORDS_PER_REVIEW = 40


def product_keywords(clean: DataFrame, k: int = 10, min_reviewers: int = 2) -> DataFrame:
    """Each product's k words whose number of reviewers is furthest above what is expected.

    A word counts once for each reviewer of a product, however often they write it. Expected is the
    product's number of reviewers times the word's share among all reviewers of the category's
    products. Differences are compared as whole numbers, so equal ones are true ties.

    Reviews are dealt out before their words are taken, all of one reviewer and product together, and
    product words are counted, joined and ranked in as many tasks, so their memory does not grow with the table.
    """
    reviews = clean.select("category", "product_id", "user_id", "review_summary", "review_text")
    reviewers = (reviews.select("category", "product_id", "user_id").distinct()
                 .groupBy("category", "product_id").agg(F.count(F.lit(1)).alias("of_product")))
    totals = reviewers.groupBy("category").agg(F.sum("of_product").alias("of_category"))

    size = WORDS_PER_REVIEW * reviews.count()
    found = F.regexp_extract_all(F.concat_ws("\n", "review_summary", "review_text"), F.lit(WORD), F.lit(0))
    written = deal_out(reviews, size, "category", "product_id", "user_id").select(
        "category", "product_id", "user_id", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")).distinct()
    words = deal_out(written.drop("user_id"), size, "category", "product_id", "word").groupBy(
        "category", "product_id", "word").agg(F.count(F.lit(1)).alias("reviewers"))
    shares = words.groupBy("category", "word").agg(F.sum("reviewers").alias("of_word"))

    whole = "decimal(19,0)"
    above = (F.col("reviewers").cast(whole) * F.col("of_category").cast(whole)
             - F.col("of_product").cast(whole) * F.col("of_word").cast(whole))
    # Rare words are most of the vocabulary, and gone before anything is joined.
    several = deal_out(words.where(F.col("reviewers") >= F.lit(min_reviewers)), size, "category", "word").join(
        deal_out(shares.where(F.col("of_word") >= F.lit(min_reviewers)), size, "category", "word"), ["category", "word"])
    apart = (deal_out(several, size, "category", "product_id")
             .join(deal_out(reviewers, size, "category", "product_id"), ["category", "product_id"]).join(F.broadcast(totals), "category")
             .withColumn("above", above).where("above > 0"))
    return top_k(apart, ["category", "product_id"], [F.col("above").desc(), F.col("word").asc()], k).select(
        "category", "product_id", "rank", "word", "reviewers",
        (F.col("of_product") * F.col("of_word") / F.col("of_category")).alias("expected_reviewers"))


# The capital İ becomes i and a combining dot, which DuckDB leaves out.
PRODUCT_KEYWORDS_SQL = r"""
WITH clean AS (SELECT * FROM reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL
               AND rating IS NOT NULL AND NOT isnan(rating)),
reviewers AS (SELECT category, product_id, COUNT(DISTINCT user_id) AS of_product FROM clean GROUP BY ALL),
totals AS (SELECT category, SUM(of_product) AS of_category FROM reviewers GROUP BY ALL),
written AS (SELECT category, product_id, user_id, lower(replace(unnest(regexp_extract_all(
                concat_ws(chr(10), review_summary, review_text), '[\p{L}\p{M}\p{Nd}]+')), 'İ', 'i̇')) AS word FROM clean),
words AS (SELECT category, product_id, word, COUNT(DISTINCT user_id) AS reviewers FROM written GROUP BY ALL),
shares AS (SELECT category, word, SUM(reviewers) AS of_word FROM words GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, product_id
                ORDER BY reviewers * of_category - of_product * of_word DESC, word) AS rank
    FROM words JOIN shares USING (category, word) JOIN reviewers USING (category, product_id) JOIN totals USING (category)
    WHERE reviewers >= 2 AND reviewers * of_category > of_product * of_word)
SELECT category, product_id, CAST(rank AS INTEGER) AS rank, word, reviewers,
       CAST(of_product AS DOUBLE) * CAST(of_word AS DOUBLE) / CAST(of_category AS DOUBLE) AS expected_reviewers
FROM ranked WHERE rank <= 10
"""
