"""Column layouts of the review tables and the dump format.

Every table is read with a fixed schema so that ids stay text (leading zeros kept) and no
type is inferred from values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten review columns in stored order.
REVIEW_FIELDS = [
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("helpfulness", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_time", T.LongType()),
    T.StructField("review_summary", T.StringType()),
    T.StructField("review_text", T.StringType()),
]
REVIEW_COLUMNS = [f.name for f in REVIEW_FIELDS]
REVIEW_SCHEMA = T.StructType(REVIEW_FIELDS)

# Stored review rows carry the category whose table holds them.
STORED_REVIEW_SCHEMA = T.StructType([T.StructField("category", T.StringType())] + REVIEW_FIELDS)

DUMP_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("eol", T.StringType()),
])

DUMP_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("table_path", T.StringType()),
    T.StructField("dump_dir", T.StringType()),
    T.StructField("listed", T.BooleanType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("search_text", T.StringType()),
    T.StructField("selected_id", T.StringType()),
])

TABLE_SCHEMAS = {
    "reviews": STORED_REVIEW_SCHEMA,
    "dump_lines": DUMP_LINE_SCHEMA,
    "dump_files": DUMP_FILE_SCHEMA,
    "categories": CATEGORY_SCHEMA,
    "dashboard_requests": REQUEST_SCHEMA,
}

# Dump keys in the order a key line is tested against them, each with the review column it
# sets. A key line starts with the key followed by ':'.
DUMP_KEYS = [
    ("product/productId", "product_id"),
    ("product/title", "title"),
    ("product/price", "price"),
    ("review/userId", "user_id"),
    ("review/profileName", "user_name"),
    ("review/helpfulness", "helpfulness"),
    ("review/score", "rating"),
    ("review/time", "review_time"),
    ("review/summary", "review_summary"),
    ("review/text", "review_text"),
]

# Numeric dump fields and the name a validation report gives them.
NUMERIC_FIELDS = {"price": "price", "rating": "rating", "review_time": "review_time"}
