"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_POSTS = _struct(
    ("id", S), ("community", S), ("title", S), ("selftext", S), ("link_flair_text", S),
    ("author", _struct(("id", S), ("name", S), ("created_utc", D))),
    ("created_utc", D), ("score", L), ("num_comments", L), ("url", S), ("retrieved_utc", D),
)

SOURCE_COMMENTS = _struct(
    ("id", S), ("parent_id", S), ("author", _struct(("id", S), ("name", S))),
    ("body", S), ("created_utc", D), ("score", L),
)

# One record of the nested comment list of an extract row.
COMMENT_RECORD = _struct(
    ("comment_id", S), ("author", S), ("author_id", S), ("body", S), ("created_utc", S), ("upvotes", L),
)

# The twelve columns of a staged day file, in file order.
STAGED_CSV = _struct(
    ("id", S), ("title", S), ("body", S), ("category", S), ("author", S), ("author_id", S),
    ("author_createdAt", S), ("post_created_utc", S), ("upvotes", L), ("num_comments", L),
    ("url", S), ("comments", S),
)

EXTRACT = T.StructType(STAGED_CSV.fields[:-1] + [T.StructField("comments", T.ArrayType(COMMENT_RECORD), True)])

STAGED_POSTS = T.StructType([T.StructField("ds", DT, True), T.StructField("row_num", L, True)] + STAGED_CSV.fields)

RAW_POSTS = _struct(
    ("id", S), ("title", S), ("body", S), ("category", S), ("author", S), ("author_id", S),
    ("author_createdAt", TS), ("post_created_utc", TS), ("upvotes", L), ("num_comments", L),
    ("url", S), ("comments", S), ("post_date", DT), ("ds", DT),
)

POSTS = _struct(
    ("post_id", S), ("title", S), ("category", S), ("body", S), ("created_at", TS),
    ("author_id", S), ("num_comments", L), ("upvotes", L), ("url", S),
)

COMMENTS = _struct(("comment_id", S), ("post_id", S), ("author_id", S), ("body", S), ("created_at", TS))

AUTHORS = _struct(("author_id", S), ("username", S), ("created_at", TS))

KPI = _struct(
    ("kpi_date", DT), ("total_posts", L), ("avg_upvotes_per_post", D),
    ("most_common_topics", T.ArrayType(S)), ("comment_to_post_ratio", L),
    ("avg_time_to_first_comment_s", D),
    ("category_counts", T.MapType(S, L)), ("top_answerers", T.MapType(S, L)),
)

KPI_COLUMNS = [f.name for f in KPI.fields]
