"""A stored index from every comment to the question it belongs to, kept current as comments arrive.

A chain of replies ends at a post (``p_<id>``), at a comment that has not arrived
(``c_<id>``), at a parent that names neither, or nowhere because it loops. Each stored row knows its
end and how many steps away it is. Of a batch only the new comments are followed; where they meet a
stored comment they take over its end. Stored comments that waited for one of them
move on to its end in the same step, however deep they are below it.

Each batch writes the rows it adds or changes to its own ``batch_id=N`` folder and reads only the
folders before it, so a batch that is run again gives the same rows. Look-ups read the
stored rows' narrow columns and keep those that the batch names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.operators.comment_tree import follow_chains
from threadworks.operators.loads import read_stored
from threadworks.session import cut_lineage

ROWS = T.StructType([
    T.StructField("comment_id", T.StringType()), T.StructField("score", T.LongType()), T.StructField("parent_id", T.StringType()),
    T.StructField("end", T.StringType()), T.StructField("steps", T.IntegerType()), T.StructField("batch_id", T.LongType()),
])
POST_IDS = T.StructType([T.StructField("id", T.StringType()), T.StructField("batch_id", T.LongType())])


def _id_of(name: Column) -> Column:
    return F.substring(name, 3, 1 << 30)


def _best(rows: DataFrame) -> DataFrame:
    """One row per comment id: the greatest score, then the smallest parent_id."""
    order = F.struct(F.col("score").isNull(), -F.col("score"), "parent_id", "score")
    return rows.groupBy("comment_id").agg(F.min(order).alias("r")).select("comment_id", "r.score", "r.parent_id")


class ReplyIndex:
    """The index stored under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.replies, self.posts = (f"{root.rstrip('/')}/{name}" for name in ("replies", "posts"))

    def _stored(self, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        rows = read_stored(self.spark, path, schema)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def next_batch(self) -> int:
        """The number after the last stored batch, for runs that are not numbered by a stream."""
        return 1 + (self._stored(self.replies, ROWS).agg(F.max("batch_id")).first()[0] or 0)

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in ROWS.fieldNames() if c not in ("comment_id", "batch_id")]
        newest = rows.groupBy("comment_id").agg(F.max(F.struct("batch_id", *columns)).alias("r"))
        return newest.select("comment_id", *[F.col(f"r.{c}").alias(c) for c in columns])

    def _newest_of(self, stored: DataFrame, ids: DataFrame) -> DataFrame:
        return self._newest(stored.join(ids.select("comment_id"), "comment_id", "left_semi"))

    def _newest_ending_at(self, stored: DataFrame, ends: DataFrame) -> DataFrame:
        """Stored comments whose chain now ends at one of ``ends`` (null: in a loop)."""
        ends = ends.select(F.col("end").alias("at")).distinct()
        once = stored.join(ends, F.col("end").eqNullSafe(F.col("at")), "left_semi").select("comment_id").distinct()
        return self._newest_of(stored, once).join(ends, F.col("end").eqNullSafe(F.col("at")), "left_semi")

    def add(self, comments: DataFrame, posts: DataFrame, batch_id: int) -> None:
        """Bring arrived comments ``(id, parent_id, score)`` and posts ``(id)`` into the index.

        Either may repeat what is stored. A better copy of a stored comment replaces it; if that names
        another parent, the comments whose chains had the same end are followed anew.
        """
        posts = posts.select("id").distinct().join(self._stored(self.posts, POST_IDS, batch_id).select("id"), "id", "left_anti")
        posts.write.mode("overwrite").parquet(f"{self.posts}/batch_id={batch_id}")
        stored = self._stored(self.replies, ROWS, batch_id)
        arrived = cut_lineage(_best(comments.select(F.col("id").alias("comment_id"), "score", "parent_id")))
        known = self._newest_of(stored, arrived)
        both = _best(arrived.unionByName(known.select(*arrived.columns)))
        old = known.select("comment_id", F.col("score").alias("old_score"), F.col("parent_id").alias("old_parent"), F.col("end").alias("old_end"), "steps", F.lit(True).alias("known"))
        best = cut_lineage(both.join(old, "comment_id", "left"))
        moved = best.where(F.col("known").isNull() | ~F.col("parent_id").eqNullSafe(F.col("old_parent")))
        rescored = best.where(F.col("known") & F.col("parent_id").eqNullSafe(F.col("old_parent")) & ~F.col("score").eqNullSafe(F.col("old_score")))

        open_rows = moved.select("comment_id", "score", "parent_id")
        torn = moved.where("known").select(F.col("old_end").alias("end"))
        if not torn.isEmpty():
            redone = self._newest_ending_at(stored, torn).join(best.select("comment_id"), "comment_id", "left_anti")
            again = best.where(F.col("known")).join(torn.distinct(), F.col("old_end").eqNullSafe(F.col("end")), "left_semi")
            open_rows = open_rows.unionByName(redone.select(*open_rows.columns)).unionByName(again.select(*open_rows.columns)).distinct()
        open_rows = cut_lineage(open_rows)
        open_ids = open_rows.select("comment_id")

        # Where a parent is stored and stays as it is, the chain goes on from that parent's end.
        parents = open_rows.where(F.col("parent_id").startswith("c_")).select(_id_of(F.col("parent_id")).alias("comment_id")).distinct()
        parents = self._newest_of(stored, parents.join(open_ids, "comment_id", "left_anti"))
        parents = parents.select(F.concat(F.lit("c_"), "comment_id").alias("parent_id"), F.lit(True).alias("met"), "end", "steps")
        rows = open_rows.join(parents, "parent_id", "left")
        end = F.when(F.col("met"), F.col("end")).otherwise(F.coalesce("parent_id", F.lit("")))
        state = rows.select("comment_id", "met", end.alias("end"), (1 + F.coalesce("steps", F.lit(0))).alias("dist"))
        goes_on = F.col("end").startswith("c_")
        kind = F.when(F.col("end").isNull(), "loop").when(~goes_on, "end")
        followed = follow_chains(state.select(
            F.col("comment_id").alias("id"), F.when(goes_on, _id_of(F.col("end"))).alias("ptr"), "dist", kind.alias("kind"), F.col("end").alias("value"),
        ))
        ends = followed.select(F.col("id").alias("comment_id"), F.when(F.col("kind").isNotNull(), F.col("value")).alias("end"), F.col("dist").cast("int").alias("steps"))
        ends = cut_lineage(ends)

        met = ends.select(F.concat(F.lit("c_"), "comment_id").alias("at"), F.col("end").alias("on"), F.col("steps").alias("more"))
        waiting = self._newest_ending_at(stored, met.select(F.col("at").alias("end"))).join(open_ids, "comment_id", "left_anti")
        waiting = waiting.join(rescored.select("comment_id", F.col("score").alias("new_score")), "comment_id", "left").join(met, F.col("end") == F.col("at"))
        waiting = cut_lineage(waiting.select(
            "comment_id", F.coalesce("new_score", "score").alias("score"), "parent_id", F.col("on").alias("end"), (F.col("steps") + F.col("more")).alias("steps")
        ))
        same = rescored.join(open_ids, "comment_id", "left_anti").join(waiting.select("comment_id"), "comment_id", "left_anti")
        same = same.select("comment_id", "score", "parent_id", F.col("old_end").alias("end"), "steps")
        changed = open_rows.join(ends, "comment_id").unionByName(waiting).unionByName(same)
        changed.write.mode("overwrite").parquet(f"{self.replies}/batch_id={batch_id}")

    def rows(self) -> DataFrame:
        """(comment_id, parent_id, root_post_id, depth); the last two are null while no received post is reached."""
        posts = self._stored(self.posts, POST_IDS).select(F.concat(F.lit("p_"), "id").alias("end"), F.col("id").alias("root_post_id")).distinct()
        newest = self._newest(self._stored(self.replies, ROWS)).join(posts, "end", "left")
        return newest.select("comment_id", "parent_id", "root_post_id", F.when(F.col("root_post_id").isNotNull(), F.col("steps")).alias("depth"))

    def tree(self) -> DataFrame:
        """The comments that reach a received post, in the form ``operators.extract`` reads."""
        rows = self.rows().where("root_post_id IS NOT NULL")
        return rows.select("comment_id", F.col("root_post_id").alias("value"), F.lit(True).alias("reaches_post"))
