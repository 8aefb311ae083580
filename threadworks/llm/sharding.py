"""Balanced shards that keep linked documents together, by label propagation.

Documents of equal text form one unit and move together. Units start with a shard chosen
by hash as their label. In each round half of them ask for the shard that holds most of
their neighbours, less the more it is filled, and quotas admit the moves that gain most while
there is room. Rounds end when the share of cut links stops falling.

Then every shard gets its exact count. Units ask for the shard of their label, largest first. One
that finds no room there goes whole to the fullest shard that still has room for it. Only a
unit that fits nowhere is split: it fills the emptiest shard and asks again with the
rest. Single documents without neighbours fill what is left.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadworks.session import cut_lineage

#: Rows that one window task numbers, on average.
NUMBERED_ROWS = 5_000
#: Tasks that share the rows of one hot key.
HOT_PARTS = 32
#: Part of a shard by which labels may exceed it between rounds, so that full shards can exchange units.
SLACK = 0.05
#: Characters from which a line that two documents share links them.
LINE_CHARS = 40


def numbered(rows: DataFrame, by: list[str], total: int, name: str, key: tuple[str, ...] = ("id", "copy")) -> DataFrame:
    """``rows`` with a number, gapless from 0, within each group of ``by``.

    A large group is numbered in parts by the hash of the key, each part after those before it.
    """
    parts = 1 + total // NUMBERED_ROWS
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    counts = rows.groupBy(*by, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*by, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy(*by, "part").orderBy(*key)) - 1
    return rows.withColumn(name, within).join(counts, [*by, "part"]).withColumn(name, F.col(name) + F.col("earlier")).drop("part", "earlier")


def places(asked: dict[tuple[int, int], int], room: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Where groups go, given how many of each (label, size) there are and the room of each shard.

    First (label, size, first, last, place) for groups by their number. A place below the number of
    shards is a shard. Others are pools, whose documents go by their number: (pool, first,
    last, shard). The first pool holds the unlinked documents, each other one a group that is split.
    """
    shards, room = range(len(room)), list(room)
    whole, pooled, pool = [], [], len(room)
    for label, size in sorted(asked, key=lambda kind: (-kind[1], kind[0])):
        first, last = 0, asked[label, size]
        for shard in [label, *sorted(shards, key=lambda s: room[s])]:
            n = min(last - first, room[shard] // size)
            if n:
                whole.append((label, size, first, first + n, shard))
                first, room[shard] = first + n, room[shard] - n * size
        for group in range(first, last):
            pool, done = pool + 1, 0
            whole.append((label, size, group, group + 1, pool))
            while done < size:
                fits = [s for s in shards if room[s] >= size - done]
                shard = min(fits, key=lambda s: room[s]) if fits else max(shards, key=lambda s: room[s])
                n = min(size - done, room[shard])
                pooled.append((pool, done, done + n, shard))
                done, room[shard] = done + n, room[shard] - n
    done = 0
    for shard in shards:
        pooled.append((len(room), done, done + room[shard], shard))
        done += room[shard]
    return whole, pooled


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that hold over a thousandth of the rows each, so fewer than a thousand."""
    sizes = cut_lineage(rows.groupBy(key).agg(F.count("*").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    return cut_lineage(sizes.where(F.col("n") * 1000 > total).select(key))


def dealt(rows: DataFrame, key: str, hot: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``parts``, over how many tasks their key is dealt, and ``part``, theirs by the hash of ``by``."""
    rows = rows.join(F.broadcast(hot.select(key, F.lit(HOT_PARTS).alias("parts"))), key, "left")
    rows = rows.withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.withColumn("part", F.pmod(F.xxhash64(by), F.col("parts")).cast("int"))


def for_each_part(few: DataFrame) -> DataFrame:
    """Rows that stand once per key, repeated for every part of it."""
    return few.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")


def join_spread(rows: DataFrame, few: DataFrame, key: str, hot: DataFrame, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``few``, which has a key once; the rows of a hot key are dealt over tasks."""
    few = for_each_part(dealt(few, key, hot, key).drop("part"))
    return dealt(rows, key, hot, by).drop("parts").join(few, [key, "part"], how).drop("part")


def votes(placed: DataFrame, shards: int) -> DataFrame:
    """Per link key, ``every``: how many documents have it, and ``at``: how many of them each shard holds."""
    held = [F.sum(F.when(F.col("label") == s, F.col("n")).otherwise(0)) for s in range(shards)]
    return placed.groupBy("key").agg(F.sum("n").alias("every"), F.array(*held).alias("at"), F.max("parts").alias("parts"))


def wishes(placed: DataFrame, counts: DataFrame, filled: list[float]) -> DataFrame:
    """(unit, goal, gain): the shard that suits a unit best, and how much better than its own.

    A shard suits by its share of the unit's neighbours less how far it is ``filled``, so a group moves
    on from a full shard. The documents of one key weigh 1 together: a passage found everywhere
    doesn't outweigh a close pair.
    """
    others = [F.col("at")[s] - F.when(F.col("label") == s, F.col("n")).otherwise(0) for s in range(len(filled))]
    near = F.array(*[F.sum(o / F.col("every")) for o in others])
    near = placed.drop("parts").join(for_each_part(counts), ["key", "part"]).groupBy("unit", "label").agg(near.alias("near"))
    every = F.aggregate("near", F.lit(0.0), lambda done, n: done + n)
    suits = F.array(*[F.round(F.try_divide(F.col("near")[s], every) - part, 6) for s, part in enumerate(filled)])
    # Units whose neighbours are all within themselves get nulls and no wish.
    near = near.withColumn("near", suits)
    most = F.array_max("near")
    near = near.where(most.isNotNull())
    return near.select("unit", (F.array_position("near", most) - 1).cast("int").alias("goal"), (most - F.col("near")[F.col("label")]).alias("gain"))


def quotas(asked: list[tuple[int, int, int, int]], load: dict[int, int], room: float) -> list[tuple[int, int, float]]:
    """(goal, level, share): which share of the documents that ask for a shard may move there.

    ``asked`` holds (label, goal, level, documents). Moves of a higher level, which gain more, come first.
    """
    free = {s: room - n for s, n in load.items()}
    into: dict[tuple[int, int], int] = {}
    for label, goal, level, n in asked:
        free[label] = free.get(label, room) + n
        into[goal, level] = into.get((goal, level), 0) + n
    admitted = []
    for (goal, level), n in sorted(into.items(), reverse=True):
        left = max(0.0, free.get(goal, room))
        admitted.append((goal, level, min(1.0, left / n)))
        free[goal] = left - min(left, n)
    return admitted


def propagate(units: DataFrame, members: DataFrame, shards: int, room: float) -> DataFrame:
    """``units`` (unit, size, label) with the labels that cut the fewest links.

    ``members`` says how many documents n of a unit have a link key.
    """
    spark = units.sparkSession
    members = cut_lineage(dealt(members, "key", hot_keys(members, "key"), "unit"))
    cuts, least = [], units
    for turn in count():
        placed = members.join(units.select("unit", "label"), "unit")
        counts = cut_lineage(votes(placed, shards))
        inside = F.aggregate("at", F.lit(0.0), lambda done, n: done + n.cast("double") * n) / F.col("every")
        cuts.append(counts.agg(F.sum(F.col("every") - inside)).first()[0] or 0.0)
        if cuts[-1] <= min(cuts):
            least = units
        # Each half of the units has its turn in two rounds.
        if cuts[-1] == 0 or len(cuts) > 2 and min(cuts[-2:]) > 0.99 * min(cuts[:-2]):
            return least
        load = {r.label: r.n for r in units.groupBy("label").agg(F.sum("size").alias("n")).collect()}
        filled = [min(1.0, load.get(s, 0) / room) for s in range(shards)]
        asks = wishes(placed, counts, filled).where((F.col("gain") > 0) & (F.pmod(F.xxhash64("unit"), F.lit(2)) == turn % 2))
        asks = cut_lineage(asks.join(units, "unit").withColumn("level", F.floor(4 * F.log2("gain")).cast("int")))
        kinds = asks.groupBy("label", "goal", "level").agg(F.sum("size").alias("n")).collect()
        admitted = spark.createDataFrame(quotas([tuple(r) for r in kinds], load, room), "goal int, level int, share double")
        lot = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        moves = asks.join(F.broadcast(admitted), ["goal", "level"]).where(lot < F.col("share")).select("unit", "goal")
        units = cut_lineage(units.join(moves, "unit", "left").select("unit", "size", F.coalesce("goal", "label").alias("label")))


def balanced_shards(
    docs: DataFrame, shards: int = 16, id_column: str = "doc_id", link: str = "link", links: DataFrame | None = None
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place within it, gapless from 0.

    Documents with equal ``link`` stay together; a null link has none. ``links`` (id, key) names
    neighbours, which are kept together where room allows: documents with a common key, or two documents
    given a key of their own. Its null keys and unknown ids count for nothing. Shards differ by one
    document at most. A unit is split only if no shard has room for all of it; fewer units
    than there are shards can be. Rows repeated in full are told apart by a count. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # Within a struct, null ids are equal, so the joins keep them.
    rows = docs.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.struct(F.col(id_column).alias("id")).alias("id"), F.col(link).alias("link"))
    again = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("row")))
    unit = F.when(F.col("link").isNull(), F.xxhash64("id", "copy")).otherwise(F.xxhash64("link"))
    rows = cut_lineage(rows.withColumn("copy", again).select("row", "id", "copy", unit.alias("unit")))
    total = rows.count()
    label = F.pmod(F.xxhash64("unit", F.lit("label")), F.lit(shards)).cast("int")
    units = cut_lineage(rows.groupBy("unit").agg(F.count("*").alias("size")).withColumn("label", label))
    groups = units.where("size > 1")
    if links is not None:
        known = links.where("key IS NOT NULL").select(F.struct("id").alias("id"), "key").distinct()
        members = known.join(rows.select("id", "unit"), "id").groupBy("unit", "key").agg(F.count("*").alias("n"))
        members = cut_lineage(members)
        linked = cut_lineage(units.join(members, "unit", "left_semi"))
        groups = propagate(linked, members, shards, total / shards * (1 + SLACK)).unionByName(groups.join(linked, "unit", "left_anti"))
    groups = cut_lineage(groups)
    # Sizes add up to the documents at most, so there are few different ones: under 200,000 kinds for a billion documents.
    asked = {(r.label, r.size): r["count"] for r in groups.groupBy("label", "size").count().collect()}
    whole, pooled = places(asked, [total // shards + (s < total % shards) for s in range(shards)])
    whole = spark.createDataFrame(whole, "label int, size long, first long, last long, place int")
    pooled = spark.createDataFrame(pooled, "place int, first long, last long, shard int")

    groups = numbered(groups, ["label", "size"], total, "nth", ("unit",)).join(F.broadcast(whole), ["label", "size"])
    groups = groups.where("nth >= first AND nth < last").select("unit", "place")
    placed = join_spread(rows.select("id", "copy", "unit"), groups, "unit", hot_keys(rows, "unit"), "id", "left")
    placed = cut_lineage(placed.select("id", "copy", F.coalesce("place", F.lit(shards)).alias("place")))
    spread = numbered(placed.where(F.col("place") >= shards), ["place"], total, "nth").join(F.broadcast(pooled), "place")
    spread = spread.where("nth >= first AND nth < last").select("id", "copy", "shard")
    placed = cut_lineage(placed.where(F.col("place") < shards).select("id", "copy", F.col("place").alias("shard")).unionByName(spread))
    placed = numbered(placed, ["shard"], total, "slot")
    return rows.select("id", "copy", "row").join(placed, ["id", "copy"]).select("row.*", "shard", "slot")


def shared_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, key) of every longer line that several documents have; a text repeated in full counts as several."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= LINE_CHARS)
    rows = docs.select(F.col(id_column).alias("id"), F.explode(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))).alias("key"))
    rows = cut_lineage(rows)
    several = rows.groupBy("key").count().where("count > 1").select("key")
    return join_spread(rows, several, "key", hot_keys(rows, "key"), "id")


def shard_digest(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shards of ``documents`` under the law that row counts are equal.

    Equal texts stay together, and documents with common lines where room allows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("link"),
    )
    law, none = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return balanced_shards(rows, shards, links=shared_lines(docs)).select("doc_id", "size", "text_crc32", law, "shard", F.col("slot").cast("long"), none)
