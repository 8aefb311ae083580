"""License notices in texts by diagonal voting.

Each pair of neighbouring words is hashed and joined to the places where license phrases
and notices have it. A match at word w of a text and word t of a template votes for the
diagonal w - t. A diagonal with all pairs of a template is an exact occurrence; neighbouring
diagonals are merged to find notices with words added or left out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Short phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Openings of common notices, found also when they are slightly changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "licensed under the apache license version 2 0 the license": "apache",
    "subject to the terms of the mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
#: Share of a notice's word pairs that must be found, in neighbouring diagonals and in a span not much longer.
COVERAGE = 0.7
#: Words that may be missing or added between two merged diagonals.
DRIFT = 3


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per pair of neighbouring words of every template: a few hundred at most."""
    rows = []
    for number, (words, label) in enumerate((PHRASES | NOTICES).items()):
        parts = words.split()
        rows += [(number, label, number < len(PHRASES), len(parts) - 1, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
    pairs = spark.createDataFrame(rows, "template int, label string, phrase boolean, pairs int, at int, first string, second string")
    return pairs.withColumn("hash", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the places of license phrases, and the labels found.

    Columns: the id, n_words, n_base (places of phrases), first_word and last_word (where the first
    and last of them start), base_labels, labels (also of changed notices) and score (the
    best share of a template found). Null and empty texts have no words. Rows that repeat
    an id and the number of words give one row.
    """
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")
    texts = docs.select(F.col(id_column).alias("id"), words.alias("words"))
    # Pair i is words i - 1 and i; pair 0 stands for the document itself.
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("a"), F.col("words").alias("b"))
    pairs = texts.select("id", F.size("words").cast("long").alias("n_words"), F.posexplode(pairs).alias("i", "pair"))
    pairs = pairs.select("id", "n_words", "i", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    known = F.broadcast(template_pairs(docs.sparkSession))
    same = (F.xxhash64("a", "b") == known["hash"]) & (F.col("a") == F.col("first")) & (F.col("b") == F.col("second"))
    votes = pairs.join(known, same, "left").where("i = 0 OR template IS NOT NULL")
    votes = votes.select("id", "n_words", "template", "label", "phrase", "pairs", "at", (F.col("i") - 1 - F.col("at")).cast("long").alias("diagonal"))

    template = ["id", "n_words", "template", "label", "phrase", "pairs"]
    diagonals = votes.repartition("id").groupBy(*template, "diagonal").agg(F.expr("bit_or(shiftleft(1L, at))").alias("found"))
    in_order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(False)) | F.col("phrase")
    runs = diagonals.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    # A run can be wider than its template, so each diagonal is merged with those up to a template's length after it.
    longest = max(len(words.split()) for words in NOTICES)
    after = Window.partitionBy(*template, "run").orderBy("diagonal").rangeBetween(0, longest)
    runs = runs.withColumn("near", F.collect_list(F.struct("diagonal", "found")).over(after))
    near = F.filter("near", lambda d: d["diagonal"] - F.col("diagonal") <= F.col("pairs"))
    found = F.aggregate(near, F.lit(0).cast("long"), lambda done, d: done.bitwiseOR(d["found"]))
    runs = runs.withColumn("share", F.bit_count(found) / F.col("pairs"))
    base = F.col("phrase") & (F.col("share") == 1)
    counts = base | (~F.col("phrase") & (F.col("share") >= COVERAGE))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return runs.groupBy("id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"), labels(base).alias("base_labels"), labels(counts).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_column)
