"""Personal data in texts: patterns propose spans, boosted trees choose among the doubtful ones.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; what
they find always counts. Loose patterns also propose every run of 7 to 15 digits,
cards with a wrong check digit and addresses spelled out with "[at]". Gradient-boosted trees
judge those by their format and the words around them. The threshold is calibrated on
held-out examples. The trees become one SQL expression, so a text is judged within its row.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.llm.batches import free_name

KINDS = ("email", "ip", "card", "phone")
#: Examples that the trees are fitted and calibrated on; they are made up from ``_EXAMPLES``.
TRAINING_ROWS = 4000
#: Share of chosen held-out examples that must be personal data.
PRECISION = 0.98
CONTEXT = 24
SPANS = "array<struct<start:int,end:int,value:string>>"

_LOCAL = "[A-Za-z0-9._%+-]"
#: Runs are possessive and start where a run starts, so long runs take linear time.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+\x20?[\[({{]at[\])}}]\x20?[A-Za-z0-9-]{{1,64}}(?:\x20?(?:\.|[\[({{]dot[\])}}])\x20?[A-Za-z0-9-]{{1,64}}){{1,4}}",
    "phone": r"\(?(?<![0-9])[0-9](?:[\x20()./-]{0,3}[0-9]){6,14}(?![0-9])",
}
_HINT = r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|mail|e-mail|contact|reach|write|card|visa|mastercard|pay|whatsapp)\b"
_OTHER = r"(?i)\b(?:order|invoice|version|isbn|page|pages|ref|item|serial|part|section|total|row|table|sum|code|no|nr)\b"
#: Dates and spans of years at the start of a number.
_DATE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}[\x20/-]{1,3}(?:19|20)[0-9]{2})(?![0-9])"

#: Made-up contexts and number formats (# is a random digit), and whether they are personal data.
_EXAMPLES = [
    ("call me at ", "(###) 555-####", 1), ("phone: ", "### 555 ####", 1), ("Tel. ", "0## ### ## ##", 1), ("reach us: ", "###-555-####", 1),
    ("my mobile is ", "0### #######", 1), ("write to ", "ab##[at]mail#.example[dot]com", 1), ("contact ", "cd# (at) example.org", 1),
    ("card number ", "4### #### #### ####", 1), ("pay with visa ", "4###############", 1),
    ("order ", "###-###-####", 0), ("invoice no ", "#### #### ####", 0), ("", "### #### ###", 0), ("rows ", "### ### ###", 0),
    ("version ", "##.###.####", 0), ("isbn ", "978-#-####-####-#", 0), ("in total ", "## ### ###", 0), ("", "################", 0),
    ("serial ", "#### #### #### ####", 0), ("part ", "###-####", 0), ("and the ", "##/####", 0), ("", "##-####-###", 0),
    ("call ", "###555####", 1), ("or ", "(###)555-####", 1), ("phone ", "0# ## ## ## ##", 1), ("mobile ", "0##########", 1),
    ("tel: ", "0###/#######", 1), ("fax ", "555-####", 1),
    ("call me on ", "20##-0#-1#", 0), ("", "1#.0#.20##", 0), ("mail of ", "20##-1#-0# 1#:##", 0), ("from ", "19##-20##", 0), ("", "########", 0),
    ("", "##########", 0), ("id ", "##########", 0), ("about ", "#.########", 0), ("key ", "c########f", 0), ("call ", "f##########a", 0),
]


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of all matches, in characters; the text is split to measure the gaps."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    empty = F.lit(None).cast(SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.when(x["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(F.coalesce(done["spans"], F.array().cast(SPANS)), F.array(span)).alias("spans"))
        )

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(zipped, start, step, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda done, i: done + F.when(i % 2 == 0, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(digits, i, F.lit(1))).cast("int"),
    )
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(text: Column, span: Column, kind: str) -> Column:
    """Format and context of a proposed span, as numbers."""
    value = span["value"]
    first = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    around = F.concat(F.substring(before, -1, 1), F.lit(" "), F.substring(text, span["end"] + 1, F.lit(1)))
    digits = F.length(_digits(value))
    parts = [
        F.lit(KINDS.index(kind)), digits, F.length(value) - digits, F.size(F.split(value, "[^0-9]+", -1)),
        F.startswith(value, F.lit("(")).cast("int"), F.startswith(value, F.lit("0")).cast("int"),
        F.regexp_like(before, F.lit(_HINT)).cast("int"), F.regexp_like(before, F.lit(_OTHER)).cast("int"),
        _passes_luhn(value).cast("int") if kind == "card" else F.lit(0),
        F.regexp_like(value, F.lit(_DATE)).cast("int"), F.regexp_like(around, F.lit("[A-Za-z]")).cast("int"),
    ]
    return F.array(*[p.cast("double") for p in parts])


def _proposed(text: Column, strict_cards: Column) -> dict[str, Column]:
    """Spans only the loose patterns find, by kind."""
    cards = F.filter(strict_cards, lambda s: F.length(_digits(s["value"])).between(13, 19) & ~_is_valid("card", s["value"]))
    return {"card": cards} | {kind: _matches(text, pattern) for kind, pattern in LOOSE.items()}


def _scored(text: Column, proposed: dict[str, Column], score) -> Column:
    """All proposed spans as (kind, start, end, score of their features)."""
    def judged(kind: str):
        number = F.lit(KINDS.index(kind)).alias("kind")
        return lambda s: F.struct(number, s["start"].alias("start"), s["end"].alias("end"), score(_features(text, s, kind)).alias("score"))

    return F.concat(*[F.transform(F.coalesce(spans, F.array().cast(SPANS)), judged(kind)) for kind, spans in proposed.items()])


def _tree_sql(lines: list[str]) -> str:
    """A regression tree, as Spark prints it, as a CASE expression over the array f."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split(':')[1])!r}D"
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)
    return f"CASE WHEN f[{feature}] <= {float(limit)!r}D THEN {low} ELSE {_tree_sql(lines)} END"


def fitted_score(spark: SparkSession) -> tuple[str, float]:
    """SQL of the trees' score over a feature array f, and the calibrated threshold."""
    rows = F.array(*[F.struct(*map(F.lit, e)) for e in _EXAMPLES])
    made = spark.range(TRAINING_ROWS, numPartitions=4).select("id", rows[(F.col("id") % len(_EXAMPLES)).cast("int")].alias("e"))
    digit = F.transform(F.split("e.col2", ""), lambda c, i: F.when(c == "#", (F.abs(F.xxhash64("id", i)) % 10).cast("string")).otherwise(c))
    made = made.select("id", F.concat(F.lit("the "), "e.col1", F.array_join(digit, ""), F.lit(" and then")).alias("text"), F.col("e.col3").cast("double").alias("label"), F.length("e.col2").alias("size"))
    text = F.col("text")
    spans = _scored(text, _proposed(text, _matches(text, STRICT["card"])), lambda f: f)
    # A part of an example's number is no example of personal data.
    rows = made.select("id", "label", "size", F.inline(spans)).where("label = 0 OR end - start = size")
    rows = rows.select(F.expr(f"id div {len(_EXAMPLES)} % 4 = 0").alias("held"), "label", F.col("score").alias("f"))
    rows = rows.withColumn("features", array_to_vector("f"))
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where("NOT held"))
    trees = [_tree_sql(t.toDebugString.strip().split("\n")[1:]) for t in model.trees]
    score = " + ".join(f"{w!r}D * {t}" for w, t in zip(model.treeWeights, trees, strict=True))
    # At most one row for each combination of leaves reaches the driver.
    held = rows.where("held").groupBy(F.expr(score).alias("s")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("s")).collect()
    good = n = 0
    threshold = float("inf")
    for r in held:
        good, n = good + r.good, n + r.n
        threshold = r.s if good >= PRECISION * n else threshold
    return score, threshold


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (kind, start, end), by kind and start.

    ``kind`` is the position in KINDS; positions count characters, ends exclusive. ``spans``
    adds to the strict patterns' spans those that the trees chose and no strict span
    overlaps. Null and empty texts have none. Input columns of these names are replaced.
    """
    score, threshold = fitted_score(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast(SPANS)
    kept = [c for c in docs.columns if c.lower() not in ("base_spans", "spans")]
    strict_name = {k: free_name(docs, f"strict {k}") for k in STRICT}
    found = docs.select(*[f"`{c}`" for c in kept], *[F.coalesce(_matches(body, p), empty).alias(strict_name[k]) for k, p in STRICT.items()])

    def valid(kind: str) -> Column:
        spans = F.filter(strict_name[kind], lambda s: _is_valid(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    strict = F.concat(*map(valid, KINDS))
    chosen = _scored(body, _proposed(body, F.col(strict_name["card"])), lambda f: f)
    found = found.select(*[f"`{c}`" for c in kept], strict.alias("base_spans"), chosen.alias("spans"))
    likely = F.expr(f"filter(transform(spans, d -> struct(d.kind, d.start, d.end, {re.sub(r'\bf\[', 'd.score[', score)} AS score)), d -> d.score >= {threshold!r}D)") if threshold < float("inf") else F.expr("filter(spans, d -> false)")
    free = F.filter(likely, lambda d: ~F.exists("base_spans", lambda b: (d["start"] < b["end"]) & (b["start"] < d["end"])))
    # A part of a card number can look like a phone number.
    within = lambda d, c: (d["kind"] > c["kind"]) & (c["start"] <= d["start"]) & (d["end"] <= c["end"])
    free = F.filter(free, lambda d: ~F.exists(free, lambda c: within(d, c)))
    plain = F.transform(free, lambda d: F.struct(d["kind"].alias("kind"), d["start"].alias("start"), d["end"].alias("end")))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", plain)))


def spans_text(spans: str) -> Column:
    """kind:start:end of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets. Null texts stay null."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    found = find_personal_data(docs, text)
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"])
        more = F.concat(done["parts"], F.array(gap, names[s["kind"]]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate(in_order, start, step, rest)).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*[f"`{c}`" for c in docs.columns if c in found.columns and c not in ("base_spans", "spans")])


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document: how many strict spans of each kind, their checksum, and all spans as text."""
    counts = [F.expr(f"CAST(size(filter(base_spans, s -> s.kind = {i})) AS LONG)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(spans_text("base_spans"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))
