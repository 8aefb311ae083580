"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores its measurements and one integer whose
bits say which rules failed. Policies, each a versioned set of rules, are applied to that
integer, and so is the ablation report; neither reads a text again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from threadworks.llm.batches import Words, with_text_columns

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Each rule fails a text when its expression is true. A rule keeps its bit for good.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "words_too_short": "word_chars < 2 * n_words",
    "words_too_long": "word_chars > 20 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
}

#: Policies by version. The base policy has only the first two rules.
POLICIES = {"base": ("too_few_words", "repeated_phrases"), "v1": tuple(RULES)}


def policy_bits(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in POLICIES[version])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more; in a second row, which have an equal key before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros((2, len(keys)), bool)
    out[1, order[1:][same]] = True
    out[0] = out[1]
    out[0, order[:-1][same]] = True
    return out


def _measure(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts, lower=False)
    n = len(texts)
    salt = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
    repeated = np.zeros(len(words.hash), bool)
    keys, at = words.windows(3)
    if len(keys):
        at = at[_repeated(keys + salt[words.doc[at]])[0]]
        for j in range(3):
            repeated[at + j] = True
    first = np.zeros(len(words.data) + 1, bool)
    first[words.at] = True
    first[1:] |= words.data == 10
    line = np.flatnonzero(first)
    end = np.append(line[1:], len(words.data))
    end = np.where((end > line) & (np.append(words.data, 0)[end - 1] == 10), end - 1, end)
    holds = np.searchsorted(words.start, line) < np.searchsorted(words.start, end)
    line, end = line[holds], end[holds]
    doc = np.searchsorted(words.at, line, "right") - 1
    again = _repeated(words.span_hash(line, end) + salt[doc])[1]
    chars = ~words.space & ((words.data & 0xC0) != 0x80)
    made = (
        words.count, words.per_text(chars), words.per_text(_SYMBOL[words.data]),
        np.bincount(doc, minlength=n), np.bincount(doc[again], minlength=n),
        np.bincount(words.doc[repeated], minlength=n),
    )
    return [pa.array(x.astype(np.int64)) for x in made]


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of every text and ``failed``, the bits of the rules it fails.

    A null or empty text has no words and fails the rule on few words. Input columns
    named like a measurement or ``failed`` are replaced. Repeated rows are judged alike.
    """
    measured = with_text_columns(docs, text, [StructField(m, LongType(), False) for m in MEASURES], _measure)
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("int"))


def passes(version: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(policy_bits(version)) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: how many texts fail it, and how many fail nothing else.

    The second number is what the policy would keep more without the rule. The ledger is
    first counted by its failure bits, so the rules see at most one row for each pattern.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(policy_bits(version)).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[version]])
    return (
        patterns.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )
