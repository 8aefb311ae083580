"""Ranked lexical search over an index that is stratified by document length.

A term's impact falls with a document's length normaliser m and grows with how often the
document has the term (tf). Documents with one m form a stratum. Within it the impact depends on tf
alone, so it is computed once for each tf. The greatest impact of every term in a stratum bounds the
score of all its documents. Strata are visited in the order of their bounds, and a question skips those
that can't reach its k-th best score so far.

The index is sorted by length, so a task's strata are few and full. All scores are integers below
2**53, which matrix products of doubles give exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField
from pyspark.sql.window import Window

from threadworks.llm.batches import Words, with_text_columns
from threadworks.session import cut_lineage

#: Pairs of a question and a term that are sent to every task at once (16 bytes each); more are searched in turns.
QUESTION_TERMS = 1_000_000
#: Numbers in a table of documents by terms.
TABLE_CELLS = 1 << 22
#: Questions that share such a table.
QUESTIONS = 256
#: Counts of terms that are looked at together; a longer document is looked at alone.
SEGMENT_COUNTS = 1 << 20

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_INTS = ArrayType(IntegerType(), False)


def normaliser(n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """The length normaliser m of documents with n terms: 100 at the average length."""
    return 100 - 90 + 90 * n * documents // terms


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one occurrence weight is multiplied with, in thousandths of a thousandth."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def weight(documents: int, df: int) -> int:
    """A term's weight: the rarer, the greater."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def _distinct_terms(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts, lower=True, between=BETWEEN_TERMS)
    rows = [np.unique(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return [_lists(np.array([len(r) for r in rows]), np.concatenate(rows).view(np.int64))]


def _lists(count: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), pa.array(values))


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(id, n, term, tf): every document's number of terms, and which of ``terms`` (sorted hashes) it has how often."""
    def count(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, lower=True, between=BETWEEN_TERMS)
        at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        known = terms[at] == words.hash
        found, tf = np.unique(words.doc[known] * len(terms) + at[known], return_counts=True)
        each = np.bincount(found // len(terms), minlength=len(texts))
        return [pa.array(words.count.astype(np.int64)), *(_lists(each, x.astype(np.int32)) for x in (found % len(terms), tf))]

    fields = [StructField("n", LongType(), False), StructField("term", _INTS, False), StructField("tf", _INTS, False)]
    return with_text_columns(docs, "text", fields, count, keep_text=False)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Search:
    """The best documents of every question so far, improved by one segment of the index at a time."""

    def __init__(self, questions: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int):
        self.weights, self.documents, self.terms, self.k = weights, documents, terms, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in questions]
        self.groups = []
        for first in range(0, len(questions), QUESTIONS):
            some = questions[first : first + QUESTIONS]
            used = np.unique(np.concatenate(some))
            by_term = np.zeros((len(used), len(some)))
            for i, q in enumerate(some):
                by_term[np.searchsorted(used, q), i] = weights[q]
            column = np.full(len(weights), -1)
            column[used] = np.arange(len(used))
            self.groups.append((first, column, by_term))

    def add(self, ids: np.ndarray, n: np.ndarray, count: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Search documents sorted by n; ``count`` says how many of the (term, tf) each has."""
        m = normaliser(n, self.documents, self.terms)
        doc = np.repeat(np.arange(len(ids)), count)
        top = int(tf.max(initial=0)) + 1
        kinds, kind = np.unique(m[doc] * top + tf, return_inverse=True)
        impacts = impact(kinds % top, kinds // top)[kind]
        for first, column, by_term in self.groups:
            rows = max(1, TABLE_CELLS // len(by_term))
            at = column[term]
            for start in range(0, len(ids), rows):
                a, b = np.searchsorted(doc, [start, start + rows])
                own = np.flatnonzero(at[a:b] >= 0) + a
                table = np.zeros((min(rows, len(ids) - start), len(by_term)))
                table[doc[own] - start, at[own]] = impacts[own]
                self._visit(first, table, m[start : start + rows], ids[start : start + rows], by_term)

    def _visit(self, first: int, table: np.ndarray, m: np.ndarray, ids: np.ndarray, by_term: np.ndarray) -> None:
        starts = np.flatnonzero(np.diff(m, prepend=-1))
        ends = np.append(starts[1:], len(m))
        bounds = np.maximum.reduceat(table, starts, axis=0) @ by_term
        least = np.array([s[-1] if len(s) == self.k else 1 for s, _ in self.found[first : first + by_term.shape[1]]])
        for stratum in np.argsort(-bounds.sum(1), kind="stable"):
            asking = np.flatnonzero(bounds[stratum] >= least)
            if not len(asking):
                continue
            own = slice(starts[stratum], ends[stratum])
            scores = table[own] @ by_term[:, asking]
            for i, column in zip(asking[(scores >= least[asking]).any(0)], scores.T[(scores >= least[asking]).any(0)], strict=True):
                good = np.flatnonzero(column >= least[i])
                s, d = self.found[first + i]
                s, d = _best(np.concatenate([s, column[good].astype(np.int64)]), np.concatenate([d, ids[own][good]]), self.k)
                self.found[first + i] = s, d
                least[i] = s[-1] if len(s) == self.k else 1


def _search_block(index: DataFrame, questions: list, terms: np.ndarray, k: int) -> DataFrame:
    """(question, id, score): the best documents of each question of every task."""
    total = index.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    documents, all_terms, size = total.documents, total.terms, len(terms)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(df)], ["term", "df"])

    weights = np.zeros(size, np.int64)
    for r in index.select("term").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        weights[r.term] = weight(documents, r.df)
    shared = index.sparkSession.sparkContext.broadcast((questions, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*shared.value, documents, all_terms, k)
        for batch in batches:
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
            first = 0
            while first < len(batch):
                last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SEGMENT_COUNTS, "right"))
                last = max(last, first + 1)
                ids, n, term, tf = batch.slice(first, last - first).columns
                state.add(ids.to_numpy(), n.to_numpy(), term.value_lengths().to_numpy(), term.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64))
                first = last
        count = [len(s) for s, _ in state.found]
        columns = [np.repeat(np.arange(len(count)), count), *(np.concatenate(x) for x in zip(*((d, s) for s, d in state.found), strict=True))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["question", "id", "score"])

    in_order = index.repartitionByRange("n", "id").sortWithinPartitions("n")
    return in_order.select("id", "n", "term", "tf").mapInArrow(search, "question long, id long, score long")


def ranked_documents(docs: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """(item, rank, id, score): the k documents with the highest score above 0 for each question.

    ``docs`` has ``id`` (long) and ``text``, ``questions`` has ``item`` and ``text``. A question's terms count
    once each; rows that repeat an item are one question. Equal scores are ranked by id. Texts
    that are null or without terms are no documents, and such questions get no rows. Rows that repeat
    a document are ranked each.
    """
    found = [StructField("terms", ArrayType(LongType(), False), False)]
    asked = with_text_columns(questions.select("item", "text"), "text", found, _distinct_terms, keep_text=False)
    asked = cut_lineage(asked.select("item", F.explode("terms").alias("term")).distinct())
    turns = 1 + asked.count() // QUESTION_TERMS
    results = None
    for turn in range(turns):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).groupBy("item").agg(F.collect_list("term").alias("terms"))
        rows = own.collect()  # about QUESTION_TERMS terms
        terms, place = np.unique(np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64), return_inverse=True)
        items = np.split(place, np.cumsum([len(r.terms) for r in rows])[:-1]) if rows else []
        names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"question long, item {asked.schema['item'].dataType.simpleString()}")
        if rows:
            index = cut_lineage(term_counts(docs.select("id", "text"), terms).where("n > 0"))
            best = _search_block(index, items, terms, k).join(F.broadcast(names), "question").select("item", "id", "score")
        else:
            best = names.select("item", F.col("question").alias("id"), F.col("question").alias("score"))
        results = best if results is None else results.unionByName(best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "id", "score")
