"""Plain-Python restatements of query results, for checking the Spark versions."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def distinct_comments(root: str) -> dict:
    best: dict = {}
    for r in rows(root, "source_comments"):
        cur = best.get(r["id"])
        key = (r["score"], r["parent_id"] or "", str(r["author"]), r["body"] or "", r["created_utc"] or 0)
        if cur is None or key > cur[0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def resolve(root: str) -> dict:
    """comment id -> (kind, value, depth) by walking each chain."""
    comments = distinct_comments(root)
    post_ids = {r["id"] for r in rows(root, "source_posts")}
    out = {}
    for cid in comments:
        seen, cur, depth = set(), cid, 0
        while True:
            if cur in seen:
                out[cid] = ("cycle", None, None)
                break
            seen.add(cur)
            depth += 1
            pid = comments[cur]["parent_id"]
            if pid is not None and pid.startswith("p_"):
                x = pid[2:]
                out[cid] = ("post", x, depth) if x in post_ids else ("missing_post", pid, None)
                break
            if pid is None or not pid.startswith("c_"):
                out[cid] = ("bad_parent", pid, None)
                break
            nxt = pid[2:]
            if nxt not in comments:
                out[cid] = ("missing_parent", pid, None)
                break
            cur = nxt
    return out


def epoch_ts(x):
    return None if x is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(x * 1_000_000))


_JAVA_SPACE = " \t\n\x0b\f\r"


def split_cell(cell: str):
    """Records of a comments cell by a character scan, and whether a cut-off tail remains."""
    recs, i, n = [], 0, len(cell)
    while True:
        while i < n and (cell[i] in _JAVA_SPACE or cell[i] in "[,"):
            i += 1
        if i >= n or cell[i] != "{":
            break
        j, quote, ok = i + 1, None, False
        while j < n:
            ch = cell[j]
            if quote:
                if ch == "\\":
                    j += 2
                    continue
                if ch == quote:
                    quote = None
            elif ch in "'\"":
                quote = ch
            elif ch == "{":
                break
            elif ch == "}":
                ok = True
                break
            j += 1
        if not ok:
            break
        recs.append(cell[i : j + 1])
        i = j + 1
    tail = cell[i:]
    k = 0
    while k < len(tail) and (tail[k] in _JAVA_SPACE or tail[k] in "[,"):
        k += 1
    if k < len(tail) and tail[k] == "]":
        k += 1
    while k < len(tail) and tail[k] in _JAVA_SPACE:
        k += 1
    return recs, k < len(tail)


def decode_record(text: str):
    import ast
    import json

    try:
        v = ast.literal_eval(text)
    except Exception:
        try:
            v = json.loads(text)
        except Exception:
            return None
    if not isinstance(v, dict):
        return None
    return {f: v.get(f) for f in ("comment_id", "author", "author_id", "body", "created_utc", "upvotes")}


def landed(root: str) -> dict:
    """id -> first staged row by (ds, row_num)."""
    first = {}
    for r in rows(root, "staged_posts"):
        k = (r["ds"], r["row_num"])
        if r["id"] not in first or k < (first[r["id"]]["ds"], first[r["id"]]["row_num"]):
            first[r["id"]] = r
    return first


def parse_time(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
