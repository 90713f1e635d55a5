"""Brute-force model of the detector in plain Python, for tests.

It reads the tables with pyarrow and computes counts with dictionaries, independently
of Spark, so the Spark plans can be compared with it row by row.
"""

import ast
import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_body(body):
    """Accepted post dict, or None. Independent restatement of the payload rules."""
    if body is None or len(body) == 0:
        return None
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return None
    for parse in (json.loads, lambda t: ast.literal_eval(t.strip())):
        try:
            obj = parse(text)
        except Exception:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def log_posts(folder):
    """(message, post dict) for each accepted post_log message."""
    out = []
    for msg in table(folder, "post_log"):
        post = read_body(msg["value"])
        if post is not None:
            out.append((msg, post))
    return out


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def token_rows(posts):
    """(post_id, event_second, word) per post and distinct token."""
    rows = []
    for _, post in posts:
        text = _get(post, "itemInfos", "text")
        ts = _get(post, "time_stamp")
        if not isinstance(text, str):
            continue
        if isinstance(ts, bool) or not isinstance(ts, (int, float)):
            ts = None
        sec = math.floor(ts) if ts is not None else None
        pid = _get(post, "itemInfos", "id")
        for w in set(text.split(" ")):
            rows.append((pid, sec, w))
    return rows


def window_counts(rows, minutes=15):
    """{(word, window_start datetime): [ids]} over rows with id and time."""
    size = minutes * 60
    out = defaultdict(list)
    for pid, sec, w in rows:
        if pid is None or sec is None:
            continue
        start = sec - sec % size
        out[(w, EPOCH + timedelta(seconds=start))].append(pid)
    return out


def flag(mentions, avg, std, k=2.5, min_avg=1.0):
    return 1 if mentions >= avg + k * std and avg >= min_avg else 0


def to_naive_utc(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def daily_counter(rows):
    c = Counter()
    for pid, sec, w in rows:
        if pid is None or sec is None:
            continue
        c[((EPOCH + timedelta(seconds=sec)).date(), w)] += 1
    return c
