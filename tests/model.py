"""Plain-Python statements of the core semantics, used as brute-force checks.

They are deliberately naive (row at a time, whole table in memory) and only
run on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct

from postpulse.functions.lexicon import JOB_INTENT_TERMS, JOB_TOPIC_TERMS

UTC = dt.timezone.utc
FEED_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z")


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify(line: str):
    """(post_fields | None, reason | None) for a non-empty line."""
    try:
        obj = json.loads(line)
    except ValueError:
        if line.strip() == "":
            return None, "missing_text"
        return None, "malformed_json"
    data = obj.get("data") if isinstance(obj, dict) else None
    if isinstance(obj, dict) and data is not None and not isinstance(data, dict):
        return None, "malformed_json"
    if not isinstance(data, dict) or data.get("text") is None:
        return None, "missing_text"
    return {k: _json_text(data.get(k)) for k in ("id", "text", "author_id", "created_at")}, None


def event_time(s):
    if s is None or not FEED_TIME.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def hits(text, intent=JOB_INTENT_TERMS, topic=JOB_TOPIC_TERMS):
    if text is None:
        return None, None
    lt = text.lower()
    return any(t in lt for t in intent), sum(1 for t in topic if t in lt)


def confidence(text, intent=JOB_INTENT_TERMS, topic=JOB_TOPIC_TERMS):
    hit, n = hits(text, intent, topic)
    if hit is None:
        return None
    if not hit:
        return 0.0
    if n == 0:
        return 0.5
    if n == 1:
        return f32(0.6)
    return f32(0.5 + n / len(topic))


def keywords(text, intent=JOB_INTENT_TERMS, topic=JOB_TOPIC_TERMS):
    if text is None:
        return None
    lt = text.lower()
    return ",".join(t for t in (*intent, *topic) if t in lt)


TOKEN = re.compile(r"[^\W_]+")


def tokens(text):
    return [t.lower() for t in TOKEN.findall(text)]


def term_in(text_tokens, term):
    tt = tokens(term)
    if not tt:
        return False
    n = len(tt)
    return any(text_tokens[i : i + n] == tt for i in range(len(text_tokens) - n + 1))
