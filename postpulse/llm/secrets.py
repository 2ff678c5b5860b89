"""Secrets in texts: known shapes, and strings whose characters look random.

Besides assignments (``password = ...``), access keys and long hexadecimal
runs, every long run of key-like characters is a candidate.  A window slides
over it, and the Shannon entropy inside is kept up to date from the counts of
the entering and the leaving character.  A candidate counts when some window
reaches the limit of its character class and no allow-list pattern matches.
Its parts between separators are judged too, each by its own class, so a name
before a key (``sig=...``) does not raise the key's limit.

Everything is built-in column expressions; positions are code points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
#: (pattern, group whose length counts, least length)
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WINDOW = 24
#: Values whose running totals are taken together.
BLOCK = 256
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
PART = r"[A-Za-z0-9]{16,}"
#: (characters, bits per character that 99 of 100 windows of random ones reach); shorter windows need as much less as their highest entropy is lower
CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 3.5), (r"^[A-Za-z0-9+/_=-]+$", 3.85))
#: Words, or a few joined by capitals, with up to four digits after them; or a number.  No pattern here goes back over
#: what a repeated group took, so that they also work on a string of a million characters.
_WORD = r"(?:(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*+|[A-Z]+)[0-9]{0,4}|[0-9]+)(?![A-Za-z0-9])"
#: Candidates that are no secrets: without digits, without letters, UUIDs, dates and slugs of words, paths.
ALLOWED = (
    r"^[^0-9]+$", r"^[^A-Za-z]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[a-z0-9]{1,15}(?:[-_/=+][a-z0-9]{0,15})++$",
    rf"^[-_/=+]*{_WORD}(?:[-_/=+]+{_WORD})*+[-_/=+]*$",
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The combined first, first two, first three ... of non-negative ``values``.

    Blocks are combined first, so appending to an array stays cheap however
    many values there are.
    """
    def scan(part: Column, before: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            return _once(combine(state["now"], x), lambda now: F.struct(now.alias("now"), F.concat(state["all"], F.array(now)).alias("all")))

        return F.aggregate(part, F.struct(before.alias("now"), F.array().cast("array<int>").alias("all")), add, lambda s: s["all"])

    def whole(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine))
        before = F.slice(F.concat(F.array(F.lit(0)), scan(totals, F.lit(0))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, scan))

    def blocks(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, F.lit(BLOCK)))

    return _once(values, lambda v: F.when(F.size(v) == 0, v).otherwise(_once(blocks(v), whole)))


def _matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """array<struct<start, end, found>> of the matches whose ``group`` has ``least`` characters.

    The text between matches comes from a split, so positions are running sums.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    ends = _running(F.zip_with(between, whole, lambda b, w: F.length(b) + F.length(w)), lambda a, b: a + b)
    spans = F.zip_with(whole, ends, lambda w, e: F.struct((e - F.length(w)).alias("start"), e.alias("end"), w.alias("found")))
    sized = F.zip_with(spans, part, lambda x, p: F.struct(x.alias("span"), (F.length(p) >= least).alias("enough")))
    kept = F.transform(F.filter(sized, lambda x: x["enough"]), lambda x: x["span"])
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``value``.

    A shorter value is one window.  The state holds how often each character
    occurs in the window, and the sum of c * log2(c) over these counts; the
    entering and the leaving character change two of them at every step.
    """
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))

    def of(count: Column) -> Column:
        return F.element_at(weight, count + 1)

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.transform(counts, lambda n, i: n + F.when(i + 1 == code, by).otherwise(0))

    def step(state: Column, x: Column) -> Column:
        def entered(counts: Column) -> Column:
            out, there = F.element_at(state["counts"], x["leaving"]), F.element_at(counts, x["entering"])
            total = state["sum"] - of(out) + of(out - 1) - of(there) + of(there + 1)
            return F.struct(changed(counts, x["entering"], 1).alias("counts"), total.alias("sum"), F.least(state["low"], total).alias("low"))

        moved = _once(changed(state["counts"], x["leaving"], -1), entered)
        return F.when(x["leaving"] == x["entering"], state).otherwise(moved)

    def lowest(codes: Column) -> Column:
        none = F.transform(F.sequence(F.lit(1), F.array_max(codes)), lambda _: F.lit(0))
        head = F.aggregate(F.slice(codes, 1, window), none, lambda counts, c: changed(counts, c, 1))
        first = _once(head, lambda counts: _once(
            F.aggregate(counts, F.lit(0.0), lambda s, c: s + of(c)),
            lambda s: F.struct(counts.alias("counts"), s.alias("sum"), s.alias("low")),
        ))
        steps = F.greatest(F.size(codes) - window, F.lit(0))
        moves = F.zip_with(F.slice(codes, 1, steps), F.slice(codes, window + 1, steps), lambda a, b: F.struct(a.alias("leaving"), b.alias("entering")))
        return F.aggregate(moves, first, step, lambda s: s["low"])

    def numbered(chars: Column) -> Column:
        return _once(F.array_distinct(chars), lambda kinds: F.transform(chars, lambda c: F.array_position(kinds, c).cast("int")))

    size = F.least(F.length(value), F.lit(window))
    return F.when(size > 0, F.log2(size) - _once(_once(F.split(value, ""), numbered), lowest) / size).otherwise(0.0)


def looks_random(value: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate or a part of it reaches its character class's limit and no allow-list pattern matches."""

    def listed(x: Column) -> Column:
        return reduce(lambda a, b: a | b, (x.rlike(p) for p in allowed), F.lit(False))

    def random(x: Column) -> Column:
        limit = reduce(lambda rest, c: F.when(x.rlike(c[0]), F.lit(c[1])).otherwise(rest), reversed(CLASSES), F.lit(99.0))
        shorter = F.log2(F.least(F.length(x), F.lit(WINDOW)) / WINDOW)
        return F.when(listed(x), F.lit(False)).otherwise(window_entropy(x) >= limit + shorter)

    parts = F.array_distinct(F.concat(F.array(value), F.regexp_extract_all(value, F.lit(PART), F.lit(0))))
    return F.when(listed(value), F.lit(False)).otherwise(F.exists(parts, random))


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """array<struct<start, kind, end>> of all secrets, by start and then kind (an index into KINDS).

    Null and empty texts have none.  Random-looking strings are sought in what
    the secrets of known shapes leave, so none is reported again and a key
    joined to one is found.
    """
    text = F.coalesce(text, F.lit(""))

    def of_kind(found: Column, kind: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    known = F.array_sort(F.concat(*(of_kind(_matches(text, *SHAPES[k]), i) for i, k in enumerate(KINDS[:3]))))

    def with_random(state: Column) -> Column:
        found = F.filter(_matches(state["rest"], CANDIDATE), lambda x: looks_random(x["found"], allowed))
        return F.array_sort(F.concat(state["known"], of_kind(found, 3)))

    # One-element arrays, so that each step's result is computed once.
    rest = F.transform(F.array(known), lambda k: F.struct(k.alias("known"), blanked(text, k).alias("rest")))
    return F.element_at(F.transform(rest, with_random), 1)


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with ``mark(start, end, before)`` in place of each span's own characters.

    ``spans`` is sorted, and ``before`` is where the earlier ones end.
    """
    def rebuilt(chars: Column, spans: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")

        def joined(ends: Column) -> Column:
            before = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(spans))
            parts = F.zip_with(spans, before, lambda x, b: F.concat(cut(b, x["start"]), mark(x["start"], x["end"], b)))
            return F.concat(F.array_join(parts, ""), cut(F.element_at(ends, -1), F.size(chars)))

        return _once(_running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b)), joined)

    return _once(spans, lambda own: F.when(F.size(own) > 0, _once(F.split(text, ""), lambda chars: rebuilt(chars, own))).otherwise(text))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the characters of every span; ``spans`` is sorted."""
    return _replaced(text, spans, lambda start, end, before: F.repeat(F.lit(" "), F.greatest(end - F.greatest(start, before), F.lit(0))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    return _replaced(text, spans, lambda start, end, before: F.when(start < before, F.lit("")).otherwise(F.lit(mark)))
