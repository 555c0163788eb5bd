"""Finding and masking credentials in text, with built-in column functions only.

Three patterns find assigned secrets, access keys and hexadecimal keys. Strings
that none of them names are judged by how random they look: a window slides
over each long run of one character class, and the Shannon entropy of its
characters is kept up to date from the counts of the one that leaves and the
one that enters. Known harmless strings are let through.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

#: name, pattern, group that is measured, its least length
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 12),
    ("access", r"AKIA[A-Z0-9]+", 2, 18),
    ("hex", r"[0-9a-f]{16,}", 2, 16),
)

#: name, characters, window, entropy in bits that a window must reach
CLASSES = (
    ("random_hex", "0-9A-Fa-f", 20, 3.0),
    ("random_base64", "A-Za-z0-9+/_=-", 24, 4.0),
)

#: Strings that look random or secret but are not: samples, alphabets, versions of a
#: well-known id format.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|x{6}|abcdefgh|01234567|12345678"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _found(text: Column, kind: str, rank: int, pattern: str, group: int, keep) -> Column:
    """Spans of leftmost, non-overlapping matches for which ``keep(string)`` holds.

    Every match is taken together with the text since the match before it, so
    adding up lengths gives its place."""
    whole = F.lit(rf"\G([\s\S]*?)({pattern})")
    parts = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, whole, F.lit(1)), F.char_length).alias("gap"),
        F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
        *([F.regexp_extract_all(text, whole, F.lit(group)).alias("part")] if group > 2 else []))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.char_length(m["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(keep(m["part" if group > 2 else "match"]), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _most_entropy(string: Column, window: int) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window``
    characters in a row of an ASCII string. With c the count of a character in the
    window, it is log2(window) - sum(c * log2(c)) / window.

    The counts are kept as text, one character at the place of each character's code,
    so that each step of the window costs the same in a string of any length."""
    # What the sum gains when a count rises from c to c + 1.
    weights = [c * math.log2(c) if c else 0.0 for c in range(window + 2)]
    gains = F.array(*[F.lit(b - a) for a, b in pairwise(weights)])
    zero = ord("A")

    def step(state: Column, event: Column) -> Column:
        code, change = F.ascii(event["char"]), event["change"]
        count = F.ascii(F.substring(state["counts"], code, F.lit(1))) - zero
        now = state["now"] + change * F.get(gains, count + F.least(change, F.lit(0)))
        return F.struct(F.overlay(state["counts"], F.char(count + change + zero), code, F.lit(1)).alias("counts"), now.alias("now"))

    def enters(char: Column) -> Column:
        return F.struct(char.alias("char"), F.lit(1).alias("change"))

    def leaves(char: Column) -> Column:
        return F.struct(char.alias("char"), F.lit(-1).alias("change"))

    def slide(state: Column, event: Column) -> Column:
        new = step(state["window"], event)
        return F.struct(new.alias("window"), F.least(state["least"], state["window"]["now"]).alias("least"))

    chars, steps = F.split(string, ""), F.char_length(string) - window
    start = F.aggregate(F.transform(F.slice(chars, 1, window), enters), F.struct(
        F.lit(chr(zero) * 127).alias("counts"), F.lit(0.0).alias("now")), step)
    # A character enters before another leaves: the sum is never too small in between.
    events = F.flatten(F.zip_with(F.slice(chars, window + 1, steps), F.slice(chars, F.lit(1), steps),
                                  lambda new, old: F.array(enters(new), leaves(old))))
    least = F.aggregate(events, F.struct(start.alias("window"), F.lit(math.inf).alias("least")), slide,
                        lambda s: F.least(s["least"], s["window"]["now"]))
    return F.lit(math.log2(window)) - least / window


def secret_spans(text: Column) -> Column:
    """All secrets in a text: an array of ``start``, ``rank`` (of its kind),
    ``end`` (exclusive) and ``kind``, by start and then rank, in code points.

    Random-looking strings are listed only where they do not overlap a pattern's
    match or one another. A null text has no secrets."""
    text = F.coalesce(text, F.lit(""))
    found = [_found(text, kind, rank, pattern, group, lambda s, n=least: F.char_length(s) >= n)
             for rank, (kind, pattern, group, least) in enumerate(PATTERNS)]
    for rank, (kind, characters, window, bits) in enumerate(CLASSES, len(PATTERNS)):
        def random(s: Column, window=window, bits=bits) -> Column:
            mixed = s.rlike("[0-9]") & s.rlike("[A-Za-z]") & ~s.rlike(ALLOWED)
            return F.when(mixed, _most_entropy(s, window) >= bits).otherwise(False)

        found.append(_found(text, kind, rank, f"[{characters}]{{{window},}}", 2, random))

    def settled(spans: Column) -> Column:
        return F.array_sort(F.filter(spans, lambda m: (m["rank"] < len(PATTERNS)) | ~F.exists(
            spans, lambda s: (s["rank"] < m["rank"]) & (s["start"] < m["end"]) & (m["start"] < s["end"]))))

    # An array of one array gives the spans a name, so that they are found only once.
    return F.transform(F.array(F.concat(*found)), settled)[0]


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans get one mask."""
    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            (s["start"] >= state["at"]), F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

    rest = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
