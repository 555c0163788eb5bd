"""Finding and removing passages of benchmark items in training text.

The items' words form a generalised suffix automaton. A document's words are
streamed through it, which gives at every word the longest run ending there
that some item contains; runs of ``WINDOW`` words or more are overlaps. An item
shorter than that overlaps where it occurs whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Consecutive item words that make an overlap.
WINDOW = 10
#: A document is dropped if overlaps cover more than this share of its words.
MOST_COVERED = 0.5
#: Item words in one automaton (about 1 KB each); larger item sets take several.
BLOCK_WORDS = 500_000

# Words are runs of a-z, 0-9 and characters beyond ASCII; A-Z count as a-z.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                  for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

OVERLAPS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("rest", T.StringType()),
])


def normal_words(text: str | None) -> list[bytes]:
    return [] if text is None else text.encode().translate(_TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton of all items' words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        n = len(self.size)
        #: Items that contain the window ending in a state, and short items that end there.
        self.holders: dict[int, set] = {}
        self.whole: dict[int, set] = {}
        for item, words in items:
            if 0 < len(words) < window:
                self.whole.setdefault(self._walk(words), set()).add((len(words), item))
            else:
                for _, length, state in self.matches(words):
                    if length >= window:
                        self.holders.setdefault(self._of_window(state), set()).add(item)
        self.least = [window] * n
        for state in sorted(range(1, n), key=self.size.__getitem__):
            above = self.whole.get(self.link[state])
            if above:
                self.whole[state] = self.whole.get(state, set()) | above
            if state in self.whole:
                self.least[state] = min(m for m, _ in self.whole[state])

    def _state(self, size: int, link: int, following: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(following)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run that ``state`` and ``word`` spell, split off if longer runs share it."""
        to = self.next[state][word]
        if self.size[to] == self.size[state] + 1:
            return to
        copy = self._state(self.size[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _of_window(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, length, state) wherever the longest match is long enough to matter."""
        following, link, size = self.next, self.link, self.size
        least = getattr(self, "least", None) or [self.window] * len(size)
        state = length = 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = following[state].get(word)
            if to is not None:
                state = to
                length += 1
                if length >= least[state]:
                    yield i, length, state

    def overlaps(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged [first, end) runs of words that occur in items, and those items."""
        spans: list[list[int]] = []
        items: set = set()
        for i, length, state in self.matches(words):
            short = [(m, item) for m, item in self.whole.get(state, ()) if m <= length]
            items.update(item for _, item in short)
            covered = max((m for m, _ in short), default=0)
            if length >= self.window:
                items |= self.holders[self._of_window(state)]
                covered = self.window
            if covered:
                first = i + 1 - covered
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, i + 1])
        return spans, items


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int,
            block_words: int) -> Iterator[ItemAutomaton]:
    block, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        words = normal_words(text)
        block.append((item, words))
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
    yield ItemAutomaton(block, window)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def _overlap_udf(automaton: Broadcast):
    """Adds one automaton's overlaps to those that others have found before."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                      ("items", pa.list_(pa.string())), ("rest", pa.string())])

    @F.arrow_udf(OVERLAPS)
    def overlaps(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, earlier in zip(texts.to_pylist(), before.to_pylist(), strict=True):
            words = normal_words(text)
            spans, items = automaton.value.overlaps(words)
            if earlier:
                spans, items = _merged(spans + earlier["spans"]), items.union(earlier["items"])
            out.append({"n_words": len(words), "spans": spans, "items": sorted(items - {None}),
                        "rest": without_spans(text, spans) if spans else None})
        return pa.array(out, kind)

    # Else a filter on the result would search every text once more, in workers of its own.
    return overlaps.asNondeterministic()


def overlap_column(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Column:
    """What a text shares with the items: its number of words, the [first, end)
    runs of words that occur in items, the ids of those items, and the rest of the
    text without these runs (null if there are none).

    A null text has no words. Items without text never match; an item without
    an id matches but is not listed. Items are read in blocks of at most about
    ``block_words`` words, each held by every task in turn.
    """
    found = F.lit(None).cast(OVERLAPS)
    for automaton in _blocks(items, id_col, text_col, window, block_words):
        found = _overlap_udf(items.sparkSession.sparkContext.broadcast(automaton))(text, found)
    return found


def without_spans(text: str, spans: list[list[int]]) -> str:
    """``text`` without the given runs of words and what stands between their words."""
    words = list(_WORD.finditer(text))
    keep, at = [], 0
    for first, end in spans:
        keep.append(text[at:words[first].start()])
        at = words[end - 1].end()
    return "".join(keep) + text[at:]


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  most_covered: float = MOST_COVERED, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Runs of words that occur in items are cut out of the text; a document of
    which they cover more than ``most_covered`` is dropped. Others stay as they
    are, null and empty texts and repeated rows included.
    """
    found = "_overlaps"
    while found in docs.columns:
        found += "_"
    seen = docs.withColumn(found, overlap_column(F.col(text_col), items, window=window))
    spans = F.col(f"{found}.spans")
    covered = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return (seen.where(covered <= F.col(f"{found}.n_words") * F.lit(most_covered))
            .withColumn(text_col, F.when(F.size(spans) > 0, F.col(f"{found}.rest")).otherwise(F.col(text_col)))
            .drop(found))
