"""Text helpers shared by the document operators: words, hashed word n-grams
and token ids, computed a whole Arrow batch at a time inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Bytes that separate words: space and \t \n \v \f \r.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: ASCII signs that, after a word, are never part of a contraction.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: Text is handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of non-space bytes; none for a null text."""
    return [] if text is None else text.encode().translate(LOWER).split()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODE = _BYTE_CODE[np.frombuffer(LOWER, np.uint8)]
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next slice."""
    size = max(_POWERS, default=0)
    if size < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        _POWERS.clear()
        _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    return _POWERS[size]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) slices of a string array holding about ``most`` bytes each."""
    size = np.asarray(pc.binary_length(texts).fill_null(0)).cumsum()
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each row's
    words begin (one more entry than rows). Equal words have equal hashes."""
    texts = pa.array(texts, pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_IS_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LOWER_CODE[raw] * up[:len(raw)], out=total[1:])
    words = mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))
    return words, np.searchsorted(first, bounds)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each row, repeats included, and
    the row of each. A row with fewer words, but not none, has one shingle: all
    of them."""
    words, start = word_hashes(texts)
    count = np.diff(start)
    n = len(words)
    runs = np.zeros(max(n - width + 1, 0), np.uint64)
    for j in range(width):
        runs += words[j:j + len(runs)] * _PLACE[j]
    row = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(runs)) + width <= start[1:][row[:len(runs)]]
    out, rows = [runs[whole]], [row[:len(runs)][whole]]
    for m in range(1, width):
        short = np.flatnonzero(count == m)
        if len(short):
            out.append(sum(words[start[short] + j] * _PLACE[j] for j in range(m)) + np.uint64(m))
            rows.append(short)
    return mix(np.concatenate(out)), np.concatenate(rows)


class TokenIds(dict):
    """Token ids of whole texts by a ``tokenizers`` vocabulary.

    Where the vocabulary lower-cases text, drops white space and encodes each match
    of a split pattern on its own, ids of what stands between spaces are kept here, as
    little-endian 32-bit integers, for the texts that follow; ``clear`` them after the last
    text, as Python workers live on. Texts of other vocabularies are encoded whole."""

    #: Strings that are kept, and the longest of them in bytes.
    KEEP, LONGEST = 600_000, 64
    #: Bytes of text to encode at a time: what stands between spaces is looked up once for all.
    SLICE_BYTES = 8_000_000
    #: What a vocabulary must do to a text before it is split.
    NORMAL = ["NFC", "Replace", "Lowercase"]
    _shared: dict[int, TokenIds] = {}

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(spec)
        self.merges = self.model.model
        rules = json.loads(spec)
        normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        self.parts = None
        if normal == self.NORMAL and split.get("behavior") == "Removed" and split["invert"]:
            # No match holds a space, so texts are cut at spaces first. In ASCII text the
            # classes of letters and digits are these; the tokenizer splits all other.
            pattern = split["pattern"]["Regex"].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").encode()
            self.parts = re.compile(pattern).findall
            self.written = self._written_letters()
            self.letters = self.written | {c: c for c in range(128)}  # a letter that is not listed costs an exception
            # Signs that follow a word are a match of their own, but for an apostrophe.
            self.word_and_signs = re.compile(r"([a-z%s]+)([!-&(-/:-@\[-`{-~]*)" % "".join(map(chr, self.written))).fullmatch
        self.marks = [t["content"].lower() for t in rules["added_tokens"]]

    @classmethod
    def of(cls, spec: str) -> TokenIds:
        """One encoder for each vocabulary and Python process."""
        key = zlib.crc32(spec.encode())
        if key not in cls._shared:
            cls._shared[key] = cls(spec)
        return cls._shared[key]

    @classmethod
    def drop_kept(cls) -> None:
        """Clear every encoder of this process."""
        for model in cls._shared.values():
            model.clear()

    def _written_letters(self) -> dict[int, str]:
        """How the vocabulary writes Latin, Greek and Cyrillic letters beyond ASCII: those
        that are one letter before and after they are normalised, whatever stands around."""
        found = {}
        for code in range(0xC0, 0x530):
            letter = self.model.normalizer.normalize_str(chr(code))
            pieces = self.model.pre_tokenizer.pre_tokenize_str("a" + letter)
            if chr(code).isalpha() and len(letter) == 1 and letter.isalpha() and len(pieces) == 1:
                found[code] = pieces[0][0][1:]
        return found

    def _word(self, word: str) -> bytes:
        return array("I", [t.id for t in self.merges.tokenize(word)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.model.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: bytes) -> bytes:
        if part.isalpha():  # lower-case ASCII letters: nothing to normalise or split
            ids = self._word(part.decode())
        elif not part:
            return part
        elif (word := part.rstrip(SIGNS)).isalpha():
            ids = self[word] + self[part[len(word):]]
        elif part.isascii():
            matches = self.parts(part)
            ids = b"".join(map(self.__getitem__, matches)) if len(matches) > 1 else self._whole(part.decode())
        else:
            text = part.decode()
            found = self.word_and_signs(text)
            if found and found[2]:
                ids = self[found[1].encode()] + self[found[2].encode()]
            else:
                ids = self._word(text.translate(self.letters)) if found else self._whole(text)
        if len(part) <= self.LONGEST:
            self[part] = ids
        return ids

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null text."""
        texts = pa.array(texts, pa.string()).fill_null("")
        if self.parts is None:
            return [self._whole(t) for t in texts.to_pylist()]
        if len(self) > self.KEEP:
            self.clear()
        lower = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(lower)
        parts = split.flatten().dictionary_encode()
        ids = pa.array([self[p] for p in parts.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)], pa.large_binary())
        ids = ids.take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(pc.list_value_length(split)).cumsum()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[i:j]) for i, j in zip([0, *ends], ends, strict=False)]
        for mark in self.marks:
            for i in np.flatnonzero(pc.match_substring(lower, mark)):
                out[i] = self._whole(texts[int(i)].as_py())
        return out


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, to hand to tasks: executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
