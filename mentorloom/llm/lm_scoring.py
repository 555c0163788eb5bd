"""Scoring text by prediction by partial matching, and by word counts.

The byte model is a trie of contexts of up to ``ORDER`` bytes with the bytes
that followed them. A byte is predicted from the longest known context; where
it is new there, the model escapes to the next shorter one, leaving out the
bytes it has just ruled out. The trie is counted over all training texts and
kept whole in a table. Tasks hold its frequent contexts, which settle most bytes;
the others are looked up in the table, once for each distinct run of bytes.

Texts are read as lower-cased words, one space apart, and an end mark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentorloom.llm.texts import text_slices, words_of
from mentorloom.plans.lineage import cut_lineage

ORDER = 5
#: What each byte seen after a context gives up of its count for bytes not yet seen there.
NEW = 0.35
#: Contexts of up to this many bytes are in every task: text has few of them.
SHORT = 2
#: Entries of longer contexts that every task holds, those of the most frequent ones.
HELD_ENTRIES = 1_000_000
#: Words with at least this share of all tokens are scored without a join; there
#: can be no more than 50,000 of them.
FREQUENT = 1 / 50_000

_8 = np.uint64(8)


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict, with the ``ORDER`` before it, as a number; and its text."""
    parts = [b"\n" * ORDER + b" ".join(w) + b"\n" for w in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    size = np.array([len(p) for p in parts], np.int64)
    real = np.ones(len(data), bool)
    real[((size.cumsum() - size)[:, None] + np.arange(ORDER)).ravel()] = False
    grams = np.zeros(max(len(data) - ORDER, 0), np.uint64)
    for k in range(ORDER + 1):
        grams |= data[ORDER - k:len(data) - k] << np.uint64(8 * k)
    return grams[real[ORDER:]], np.repeat(np.arange(len(texts)), size - ORDER)


class ByteModel:
    """Log10 probabilities of bytes after up to ``ORDER`` others.

    A context comes with all its entries and all its shorter contexts, or not at
    all; ``whole`` says that none is left out."""

    def __init__(self, order: np.ndarray, gram: np.ndarray, count: np.ndarray, whole: bool = True):
        self.grams, self.known, self.contexts, self.whole = [], [], [], whole
        for k in range(ORDER + 1):
            here = order == k
            rank = np.argsort(gram[here])
            grams, n = gram[here][rank].astype(np.uint64), count[here][rank].astype(float)
            first = np.flatnonzero(np.diff(grams >> _8, prepend=np.uint64(2**63)))
            self.grams.append(grams)
            self.known.append(n)
            total = np.add.reduceat(n, first) if len(first) else n
            kinds = np.diff(first, append=len(grams)).astype(float)
            # What the next shorter context knows of the bytes that follow this one.
            if k and len(grams):
                shorter = self.known[k - 1][np.searchsorted(self.grams[k - 1], grams & np.uint64(2**(8 * k) - 1))]
                ruled_out = np.add.reduceat(shorter, first)
            else:
                ruled_out = np.zeros(len(first))
            self.contexts.append((grams[first] >> _8, total, kinds, ruled_out))

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def settles(self, grams: np.ndarray) -> np.ndarray:
        """Whether the model holds all that bears on each number's last byte."""
        return self._find(self.contexts[ORDER][0], grams >> _8)[1] | self.whole

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """Log10 probability of each text, without the bytes that are not settled."""
        return self.score_settled(texts)[0]

    def score_settled(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The score of each text; and text, number and times of what is not settled."""
        grams, row = _grams(texts)
        grams, place = np.unique(grams, return_inverse=True)
        settled = self.settles(grams)
        logs = np.zeros(len(grams))
        logs[settled] = self.score_grams(grams[settled])
        rest = ~settled[place]
        pairs, times = np.unique(row[rest] * len(grams) + place[rest], return_counts=True)
        return (np.bincount(row, logs[place], minlength=len(texts)), pairs // max(len(grams), 1),
                grams[pairs % max(len(grams), 1)], times)

    def score_grams(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each number's last byte after the ones before it."""
        out, todo = np.zeros(len(grams)), np.arange(len(grams))
        fewer, gone = np.zeros(len(grams)), np.zeros(len(grams))  # kinds and counts ruled out
        for k in range(ORDER, -1, -1):
            here = grams[todo] & np.uint64(2**(8 * k + 8) - 1)
            at, seen = self._find(self.grams[k], here)
            context, known = self._find(self.contexts[k][0], here >> _8)
            total, kinds, ruled_out = (np.where(known, x[context], 0.0) if len(x) else np.zeros(len(todo))
                                       for x in self.contexts[k][1:])
            new, left = kinds - fewer, total - gone
            hit = seen & (left > 0)
            out[todo[hit]] += np.log10((self.known[k][at[hit]] - NEW) / left[hit])
            escape = ~hit
            some = escape & (left > 0) & (new > 0)
            out[todo[some]] += np.log10(NEW * new[some] / left[some])
            todo, fewer, gone = todo[escape], kinds[escape], ruled_out[escape]
        out[todo] -= math.log10(256)
        return out


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column(0)):
            grams, row = _grams([words_of(t) for t in texts.to_pylist()])
            learnt = batch.column(1).slice(first, len(texts)).to_numpy(zero_copy_only=False)[row]
            for part, times in ((grams[learnt], 1), (grams[~learnt], 0)):
                gram, n = np.unique(part, return_counts=True)
                yield pa.record_batch([pa.array(gram.astype(np.int64)), pa.array(n * times)], ["gram", "n"])


def count_bytes(texts: DataFrame) -> DataFrame:
    """Every entry of the trie of the texts that are ``learnt`` (columns ``text``, null
    ones counting as empty, and ``learnt``): ``order``, ``gram``, its count ``n`` and the
    ``total`` of its context. Longest runs that only other texts have are of order -1."""
    longest = texts.mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    cuts = F.array(*[F.struct(F.lit(k).alias("order"), F.col("gram").bitwiseAND(2**(8 * k + 8) - 1).alias("gram"))
                     for k in range(ORDER + 1)])
    new = F.array(F.struct(F.lit(-1).alias("order"), F.col("gram")))
    entries = longest.select("n", F.explode(F.when(F.col("n") > 0, cuts).otherwise(new)).alias("e")).groupBy("e").agg(F.sum("n").alias("n"))
    context = Window.partitionBy("order", F.shiftright("gram", 8))  # at most 256 entries
    return cut_lineage(entries.select("e.order", "e.gram", "n").withColumn("total", F.sum("n").over(context)))


def frequent_contexts(entries: DataFrame, most: int = HELD_ENTRIES) -> ByteModel:
    """The model of all short contexts and of the most frequent longer ones, which
    have up to ``most`` entries. A context is at least as frequent as any longer one
    that ends in it, so none is taken without its shorter ones."""
    entries = entries.where("order >= 0")
    level = F.floor(8 * F.log2("total"))
    held, least, whole = 0, 2**31, True
    for at, times in sorted(entries.where(F.col("order") > SHORT).groupBy(level).count().collect(), reverse=True):
        held += times
        if held > most:
            whole = False
            break
        least = at
    taken = entries.where((F.col("order") <= SHORT) | (level >= least))
    packed = taken.select("order", "gram", "n").mapInArrow(_packed, "data binary")
    table = np.concatenate([np.frombuffer(r[0], np.int64).reshape(3, -1) for r in packed.toLocalIterator()]
                           or [np.zeros((3, 0), np.int64)], axis=1)
    return ByteModel(*table, whole)


def train_bytes(texts: DataFrame) -> ByteModel:
    """The whole byte model of a one-column frame of texts, for as many as fit in memory."""
    return frequent_contexts(count_bytes(texts.toDF("text").withColumn("learnt", F.lit(True))), 2**62)


def _look_up(batches: Iterable[pa.RecordBatch], model: ByteModel) -> Iterator[pa.RecordBatch]:
    """Scores of the longest runs that ``model`` does not settle, by all rows and the
    short contexts."""
    short = [np.stack([np.full(len(g), k), g.astype(np.int64), n.astype(np.int64)])
             for k, (g, n) in enumerate(zip(model.grams[:SHORT + 1], model.known, strict=False))]
    rows = [np.stack([c.to_numpy().astype(np.int64) for c in b.columns]) for b in batches]
    table = np.concatenate(short + rows, axis=1)
    asked = np.unique(table[1, (table[0] == ORDER) | (table[0] < 0)])
    asked = asked[~model.settles(asked.astype(np.uint64))]
    if len(asked):
        logs = ByteModel(*table[:, table[0] >= 0]).score_grams(asked.astype(np.uint64))
        yield pa.record_batch([_keys(asked), pa.array(logs)], ["word", "log"])


def _keys(grams: np.ndarray) -> pa.Array:
    """Stand for runs of bytes among words, none of which has a line end."""
    data = np.full((len(grams), ORDER + 2), ord("\n"), np.uint8)
    data[:, 1:] = np.ascontiguousarray(grams, "<u8").view(np.uint8).reshape(-1, 8)[:, :ORDER + 1]
    ends = np.arange(len(grams) + 1, dtype=np.int32) * np.int32(ORDER + 2)
    return pa.Array.from_buffers(pa.binary(), len(grams), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unsettled_scores(entries: DataFrame, model: Broadcast[ByteModel]) -> DataFrame:
    """``log``, the score of each longest run in ``entries`` that ``model`` does not settle."""
    rows = entries.where((F.col("order") > SHORT) | (F.col("order") < 0)).select("order", "gram", "n")
    # All longer contexts of a byte end in the same SHORT + 1 bytes.
    ending = F.col("gram").bitwiseAND(2**(8 * SHORT + 16) - 256)
    return rows.repartition(ending).mapInArrow(lambda b: _look_up(b, model.value), "word binary, log double")


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as the bytes of its columns: far smaller for the driver than rows."""
    for batch in batches:
        data = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]).tobytes()
        yield pa.record_batch([pa.array([data], pa.binary())], ["data"])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            seen: Counter[bytes] = Counter()
            for text in texts.to_pylist():
                seen.update(words_of(text))
            yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def _score(batches: Iterable[pa.RecordBatch], model: ByteModel, frequent: dict[bytes, int],
           share: float) -> Iterator[pa.RecordBatch]:
    """A row for each text with its score and what frequent words add to its base,
    and one for each other word and each run of bytes that is not settled. Text rows
    carry a word that no text has."""
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            split = [words_of(t) for t in texts.to_pylist()]
            row, word, times, tokens, known, base = [], [], [], [], [], []
            for i, words in zip(batch.column(0).slice(first, len(texts)).to_pylist(), split, strict=True):
                found, total = 0, 0.0
                for w, n in Counter(words).items():
                    count = frequent.get(w)
                    if count is None:
                        row.append(i)
                        word.append(w)
                        times.append(n)
                    else:
                        found += n
                        total += n * math.log10((count + 0.5) / share)
                tokens.append(len(words))
                known.append(found)
                base.append(total)
            texts_row = batch.column(0).slice(first, len(texts)).to_numpy()
            scores, text, gram, n = model.score_settled(split)
            pad = np.zeros(len(row) + len(gram))
            yield pa.record_batch([
                pa.array(np.concatenate([np.array(row, np.int64), texts_row[text], texts_row])),
                pa.concat_arrays([pa.array(word, pa.binary()), _keys(gram),
                                  pa.array([b" %d" % i for i in texts_row.tolist()], pa.binary())]),
                pa.array(np.concatenate([np.array(times, np.int64), n, np.zeros(len(split), np.int64)])),
                pa.array(np.concatenate([pad, tokens]).astype(np.int64)),
                pa.array(np.concatenate([pad, known]).astype(np.int64)),
                pa.array(np.concatenate([pad, base])), pa.array(np.concatenate([pad, scores])),
            ], ["row", "word", "times", "tokens", "known", "base", "score"])


def score_texts(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text",
                held: int = HELD_ENTRIES) -> DataFrame:
    """Every document's log10 probability under models of the ``training`` texts: a
    frame, or a condition for rows of ``docs``, which saves reading those twice.

    Returns ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those that
    training texts have; ``train_tokens``, all of those texts; ``base_score`` under
    word counts with half a count added to each; ``score`` under the byte model. A
    null text is empty: an end alone. Rows with equal ids are scored each on their
    own; without training texts every byte is equally likely. ``held``, the entries of
    the byte model in each task's memory, changes the speed and no score.
    """
    sc = docs.sparkSession.sparkContext
    text = F.col(text_col).cast("string").alias("text")
    if isinstance(training, Column):
        marked = docs.select(text, F.coalesce(training, F.lit(False)).alias("learnt"))
        training = docs.where(training)
    else:
        marked = docs.select(text, F.lit(False).alias("learnt")).union(training.select(text, F.lit(True)))
    training = training.select(text)
    counts = cut_lineage(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = training.count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    share = total + 0.5 * (kinds + 1)
    end = math.log10((ends + 0.5) / share)
    often = {bytes(w): n for w, n in counts.where(F.col("n") >= max(2.0, total * FREQUENT)).collect()}
    entries = count_bytes(marked)
    frequent, model = sc.broadcast(often), sc.broadcast(frequent_contexts(entries, held))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    scored = rows.select("row", "text").mapInArrow(
        lambda b: _score(b, model.value, frequent.value, share),
        "row long, word binary, times long, tokens long, known long, base double, score double")
    known = counts.withColumn("log", F.lit(None).cast("double"))
    if not model.value.whole:
        known = known.unionByName(unsettled_scores(entries, model), allowMissingColumns=True)
    more = F.when(F.col("log").isNull(), F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / share))
    sums = scored.join(known, "word", "left").groupBy("row").agg(
        (F.sum("tokens") + 1).alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.sum("base") + F.sum(more) + end).alias("base_score"),
        (F.sum("score") + F.sum(F.coalesce(F.col("times") * F.col("log"), F.lit(0.0)))).alias("score"))
    return rows.select("row", "doc_id").join(sums, "row").drop("row")
