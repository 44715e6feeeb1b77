"""Grouping spelling variants with a bit-sliced position index.

For every position and letter the index holds a set of words, one bit each: the
words that have this letter there. Reading a word letter by letter, a few bit
operations move all words at once: one set holds those that agree so far, others
those that agree but for one letter replaced, added or left out. Added and missing
letters shift the positions that are compared afterwards.

Two words that differ in one letter share their first or their last half. Words are
therefore indexed in pools of words with the same halves, so the work follows the
vocabulary; a pool that one half fills is compared in blocks by many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize

#: Words that a pool is meant to hold, and those of a block, which bounds a task's memory.
POOL, BLOCK = 2048, 8192
#: Lengths from here on share their number of pools.
LONG_WORD = 64

_ONE = np.uint64(1)


def letter_runs(text: Column, least: int) -> Column:
    """The runs of at least ``least`` Latin letters in a text, A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]{%d,}" % least), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class _Position:
    """The set of words for every letter at one position."""

    def __init__(self, letters: np.ndarray):
        self.letters, row = np.unique(letters, return_inverse=True)
        at = np.arange(len(letters), dtype=np.uint64)
        self.sets = np.zeros((len(self.letters) + 1, -(-len(letters) // 64)), np.uint64)
        np.bitwise_or.at(self.sets, (row, (at >> np.uint64(6)).astype(np.int64)), _ONE << (at & np.uint64(63)))

    def having(self, letters: np.ndarray) -> np.ndarray:
        """One set for each of ``letters``; empty for those that no word has here."""
        row = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return self.sets[np.where(self.letters[row] == letters, row, len(self.letters))]


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points, counted from 1, of every word; 0 behind its end."""
    out = np.zeros((len(words), width), np.uint32)
    for row, word in zip(out, words, strict=True):
        row[:len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32) + 1
    return out


def near_words(index: list[str], asked: list[str], length: int, same_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word in ``asked``: how many in ``index`` are one letter away, and the first of them (-1: none).

    All words have ``length`` or one more letter; two of the greater length aren't
    compared. With ``same_half`` only words that share the first half count, else
    only those that don't.
    """
    letters, reading = _letters(index, length + 1), _letters(asked, length + 1)
    long = np.array([len(w) > length for w in index])
    ends = _Position(long.astype(np.uint32))
    short_set, long_set = ends.having(np.zeros(1, np.uint32)), ends.having(np.ones(1, np.uint32))
    everything = np.bitwise_or.reduce(ends.sets, 0)
    count, first = np.zeros(len(asked), np.int64), np.full(len(asked), -1, np.int64)
    ask_long = np.array([len(w) > length for w in asked])
    positions = {0: _Position(letters[:, 0])}
    groups = [(rows, bool(kind)) for kind in (0, 1) if len(rows := np.flatnonzero(ask_long == kind))]
    agree = {k: np.tile(everything, (len(rows), 1)) for rows, k in groups}
    replaced = {k: np.zeros_like(x) for k, x in agree.items()}
    shifted = {k: np.zeros_like(x) for k, x in agree.items()}
    half = {}
    for i in range(length + 1):
        if i < length:
            positions[i + 1] = _Position(letters[:, i + 1])
        for rows, is_long in groups:
            if i == length // 2:
                half[is_long] = agree[is_long]
            if i == length and not is_long:
                continue
            c = reading[rows, i]
            here, so_far = positions[i].having(c), agree[is_long]
            if is_long:  # a shorter word lacks this letter, or lacked an earlier one
                before = shifted[is_long] & positions[i - 1].having(c) if i else shifted[is_long]
                shifted[is_long] = before | so_far
            else:
                replaced[is_long] = replaced[is_long] & here | so_far & ~here
                shifted[is_long] = (shifted[is_long] | so_far) & positions[i + 1].having(c)
            agree[is_long] = so_far & here
        positions.pop(i - 1, None)
    for rows, is_long in groups:
        near = shifted[is_long] & short_set if is_long else replaced[is_long] & short_set | (shifted[is_long] | agree[is_long]) & long_set
        near &= half[is_long] if same_half else ~half[is_long]
        count[rows] = np.bitwise_count(near).sum(1)
        some = np.flatnonzero(count[rows])
        block = (near[some] != 0).argmax(1)
        bits = near[some, block]
        first[rows[some]] = block * 64 + np.bitwise_count((bits & -bits) - _ONE)
    return count, first


def _compare(pool: pa.Table) -> pa.Table:
    length, side = pool["length"][0].as_py(), pool["side"][0].as_py()
    pool = pool.sort_by([("n", "descending"), ("word", "ascending")])
    index, asked = pool.filter(pool["listed"]), pool.filter(pool["asks"])
    empty = not len(index) or not len(asked) or len(pool) < 2
    count, first = (np.zeros(len(asked), np.int64),) * 2 if empty else near_words(index["word"].to_pylist(), asked["word"].to_pylist(), length, side == 0)
    some = np.flatnonzero(count)
    best = index.take(pa.array(first[some])) if len(some) else index.slice(0, 0)
    return pa.table([asked["word"].take(pa.array(some)), pa.array(count[some]), best["n"], best["word"]], names=["word", "n_near", "near_n", "near"])


def _pooled(words: DataFrame, least: int) -> DataFrame:
    """Every word under its first and its last half, as the shorter and as the longer word of a pair."""
    size = F.length("word")
    rows = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= least)
            .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")))
    half = F.floor(F.col("length") / 2).cast("int")
    rows = rows.withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.right("word", half)))
    kind = F.least(size, F.lit(LONG_WORD))
    held = [0] * (LONG_WORD + 1)
    for r in words.groupBy(kind.alias("length")).count().collect():  # one row for each length up to LONG_WORD
        held[r["length"]] = r["count"]
    pools = F.array(*[F.lit(max(1, -(-(n + m) // POOL))) for n, m in zip(held, [*held[1:], 0], strict=True)])
    rows = rows.withColumn("pool", F.pmod(F.xxhash64("half"), pools[F.least("length", F.lit(LONG_WORD))]).cast("int")).drop("half")
    key = ["length", "side", "pool"]
    crowded = rows.groupBy(*key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    cells = F.expr("flatten(transform(sequence(0, blocks - 1), i -> transform(sequence(0, blocks - 1), j -> struct(i, j))))")
    met = F.filter(cells, lambda c: (c["i"] == F.col("own")) | (c["j"] == F.col("own")))
    return (rows.withColumn("own", own).select("*", F.explode(met).alias("cell"))
            .select("word", "n", *key, "cell.i", "cell.j", (F.col("cell.i") == F.col("own")).alias("listed"), (F.col("cell.j") == F.col("own")).alias("asks")))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every distinct ``word`` with the more frequent word that it is a variant of.

    ``words`` has one row for each occurrence. Words of at least ``least_length``
    code points and ``least_count`` occurrences are compared; two are near if one
    code point inserted, deleted or replaced turns one into the other. Returns
    ``word``; ``form``, its near word with the most occurrences (ties: the smallest)
    if that has ``ratio`` times its own, else null; ``root``, reached by following
    the forms to the last; ``n``, ``n_near`` and ``form_n``. Nulls and short words
    are left out; without words the result is empty.
    """
    counts = materialize(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    found = (_pooled(counts, least_length).groupBy("length", "side", "pool", "i", "j")
             .applyInArrow(_compare, "word string, n_near long, near_n long, near string"))
    best = F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))
    both = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<n:long,word:string>").alias("best"))
    both = both.unionByName(found.select("word", F.lit(0).cast("long").alias("n"), "n_near", best.alias("best")))
    judged = both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    takes = -F.col("best.n") >= ratio * F.col("n")
    judged = materialize(judged.select("word", F.when(takes, F.col("best.word")).alias("form"), "n", "n_near", F.when(takes, -F.col("best.n")).alias("form_n")))
    roots = _followed(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``word`` and the last word of its chain. Each round doubles the steps taken; counts rise along a chain, which keeps it short."""
    while True:
        links = materialize(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
