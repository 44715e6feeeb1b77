"""Secrets in text: fixed patterns, and values that would be hard to guess.

The patterns find assignments, access keys and long hexadecimal runs. Besides
them, a value that stands in the context of a credential ("the password is ...")
is a secret if an attacker would need many guesses. The guesses are those of the
cheapest way to cut the value into common words, dates, years, repeated
characters, keyboard walks, alphabetic or numeric sequences, and characters
tried one by one. The common words are a short fixed list and the most frequent
words of the documents themselves, so that prose in any language is cheap.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamlens.sinks.warehouse import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A word for a credential, then at most a few signs or "is"; the value after them.
_NAMED = (r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|private[ _-]?key|auth[ _-]?key|login|bearer)\b""",
          r"""(?:\s+is\b|\s*[:=]+>?|\s*->)?\s*["'`(<]?""")
_VALUE = r"""[^\s"'`<>()]{8,}"""
#: The value is only looked at, since it may be the next word for a credential.
CONTEXT = re.compile(f"{_NAMED[0]}(?={_NAMED[1]}({_VALUE}))", re.ASCII | re.IGNORECASE)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "login", "bearer")

#: Words that people put into passwords, the most common first.
COMMON_WORDS = list(dict.fromkeys("""password qwerty admin welcome letmein login dragon monkey football baseball master hello shadow sunshine
princess iloveyou superman michael trustno access flower batman secret test user guest root changeme default summer winter
spring autumn love money freedom ninja mustang jordan hunter ranger buster soccer hockey killer george charlie andrew
thomas jennifer jessica pepper daniel starwars computer internet server database example sample demo temp public private
token apikey company office system manager service pass word key the and for you all new old my your
credential credentials login authentication authorization required information management application development
that with this from have not are was but they which their will would there been has when who more what about into than them
can only other time some could these two may then first any like now such over our even most made after also did many before must
through back where much well down should because each just those people how too little state good very make world still own see men
work long get here between both life being under never day same another know while last might great year off come since against
right came take used himself few house use place during high without again home around small however found part school every once
general say number until always away something fact water less though put think head night enough better told better set side
change next open close name user account page request response field value valid invalid expired generate create delete
ing tion ness ment able ible less ful ous ive est ers ally ity ation over under inter counter trans""".split()))
#: At most so many of the documents' most frequent words count as common too.
FREQUENT_WORDS = 100_000
#: Rows of a keyboard, whose neighbouring keys make walks, and the usual sequences.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SEQUENCES = ("abcdefghijklmnopqrstuvwxyz", "0123456789")

#: Decimal logarithm of the guesses from which a value counts as a secret.
LEAST_GUESSES = 10.0


class Words:
    """The fixed list, then ``more`` words, with the decimal logarithm of the guesses that reach each."""

    def __init__(self, more: Iterable[str] = ()):
        self.cost = {w: log10(i + 2) for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *more]))}
        self.longest = max(map(len, self.cost))


_COMMON = Words()
_LEET = str.maketrans("4@301$5!7", "aaeoissit")
_DATE = re.compile(r"(?:\d{1,2}[-/.]?\d{1,2}[-/.]?(?:19|20)\d\d|(?:19|20)\d\d[-/.]?\d{1,2}[-/.]?\d{1,2})")
_YEAR = re.compile(r"(?:19|20)\d\d")


def _neighbours() -> set[tuple[str, str]]:
    near = set()
    for row in (*KEY_ROWS, *SEQUENCES):
        near |= set(zip(row, row[1:])) | set(zip(row[1:], row))
    for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:]):
        near |= set(zip(upper, lower)) | set(zip(lower, upper))
    return near


_NEAR = _neighbours()


def _ends(start: int, end: int) -> list[int]:
    """Where a run from ``start`` may be left: after any of its next 32 characters, or at its end."""
    return [*range(start + 3, min(start + 33, end)), end] if end - start > 2 else []


def guess_cost(value: str, words: Words = _COMMON) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes."""
    low = value.lower()
    plain = low.translate(_LEET)
    n = len(value)
    best = [0.0] + [float("inf")] * n

    def reach(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    switches = [0, *accumulate(a.isupper() != b.isupper() for a, b in zip(value, value[1:]))]  # each doubles the guesses of a run
    repeat_end = walk_end = 0
    for i in range(n):
        here = best[i]
        reach(i + 1, here + 1)  # tried one by one, ten guesses a character
        for k in range(2, min(words.longest, n - i) + 1):
            if (rank := words.cost.get(plain[i:i + k])) is not None:
                altered = (value[i:i + k] != low[i:i + k]) + (plain[i:i + k] != low[i:i + k])
                reach(i + k, here + rank + 0.5 * altered)
        if repeat_end <= i:
            repeat_end = i + 1
            while repeat_end < n and low[repeat_end] == low[i]:
                repeat_end += 1
        for end in _ends(i, repeat_end):
            reach(end, here + 1 + log10(end - i) + log10(2) * (switches[end - 1] - switches[i]))
        if walk_end <= i:
            walk_end = i + 1
            while walk_end < n and (low[walk_end - 1], low[walk_end]) in _NEAR:
                walk_end += 1
        for end in _ends(i, walk_end):
            reach(end, here + 1.7 + log10(end - i) + log10(2) * (switches[end - 1] - switches[i]))
        if low[i].isdigit():
            if m := _DATE.match(low, i):
                reach(m.end(), here + 4.6)
            if m := _YEAR.match(low, i):
                reach(m.end(), here + 2.1)
    return best[n]


def find_spans(text: str, least: float = LEAST_GUESSES, words: Words = _COMMON) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret; kinds are assign, access, hex and, outside those, guess."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    low = text.lower()
    if any(h in low for h in _HINTS):
        base, guessed = list(spans), []
        for m in CONTEXT.finditer(text):
            a, b = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?"))
            if b - a >= 8 and not any(a < end and start < b for start, end, _ in base) and guess_cost(text[a:b], words) >= least:
                if guessed and a < guessed[-1][1]:  # the same value, read after a word inside it
                    guessed.pop()
                guessed.append((a, b, "guess"))
        spans += guessed
    order = ("assign", "access", "hex", "guess")
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = FREQUENT_WORDS) -> list[str]:
    """The frequent words of three letters or more in ``docs``, the most frequent first: ``most`` at most.

    All words of one count are taken or none, so only these words reach the driver,
    and the number of words for each count.

    Values in the context of a credential, and runs with digits or capitals inside,
    aren't counted: a secret that many documents repeat must not become a word.
    """
    prose = F.regexp_replace(text_col, f"(?i)(?:{''.join(_NAMED)})+{_VALUE}", " ")
    words = F.regexp_extract_all(prose, F.lit(r"(?<![\p{L}\p{N}])\p{L}[\p{Ll}\p{Lo}\p{M}]{2,}+(?![\p{L}\p{N}])"), 0)
    counts = materialize(docs.select(F.explode(words).alias("word")).groupBy(F.lower("word").alias("word")).count())
    taken, least = 0, None
    for count, n in sorted(counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        if (taken := taken + n) > most:
            break
        least = count
    return [] if least is None else [r["word"] for r in sorted(counts.where(F.col("count") >= least).collect(), key=lambda r: (-r["count"], r["word"]))]


def _scan(least: float, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            found = [find_spans(t.as_py() or "", least, words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found],
                                           pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))],
                names=["id", "secrets"])

    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """``id_col`` and ``secrets`` for every row: an array of (start, end, kind), in code points, end exclusive.

    A null or empty text has none. Rows are scanned one by one, so repeated rows
    and null ids come back as they are. The documents' frequent words are counted first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Words(frequent_words(docs, text_col)))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scan(least_guesses, shared), f"id {kind}, secrets array<struct<start:long,end:long,kind:string>>").withColumnRenamed("id", id_col)


def document_secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = "array_join(transform(%s, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '%s')) as long) as n_%s"
    return found.selectExpr("doc_id", *(count % (k, k) for k in ("assign", "access", "hex")),
                            f"sha2({joined % "filter(secrets, s -> s.kind <> 'guess')"}, 256) as base_sha256", f"{joined % 'secrets'} as spans",
                            count % ("guess", "guess"))
