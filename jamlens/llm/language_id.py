"""Language identification by cross-parsing against suffix automata.

For every language an automaton accepts all substrings of a sample of its text.
A new text is cut into phrases, each the longest that occurs in the sample. The
closer the text is to a language, the longer its phrases, and the language that needs
the fewest wins. Samples are about equally large, so that phrases count alike; where a
language has less labelled text, its phrases are shorter and it wins less easily.

The automata read the UTF-8 bytes of lower-cased letters, so every letter of any
script counts while the transitions stay few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Whole texts are sampled for each language until they have so many characters, from so many texts at most: this bounds the automata.
SAMPLE_CHARS, SAMPLE_TEXTS = 30_000, 60
UNDETERMINED = "und"

_PAD, _UNKNOWN = 0, 1
_GAP = ord(" ")
_SEGMENT = 256
_SLICE_CHARS = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a gap if it is no letter."""
    lower = ((c, chr(c).lower()) for c in range(0x110000))
    return np.fromiter(((ord(x) if len(x) == 1 else c) if chr(c).isalpha() else _GAP for c, x in lower), np.uint32, 0x110000)


def _bytes(text: str) -> np.ndarray:
    """UTF-8 bytes of a text's letters in lower case, with one gap between words."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = codes != _GAP
    keep[1:] |= codes[:-1] != _GAP
    return np.frombuffer(codes[keep].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)


def _symbols(samples: dict[str, list[np.ndarray]]) -> np.ndarray:
    """Symbol of every byte: those of the samples have one each."""
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *(part for parts in samples.values() for part in parts)]))
    table = np.full(256, _UNKNOWN, np.uint8)
    table[seen] = np.arange(len(seen)) + 2
    return table


def _automaton(parts: list[np.ndarray], symbols: int) -> np.ndarray:
    """Transitions [state, symbol] of the suffix automaton of ``parts``; 0: none, 1: the start, last: no way on."""
    follow, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for part in parts:
        for c in [*part.tolist(), -1]:  # -1 parts the texts and is never read
            new = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(1)
            p = last
            while p and c not in follow[p]:
                follow[p][c] = new
                p = link[p]
            if p:
                q = follow[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    twin = len(follow)
                    follow.append(dict(follow[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = link[new] = twin
                    while p and follow[p].get(c) == q:
                        follow[p][c] = twin
                        p = link[p]
            last = new
    table = np.zeros((len(follow) + 1, symbols), np.int32)
    for state, out in enumerate(follow):
        for c, to in out.items():
            if c > _UNKNOWN:
                table[state, c] = to
    table[:, _PAD] = np.arange(len(table))
    return table


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict:
    """Automata of every language in ``labelled``, each from whole texts until ``chars`` characters are reached.

    At most ``texts`` rows are taken; those of over a quarter of ``chars`` only where there
    are no shorter ones. Rows without a language or a letter are ignored. The model's size
    is proportional to the number of languages; a letter takes one to four bytes, each a state.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > chars // 4, F.xxhash64("id"), "text")
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    picked = known.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    before = F.coalesce(F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    samples: dict[str, list[np.ndarray]] = {}
    for r in sorted(picked.withColumn("before", before).where(F.col("before") < chars).select("lang", "n", "text").collect()):
        samples.setdefault(r["lang"], []).append(_bytes(r["text"]))
    table = _symbols(samples)
    return {"symbols": table, "languages": sorted(samples),
            "automata": [_automaton([table[t] for t in samples[lang]], int(table.max()) + 1) for lang in sorted(samples)]}


def _phrases(rows: np.ndarray, automaton: np.ndarray) -> np.ndarray:
    """Phrases that each column of symbols falls into."""
    flat, width = automaton.ravel(), automaton.shape[1]
    stuck = len(automaton) - 1
    start = automaton[1].copy()
    start[start == 0] = stuck  # a symbol that the sample lacks is a phrase by itself
    state, count = np.full(rows.shape[1], stuck, np.int32), np.zeros(rows.shape[1], np.int32)
    for symbols in rows:
        reached = flat[state * width + symbols]
        ended = reached == 0
        count += ended
        state = np.where(ended, start[symbols], reached)
    return count


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        languages, letters = m["languages"], _letters()

        def judged(texts: list[str | None]) -> tuple[list[str], list[float]]:
            coded = [m["symbols"][_bytes(t or "")] for t in texts]
            segments = np.array([-(-max(1, len(c)) // _SEGMENT) for c in coded])
            first = np.cumsum(segments) - segments
            cells = np.full((int(segments.sum()), _SEGMENT), _PAD, np.uint8)
            for c, at in zip(coded, first.tolist(), strict=True):
                cells.reshape(-1)[at * _SEGMENT:at * _SEGMENT + len(c)] = c
            lanes = np.ascontiguousarray(cells.T)
            cost = np.stack([np.add.reduceat(_phrases(lanes, a), first) for a in m["automata"]], 1)
            best, ranked = cost.argmin(1), np.sort(cost, 1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(languages) > 1 else np.ones(len(texts))
            return best.tolist(), score.tolist()

        for batch in batches:
            names, scores, texts = [], [], []

            def flush() -> None:
                best, score = judged(texts) if languages and texts else ([0] * len(texts), [0.0] * len(texts))
                for text, b, s in zip(texts, best, score, strict=True):
                    known = bool(languages and text and (letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)] != _GAP).any())
                    names.append(languages[b] if known else UNDETERMINED)
                    scores.append(s if known else 0.0)
                texts.clear()

            size = 0
            for text in batch.column(1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > _SLICE_CHARS:
                    flush()
                    size = 0
            flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``, from the whole text alone.

    ``score`` is the share of the runner-up's phrases that the winner saves, 0 to 1
    (1 where only one language is known). Ties go to the first language by name.
    A null text, one without a letter, and every text when no language was
    learned is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_predict(shared), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = predict_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
