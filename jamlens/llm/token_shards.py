"""Token ids of a corpus as grammar-compressed shards.

Texts are tokenised in a given order and packed into blocks. Within a block
Re-Pair compression replaces frequent neighbouring ids by a new symbol, again
and again; a block stores its rules with the length each expands to, and for
every document its number of symbols and of ids. So one document, or a range of
ids within it, can be decoded without the rest of its block.

The shards are a Parquet data set with one row per block, written by Spark's own
committer, so a lost executor leaves no half-written shard behind. Columns:
``part`` and ``block`` (their order), ``first_id`` and ``last_id``, ``n_tokens``,
``terminals`` (symbols below it are token ids), and arrays packed as 32-bit
integers by byte plane: ``symbols``, ``left``, ``right`` and ``lengths`` of the rules,
``doc_symbols`` and ``doc_tokens``; ``doc_ids`` is a plain list.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jamlens.sinks.warehouse import run_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1_000_000
RULES_A_ROUND, LEAST_USES = 4096, 12

_SLICE_CHARS = 1_000_000
_CACHED_WORDS = 1_000_000
_JOINED_WORDS = 200
_CLOSING = ".,;:!?"
_ARRAYS = ("symbols", "left", "right", "lengths", "doc_symbols", "doc_tokens")
SCHEMA = ("part int, block int, first_id long, last_id long, n_tokens long, terminals int, doc_ids array<long>, "
          + ", ".join(f"{c} binary" for c in _ARRAYS))


def pack(values: np.ndarray) -> bytes:
    """32-bit integers with equal byte places together, which general compression shrinks further."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _for_plain_words(tokenizer):
    """An encoder with the same model for words of a to z with blanks between them.

    The steps before the model take as long as the model and leave such words as they
    are, so it has none of them. Where they would change one, ``tokenizer`` itself is returned.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import Split

    text = "".join(a + b for a in ascii_lowercase for b in ascii_lowercase) + " a"
    lowered = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    found = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(lowered)] if tokenizer.pre_tokenizer else []
    if found != text.split() or any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()):
        return tokenizer
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = Split(" ", "removed")
    return plain


class WordEncoder:
    """Encodes texts by a lower-casing tokenizer that drops white space, each distinct word once.

    With such a tokenizer no token spans a blank or a line feed, nor the end of a
    word and the punctuation that closes it, so a text's ids are those of its
    pieces in a row.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.plain_words = _for_plain_words(self.tokenizer)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known, self.starts, self.ids = {}, np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _add(self, words: list[str], lengths: list[int] | np.ndarray, ids: list[int] | np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.asarray(ids, np.int32)])

    def _places(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _look_up(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row of the known words at these places, and how many each has."""
        start = self.starts[at]
        n = self.starts[at + 1] - start
        return self.ids[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)], n

    def _encode_words(self, tokenizer, words: list[str]) -> list[str]:
        """Add words of letters alone, many encoded at a time; returns them if their ids can't be told apart."""
        if not words:
            return []
        joined = [" ".join(words[i:i + _JOINED_WORDS]) for i in range(0, len(words), _JOINED_WORDS)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)), np.int32)
        cuts = np.flatnonzero(self.ends_word[ids]) + 1
        if len(cuts) != len(words):  # not one end of a word for each
            return words
        self._add(words, np.diff(cuts, prepend=0), ids)
        return []

    def _encode_pieces(self, pieces: set[str]) -> None:
        plain, letters, rest = [], [], []
        for p in pieces:
            (rest if not p.isalpha() else plain if p.isascii() and p.islower() else letters).append(p)
        rest += self._encode_words(self.plain_words, plain) + self._encode_words(self.tokenizer, letters)
        if rest:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
            self._add(rest, [len(x) for x in found], [i for x in found for i in x])

    def _learn(self, words: list[str]) -> None:
        pieces, closed = set(), []
        for w in words:
            core = w.rstrip(_CLOSING)
            if core != w and core and core[-1].lower().isalnum():  # some letters end in a mark once lowered, which joins what follows
                closed.append((core, w[len(core):]))
            else:
                pieces.add(w)
        pieces.update(p for pair in closed for p in pair)
        if missing := pieces.difference(self.known):
            self._encode_pieces(missing)
        ids, n = self._look_up(self._places([p for pair in closed for p in pair]))
        new = [core + tail for core, tail in closed]
        self._add(new, n.reshape(-1, 2).sum(1), ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.known) > _CACHED_WORDS:
            self._clear()
        split = pc.split_pattern(pa.array([_lowered(t).replace("\n", " ") for t in texts], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if (unknown := np.flatnonzero(at < 0)).size:
            new = [words[i] for i in unknown.tolist()]
            self._learn(new)
            at[unknown] = self._places(new)
        ids, n = self._look_up(at[coded.indices.to_numpy()])
        return ids, np.diff(np.concatenate([[0], np.cumsum(n)])[np.cumsum([0, *split.value_lengths().to_pylist()])])


def _lowered(text: str) -> str:
    """``text`` with a to z for A to Z, unless that could change how marks compose or what counts as a special token."""
    raw = text.encode("utf-8", "replace")
    return text if b"\xcc" in raw or b"<|" in raw else raw.lower().decode()


def _hashed(pairs: np.ndarray) -> np.ndarray:
    """20 bits of each pair."""
    return ((pairs * -7046029254386353131) >> 44) & 0xFFFFF


def compress(symbols: np.ndarray, last: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols; ``last`` marks documents' last ids, which start no pair.

    Each round replaces all pairs that are frequent at once, the left one where
    two overlap, instead of one pair at a time, until none is left. Returns (symbols, last, left,
    right), where rule k makes symbol ``terminals + k``.
    """
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    free = terminals
    symbols, last = symbols.copy(), last.copy()
    at = np.flatnonzero(~last[:-1])  # where pairs begin that may be frequent
    while len(at):
        pairs = (symbols[at] << 32) | symbols[at + 1]
        hashed = _hashed(pairs)
        codes, n = np.unique(pairs, return_counts=True)
        keep = np.flatnonzero(n >= LEAST_USES)
        if not len(keep):
            break
        chosen = codes[np.sort(keep[np.argsort(-n[keep], kind="stable")[:RULES_A_ROUND]])]
        slots, number = _hashed(chosen), np.arange(len(chosen))
        rules = np.full(1 << 20, -1, np.min_scalar_type(-len(chosen)))
        rules[slots] = number
        if len(alone := np.flatnonzero(rules[slots] == number)) < len(chosen):  # of pairs with equal bits, only one is replaced in this round
            chosen = chosen[alone]
            rules[slots[alone]] = number[:len(alone)]
        frequent = np.zeros(1 << 20, bool)
        frequent[_hashed(codes[keep])] = True
        often = np.flatnonzero(frequent[hashed])
        at, pairs, rule = at[often], pairs[often], rules[hashed[often]]
        near = np.flatnonzero(rule >= 0)
        rule = rule[near].astype(np.int64)
        hit = chosen[rule] == pairs[near]
        place, rule = at[near[hit]], rule[hit]
        begins = np.diff(place, prepend=-2) > 1  # of runs in which each pair overlaps the next
        run = np.arange(len(place)) - np.maximum.accumulate(np.where(begins, np.arange(len(place)), 0))
        place, rule = place[run % 2 == 0], rule[run % 2 == 0]
        symbols[place] = free + rule
        last[place] = last[place + 1]
        stay = np.ones(len(symbols), bool)
        stay[place + 1] = False
        again = np.zeros(len(symbols), bool)  # a rare pair stays rare, so only frequent ones and those with a new symbol count
        again[at] = again[place] = again[np.maximum(place - 1, 0)] = True
        again &= ~last
        symbols, last, again = symbols[stay], last[stay], again[stay]
        at = np.flatnonzero(again[:-1])
        left.append(chosen >> 32)
        right.append(chosen & 0xFFFFFFFF)
        free += len(chosen)
    return symbols, last, np.concatenate(left), np.concatenate(right)


def rule_lengths(left: np.ndarray, right: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.zeros(len(left), np.int64)
    while (todo := np.flatnonzero(lengths == 0)).size:
        a, b = (np.where(side < terminals, 1, lengths[np.maximum(side - terminals, 0)]) for side in (left[todo], right[todo]))
        lengths[todo] = np.where((a > 0) & (b > 0), a + b, 0)
    return lengths


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, terminals: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    while (composed := symbols >= terminals).any():
        at = np.cumsum(composed + 1) - composed - 1
        out = np.empty(len(symbols) + int(composed.sum()), np.int64)
        rule = symbols[composed] - terminals
        out[at[~composed]] = symbols[~composed]
        out[at[composed]], out[at[composed] + 1] = left[rule], right[rule]
        symbols = out
    return symbols


def expand_block(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray, terminals: int) -> np.ndarray:
    """The same for a whole block: each rule is expanded once, and its ids are copied to all its places."""
    used, which = np.unique(symbols, return_inverse=True)
    ids = expand(used, left, right, terminals)
    n = np.where(used < terminals, 1, lengths[np.maximum(used - terminals, 0)] if len(lengths) else 1)
    start, n = (np.cumsum(n) - n)[which], n[which]
    return ids[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that it keeps the words it knows."""
    return WordEncoder(definition)


def _write_blocks(definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, block = _encoder(definition.value), TaskContext.get().partitionId(), 0
        terminals = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        ids, counts, docs = [], [], []

        def packed() -> pa.RecordBatch:
            n = np.concatenate(counts)
            last = np.zeros(int(n.sum()), bool)
            last[np.cumsum(n) - 1] = True
            symbols, last, left, right = compress(np.concatenate(ids), last, terminals)
            arrays = (symbols, left, right, rule_lengths(left, right, terminals), np.diff(np.flatnonzero(last), prepend=-1), n)
            keys = [d for d in docs if d is not None]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([min(keys, default=None)], pa.int64()),
                 pa.array([max(keys, default=None)], pa.int64()), pa.array([int(n.sum())], pa.int64()), pa.array([terminals], pa.int32()),
                 pa.array([docs], pa.list_(pa.int64())), *(pa.array([pack(x)], pa.binary()) for x in arrays)],
                names=["part", "block", "first_id", "last_id", "n_tokens", "terminals", "doc_ids", *_ARRAYS])

        def encode(texts: list[str]) -> None:
            found, n = encoder.encode(texts)
            ids.append(np.insert(found.astype(np.int64), np.cumsum(n), end_id))
            counts.append(n + 1)

        size = 0
        for batch in batches:
            texts, chars = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > _SLICE_CHARS:
                    encode(texts)
                    size += len(ids[-1])
                    texts, chars = [], 0
                    if size >= BLOCK_TOKENS:
                        yield packed()
                        block, size = block + 1, 0
                        ids, counts, docs = [], [], []
            if texts:
                encode(texts)
                size += len(ids[-1])
        if docs:
            yield packed()

    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, order_by: list[str | Column] | None = None,
                       id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Tokenise every whole text, in ascending order of ``order_by`` (the id by default), into shards at ``path``.

    ``tokenizer`` is a definition file of the tokenizers library that drops white
    space, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. No special tokens
    are added but ``end_id`` after each text. A null text is an empty one; rows
    with a null id come first.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    order = [F.col(c).alias(f"_{i}") if isinstance(c, str) else c.alias(f"_{i}") for i, c in enumerate(order_by or [id_col])]
    keys = [f"_{i}" for i in range(len(order))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *order)
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text")
     .mapInArrow(_write_blocks(definition, end_id), SCHEMA).write.option("compression", "zstd").parquet(path))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = expand_block(*(unpack(row[c]) for c in ("symbols", "left", "right", "lengths")), row["terminals"]).astype("<u4")
            n = unpack(row["doc_tokens"])
            ends = np.cumsum(n)
            size = len(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * size, pa.int32()), pa.array([row["block"]] * size, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(ends - n), pa.array(n), pa.array([zlib.crc32(ids[e - k:e]) for e, k in zip(ends.tolist(), n.tolist(), strict=True)], pa.int64())],
                names=["part", "block", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the shards at ``path`` hold of each document, decoded from them.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))  # one row per task
    starts = (blocks.select("part", "block", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")).alias("start"))
              .join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("block_start")))
    found = blocks.select("part", "block", "terminals", "doc_ids", "symbols", "left", "right", "lengths", "doc_tokens").mapInArrow(
        _digest, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def _take(wanted: set[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, left, right, sizes = (unpack(row[c]) for c in ("symbols", "left", "right", "doc_symbols"))
                ends = np.cumsum(sizes)
                picked = [(d, e - n, e) for d, e, n in zip(row["doc_ids"], ends.tolist(), sizes.tolist(), strict=True) if d in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _, _ in picked], pa.int64()),
                     pa.array([expand(symbols[a:b], left, right, row["terminals"]) for _, a, b in picked], pa.list_(pa.int64()))],
                    names=["doc_id", "ids"])

    return run


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of some documents; only blocks that can hold one are read, and only these documents decoded."""
    near = F.lit(False)
    for d in doc_ids:
        near = near | F.lit(d).between(F.col("first_id"), F.col("last_id"))
    return (spark.read.parquet(path).where(near).select("terminals", "doc_ids", "symbols", "left", "right", "doc_symbols")
            .mapInArrow(_take(set(doc_ids)), "doc_id long, ids array<long>"))


def file_order(docs: DataFrame) -> list[Column]:
    """Sort keys for the order in which a table's rows lie in its files."""
    number = F.regexp_extract(F.col("_metadata.file_name"), re.escape("part-") + r"(\d+)", 1)
    return [F.coalesce(number.try_cast("long"), F.lit(0)), F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def token_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards in ascending doc_id order, and read them back."""
    path = run_folder(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_digests(spark, path)
