"""BPE encoding and decoding in numpy, with the results of the ``tokenizers`` library.

Supports tokenizer files of the word-end kind: NFC, lower case, white space
dropped, byte-level symbols and an end-of-word suffix.  Texts are cut at white
space; each distinct piece is encoded once per task.  New pieces are merged
together: their symbols lie in one flat array, and each round finds every piece's
lowest-ranked pair by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from eventflow.llm.batches import remembered, small_batches
from eventflow.session import table_path

VOCABULARY = "word_bpe_49k.json"
_NO_RANK = np.iinfo(np.int32).max
_SHIFT = 32

# Python's white space has four control characters that the tokenizer treats as symbols.
_CONTROL = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|[\x1c-\x1f]+")


# The same steps in the library, whose Unicode version may be newer than Python's.
_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
_NEWER = pre_tokenizers.Split(Regex(_WORDS.pattern), "removed", invert=True)


def _split(part: str) -> list[str]:
    """Normalised words of a text without white space."""
    if not part.isascii() and "Cn" in map(unicodedata.category, part):  # a character that Python doesn't know yet
        return [word for word, _ in _NEWER.pre_tokenize_str(_NORMAL.normalize_str(part))]
    return _WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())


def vocabulary_text(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Arrays of a tokenizer file: symbols, merge ranks and special tokens."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, ids = spec["model"], spec["model"]["vocab"]
        if spec["decoder"] or not model["end_of_word_suffix"] or model["byte_fallback"] or model["ignore_merges"]:
            raise ValueError("only word-end BPE files without a decoder are supported")
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.last = np.array([ids[c + end] for c in byte_symbols()], np.int64)
        keys = np.array([ids[a] << _SHIFT | ids[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = [tokens.get(i) for i in range(max(tokens) + 1)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words together: ids one after another, and the word of each id."""
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        done_ids, done_words = [], []
        while len(symbols):
            pair = symbols[:-1] << _SHIFT | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.full(len(symbols), _NO_RANK, np.int32)
            rank[:-1] = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], _NO_RANK)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            spans = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), spans)
            finished = lowest == _NO_RANK
            done_ids.append(symbols[finished])
            done_words.append(word[finished])
            hit = (rank == lowest) & ~finished
            # Of overlapping equal pairs (a a a), every second one from the left merges.
            places = np.flatnonzero(hit)
            if len(places):
                fresh = np.r_[True, np.diff(places) != 1]
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
                places = places[(np.arange(len(places)) - run) % 2 == 0]
                symbols[places] = self.merged[rank[places]]
            keep = ~finished
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        ids, owner = np.concatenate([*done_ids, []]), np.concatenate([*done_words, []])
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), owner[order].astype(np.int64)


class Encoder(dict):
    """Ids of every distinct piece of text between white space, numbered as first seen."""

    LIMIT = 400_000  # pieces remembered before starting afresh

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number

    def _words(self, piece: str) -> list[bytes | int]:
        """Words of a piece as bytes; special tokens as their id."""
        special = self.vocabulary.special
        parts = [piece]
        if any(s in piece for s in special):
            parts = re.split("(" + "|".join(map(re.escape, special)) + ")", piece)
        out: list[bytes | int] = []
        for part in parts:
            if part in special:
                out.append(special[part])
            else:
                out += [w.encode("utf-8") for w in _split(part)]
        return out

    def _learn(self) -> None:
        """Encode the pieces first seen since the last call."""
        if not self.new:
            return
        lengths, ids = self._encode_new(self.new)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.r_[self.ids, ids]
        self.new = []

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all one after another."""
        words = [(i, w) for i, piece in enumerate(pieces) for w in self._words(piece)]
        plain = [w for _, w in words if isinstance(w, bytes)]
        ids, owner = self.vocabulary.merge(plain) if plain else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        # Order of every word among all, so that special tokens fall into their place.
        place = np.array([k for k, (_, w) in enumerate(words) if isinstance(w, bytes)], np.int64)
        marks = [(k, w) for k, (_, w) in enumerate(words) if not isinstance(w, bytes)]
        at = np.r_[place[owner] if plain else owner, [k for k, _ in marks]].astype(np.int64)
        ids = np.r_[ids, [w for _, w in marks]].astype(np.int32)
        order = np.argsort(at, kind="stable")
        piece_of = np.array([i for i, _ in words], np.int64)[at[order]] if words else at
        return np.bincount(piece_of, minlength=len(pieces)), ids[order]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as a list array; a NULL text has none."""
        if len(self) > self.LIMIT:
            self._reset()
        numbers: list[np.ndarray] = []
        for text in texts:
            text = text.as_py() or ""
            pieces = _SPACE.split(text) if _CONTROL.search(text) else text.split()
            numbers.append(np.array([self[p] for p in pieces if p], np.int32))
        self._learn()
        counts, values = np.zeros(len(numbers) + 1, np.int64), [np.zeros(0, np.int32)]
        for i, found in enumerate(numbers):
            lengths = self.lengths[found]
            total = int(lengths.sum())
            shift = np.repeat(self.starts[found] - np.cumsum(lengths) + lengths, lengths)
            values.append(self.ids[shift + np.arange(total)])
            counts[i + 1] = total
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(values)))


def encode(spark: SparkSession, text: Column | str, vocabulary: str | None = None) -> Column:
    """Token ids (``array<int>``) of a whole text column; NULL texts have none.

    ``vocabulary`` is the path of the tokenizer file on the machine that plans the job."""
    small_batches()
    shared = spark.sparkContext.broadcast(Vocabulary(vocabulary_text(vocabulary)))  # a few MB, whatever the data
    version = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = remembered("bpe", version, lambda: Encoder(shared.value))
        for texts in batches:
            yield encoder.encode(texts)

    return ids(text)


def decode(spark: SparkSession, ids: Column | str, vocabulary: str | None = None) -> Column:
    """Text of a column of token ids: their tokens with a space between.

    Ids that the vocabulary lacks are left out; NULL gives an empty text."""
    small_batches()
    shared = spark.sparkContext.broadcast(Vocabulary(vocabulary_text(vocabulary)).tokens)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.string())
        for lists in batches:
            lists = lists.fill_null([]) if lists.null_count else lists
            values = lists.flatten()
            known = pc.fill_null(pc.and_(pc.greater_equal(values, 0), pc.less(values, len(tokens))), False)
            words = tokens.take(pc.if_else(known, values, None))
            counts = np.asarray(pc.list_value_length(lists), np.int64)
            if words.null_count:
                there = np.asarray(words.is_valid())
                counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[there], minlength=len(counts))
                words = words.drop_null()
            offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int64())
            yield pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), " ")

    return text(ids)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    coded = docs.select("doc_id", encode(spark, "text").alias("ids"))
    return (coded.withColumn("decoded", decode(spark, "ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of their text in ``token_ids``."""
    return docs.withColumn("token_ids", encode(spark, "text"))
