"""Files of token ids, packed by an adaptive context-mixing range coder.

A file holds documents in ascending order and their ids as one stream, cut into
blocks of 1,024 ids.  Each block starts with fresh models and has its own
checksum, so blocks can be read, or found damaged, one by one.

Ids are coded as ranks: the file's most common id is 0.  The coder foresees the next
rank in two ways: the ranks that last followed the previous two, and the previous one.
One symbol says which of them is right, or else which class of ranks it is in; its place
in the class follows.  The odds of that symbol are a mix of an order-0, an order-1 and an
order-2 model, weighted by how well each has done.  All blocks of a file advance
together, one numpy lane for each.

Layout, little-endian: the magic ``IDF2``; the numbers of documents, blocks and
different ids (uint32); document ids (int64) and lengths (uint32); per block its number
of ids, number of 32-bit words and CRC-32 (uint32); the odds that blocks start with and
the ids by rank (uint16); then the words of all blocks.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.batches import remembered, small_batches
from eventflow.llm.bpe import Encoder, Vocabulary, vocabulary_text
from eventflow.session import Workspace, table_path

MAGIC = b"IDF2"
BLOCK = 1024
FILE_IDS = 2_000_000  # a file ends after the document that reaches this many ids
END_ID = 2
_PIECES = 500  # words that the library encodes at once
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_CUT = r"([a-zß-öø-ÿ])([!-/:-@\[-`{-~])"

_TOTAL_BITS = 12      # the odds of a symbol add up to 4096
_SYMBOLS = 8          # right by order 2, right by order 1, or one of six classes of ranks
_RATE = 5             # how slowly models follow the symbols seen
_FOLLOW = 2           # ids between two changes of the models' odds
_WEIGH = 32           # and of the models' weights
_SLOTS1, _SLOTS2, _GUESSES = 16, 16, 256
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
# Lower edges of all symbols' odds once one symbol is certain, but for one part each.
_CERTAIN = np.array([[i + (i > s) * ((1 << _TOTAL_BITS) - _SYMBOLS) for i in range(_SYMBOLS)]
                     for s in range(_SYMBOLS)], np.int16)
# How many bits tell the ranks of a class apart, its first rank, and the class of every rank.
_BITS = np.array([0, 0, 3, 5, 7, 9, 12, 16], np.uint64)
_FIRST = np.array([0, 0, 0, 8, 40, 168, 680, 4776])
_CLASS = np.searchsorted(_FIRST[2:], np.arange(1 << 16), side="right") + 1
_MASK = (np.uint64(1) << _BITS) - np.uint64(1)
_REST = (np.arange(1 << 16) - _FIRST[_CLASS]).astype(np.uint64)  # a rank's place in its class


class _Lanes:
    """Models of many blocks, in step.

    The eight odds of a symbol fill 16 bytes.  They are stored as one complex number,
    which numpy looks up and puts back many times faster than a row.  All blocks' entries
    for one context lie together, so that those for common ids stay in the cache."""

    def __init__(self, n: int, odds: np.ndarray):
        self.odds = np.full(n * (1 + _SLOTS1 + _SLOTS2), odds.astype(np.int16).view(np.complex128))
        self.next = np.zeros(n * 2 * _GUESSES, np.uint16)
        self.merit = np.full((3, n), 1 << 8, np.int32)
        self.weights = np.repeat(np.array([4, 2, 2], np.int16), n * _SYMBOLS).reshape(3, n, _SYMBOLS)
        self.one = np.zeros(n, np.int64)  # the previous rank of each block
        self.two = np.zeros(n, np.int64)  # and the one before it
        self.lane = np.arange(n)
        self.step = 0

    def look(self, n: int) -> np.ndarray:
        """Lower edges of the mixed odds for the next symbol of the first ``n`` blocks."""
        one, two = self.one[:n], self.two[:n]
        both = one * 421 + two
        self.at, self.known = np.zeros((3, n), np.int64), np.empty((2, n), np.int64)
        np.add(one & _SLOTS1 - 1, 1, out=self.at[1])
        np.add(both & _SLOTS2 - 1, 1 + _SLOTS1, out=self.at[2])
        np.bitwise_and(both, _GUESSES - 1, out=self.known[0])
        np.add(one & _GUESSES - 1, _GUESSES, out=self.known[1])
        for place in self.at, self.known:
            place *= len(self.lane)
            place += self.lane[:n]
        self.guess = self.next.take(self.known)
        self.seen = self.odds.take(self.at).view(np.int16).reshape(3, n, _SYMBOLS)
        parts = self.seen * self.weights[:, :n]
        mixed = parts[0]
        mixed += parts[1]
        mixed += parts[2]
        mixed >>= 3
        return mixed

    def learn(self, ranks: np.ndarray, symbol: np.ndarray) -> None:
        n = len(ranks)
        if self.step % _WEIGH == 0:
            for k, edges in enumerate(self.seen):
                self.merit[k, :n] += (_edges(edges, symbol)[1].astype(np.int32) - self.merit[k, :n] >> 2) + 1
            part = 7 * self.merit[1:] // self.merit.sum(axis=0)
            weights = np.stack([8 - part.sum(axis=0), *part]).astype(np.int16)
            self.weights = np.repeat(weights, _SYMBOLS, axis=1).reshape(3, -1, _SYMBOLS)
        if self.step % _FOLLOW == 0:
            move = _CERTAIN.take(symbol, axis=0) - self.seen
            move >>= _RATE
            move += self.seen
            self.odds[self.at.reshape(-1)] = move.reshape(-1).view(np.complex128)
        self.step += 1
        self.next[self.known] = ranks.astype(np.uint16)
        self.two[:n] = self.one[:n]
        self.one[:n] = ranks


def _edges(mixed: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower edge and width of a symbol's share of the odds."""
    at = np.arange(0, mixed.size, _SYMBOLS) + symbol
    low, high = mixed.take(at), mixed.take(at + 1, mode="wrap")  # rows start with 0, which also ends the row before
    return low.astype(np.uint64), (high - low & (1 << _TOTAL_BITS) - 1).astype(np.uint64)


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that have a 32-bit word ready, and these words; makes room for the next.

    A span that straddles two words is cut at the border."""
    ready = np.flatnonzero(span <= _LOW)
    words = low[ready]
    span[ready] = np.minimum(span[ready], np.uint64(1 << 32) - (words & _LOW)) << _WORD
    low[ready] = words << _WORD
    return ready, words >> _WORD


def _first_odds(ranks: np.ndarray) -> np.ndarray:
    """Lower edges of the odds that all blocks start with: how common each class is in the file."""
    counts = np.bincount(_CLASS[ranks], minlength=_SYMBOLS)
    counts[:2] = len(ranks) // 16 + 1
    shares = 1 + counts * ((1 << _TOTAL_BITS) - _SYMBOLS) // counts.sum()
    return np.cumsum(shares) - shares


def pack_blocks(ranks: np.ndarray, odds: np.ndarray) -> list[np.ndarray]:
    """Compress a stream of ranks below 65,536 into the words of its blocks."""
    n = -(-len(ranks) // BLOCK)
    if not n:
        return []
    table = np.zeros(n * BLOCK, np.uint16)
    table[:len(ranks)] = ranks
    steps = np.ascontiguousarray(table.reshape(n, BLOCK).T)
    last = len(ranks) - (n - 1) * BLOCK  # only the last block can be short
    lanes = _Lanes(n, odds)
    low, span = np.zeros(n, np.uint64), np.full(n, np.iinfo(np.uint64).max)
    words = np.zeros((n, BLOCK + 2), np.uint32)  # a step completes one word at most
    first = np.arange(n) * (BLOCK + 2)
    flat, end = words.reshape(-1), first.copy()
    for step in range(min(BLOCK, len(ranks))):
        m = n if step < last else n - 1
        now = steps[step, :m].astype(np.int64)
        mixed = lanes.look(m)
        symbol = np.where(now == lanes.guess[0], 0, np.where(now == lanes.guess[1], 1, _CLASS.take(now)))
        start, width = _edges(mixed, symbol)
        lo, sp = low[:m], span[:m]
        sp >>= np.uint64(_TOTAL_BITS)
        lo += sp * start
        sp *= width
        sp >>= _BITS.take(symbol)
        lo += sp * (_REST.take(now) & _MASK.take(symbol))
        ready, done = _settle(lo, sp)
        flat[end[ready]] = done
        end[ready] += 1
        lanes.learn(now, symbol)
    flat[end], flat[end + 1] = low >> _WORD, low & _LOW  # the exact place that each block ended at
    return [block[:size].copy() for block, size in zip(words, end + 2 - first)]


def unpack_blocks(blocks: list[np.ndarray], counts: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The ranks in blocks; ``counts`` says how many each has (all full but the last)."""
    n = len(blocks)
    if not n:
        return np.zeros(0, np.int64)
    data = np.concatenate([*blocks, np.zeros(2, np.uint32)]).astype(np.uint64)
    at = np.cumsum([0, *map(len, blocks)])[:-1]
    code = data[at] << _WORD | data[at + 1]
    at += 2
    low, span = np.zeros(n, np.uint64), np.full(n, np.iinfo(np.uint64).max)
    steps, lanes = np.zeros((int(counts[0]), n), np.uint16), _Lanes(n, odds)
    for step in range(len(steps)):
        m = n if step < counts[-1] else n - 1
        mixed = lanes.look(m)
        lo, sp, co = low[:m], span[:m], code[:m]
        sp >>= np.uint64(_TOTAL_BITS)
        place = np.minimum((co - lo) // sp, np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int16)
        # The edges up to the place are counted by adding the eight bytes of each row of comparisons.
        below = (mixed <= np.repeat(place, _SYMBOLS).reshape(m, _SYMBOLS)).view(np.uint64)[:, 0]
        symbol = (below * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.int64) - 1
        start, width = _edges(mixed, symbol)
        lo += sp * start
        sp *= width
        bits = _BITS.take(symbol)
        sp >>= bits
        rest = np.minimum((co - lo) // sp, _MASK.take(symbol))
        lo += sp * rest
        now = np.where(symbol == 0, lanes.guess[0],
                       np.where(symbol == 1, lanes.guess[1], _FIRST.take(symbol) + rest.astype(np.int64)))
        ready, _ = _settle(lo, sp)
        co[ready] = co[ready] << _WORD | data[np.minimum(at[ready], len(data) - 1)]
        at[ready] += 1
        steps[step, :m] = now
        lanes.learn(now, symbol)
    return steps.T.reshape(-1)[: int(counts.sum())] if n > 1 else steps[:, 0]


def pack_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 16:
        raise ValueError("token ids must lie between 0 and 65535")
    common = np.bincount(ids, minlength=1 << 16)
    ranked = np.argsort(-common, kind="stable")[:np.count_nonzero(common)]
    rank_of = np.zeros(1 << 16, np.uint16)
    rank_of[ranked] = np.arange(len(ranked))
    ranks = rank_of[ids]
    odds = _first_odds(ranks)
    blocks = pack_blocks(ranks, odds)
    counts = np.full(len(blocks), BLOCK)
    if len(blocks):
        counts[-1] = len(ids) - BLOCK * (len(blocks) - 1)
    table = np.array([[c, len(b), zlib.crc32(b)] for c, b in zip(counts, blocks)], "<u4").reshape(-1, 3)
    return b"".join([MAGIC, np.array([len(doc_ids), len(blocks), len(ranked)], "<u4").tobytes(),
                     doc_ids.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), table.tobytes(),
                     odds.astype("<u2").tobytes(), ranked.astype("<u2").tobytes(),
                     *(b.astype("<u4").tobytes() for b in blocks)])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and the ids of all; raises ValueError on damaged data."""
    if data[:4] != MAGIC:
        raise ValueError("not a file of token ids")
    at = 4

    def part(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, size, at)
        at += found.nbytes
        return found

    docs, n, known = map(int, part("<u4", 3))
    doc_ids, lengths, table = part("<i8", docs), part("<u4", docs), part("<u4", 3 * n).reshape(-1, 3)
    odds, ranked = part("<u2", _SYMBOLS), part("<u2", known)
    words = np.frombuffer(data[at:], "<u4")
    blocks = np.split(words, np.cumsum(table[:, 1])[:-1]) if n else []
    for i, (block, (_, size, checksum)) in enumerate(zip(blocks, table)):
        if len(block) != size or zlib.crc32(block) != checksum:
            raise ValueError(f"block {i} is damaged")
    return doc_ids, lengths, ranked[unpack_blocks(blocks, table[:, 0].astype(np.int64), odds)].astype(np.int32)


class LibraryEncoder(Encoder):
    """Distinct words encoded by the ``tokenizers`` library.

    Arrow cuts texts at white space and between a letter and a punctuation mark, where
    the library always ends a word, and numbers their distinct words."""

    LIMIT = 500_000

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        super().__init__(Vocabulary(text))
        self.tokenizer = Tokenizer.from_str(text)
        # Lower-case words of composed letters are already as the library's first steps leave them.
        steps = [{"type": "WhitespaceSplit"},
                 {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        spec = json.loads(text)
        self.plain = Tokenizer.from_str(json.dumps(
            spec | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}))
        suffix = spec["model"]["end_of_word_suffix"]
        self.closes = np.array([(token or "").endswith(suffix) for token in self.vocabulary.tokens])
        # Where lower case or a cut could change the result: special tokens, and letters with a separate accent.
        self.delicate = "|".join([r"[A-Z]\pM", *("(?i:" + re.escape(token) + ")" for token in self.vocabulary.special)])

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        simple = np.array([_PLAIN.fullmatch(piece) is not None for piece in pieces], bool)
        lengths, found = np.zeros(len(pieces), np.int64), [np.zeros(0, np.int32)] * 2
        words = [piece for piece, is_simple in zip(pieces, simple) if is_simple]
        if words:
            joined = [" ".join(words[at:at + _PIECES]) for at in range(0, len(words), _PIECES)]
            found[0] = np.concatenate([np.array(self.plain.encode_batch_fast([part], add_special_tokens=False)[0].ids, np.int32)
                                       for part in joined])
            lengths[simple] = np.diff(np.flatnonzero(self.closes[found[0]]), prepend=-1)
        others = [piece for piece, is_simple in zip(pieces, simple) if not is_simple]
        if others:
            codes = [code.ids for at in range(0, len(others), _PIECES) for code in
                     self.tokenizer.encode_batch_fast(others[at:at + _PIECES], add_special_tokens=False)]
            lengths[~simple] = [len(ids) for ids in codes]
            found[1] = np.fromiter(chain.from_iterable(codes), np.int32)
        ids, owner = np.empty(lengths.sum(), np.int32), np.repeat(simple, lengths)
        ids[owner], ids[~owner] = found
        return lengths, ids

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self) > self.LIMIT:
            self._reset()
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring_regex(texts, self.delicate)).as_py():
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), _CUT, r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        self._learn()
        found = numbers[words.indices.to_numpy()]
        lengths = self.lengths[found]
        ends = np.r_[0, np.cumsum(lengths)]
        places = np.repeat(self.starts[found] - ends[:-1], lengths)
        places += np.arange(len(places))
        offsets = lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(self.ids[places]))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write ``doc_id`` and the ids of ``text`` to files in ``folder``, which all machines share.

    Documents are in ascending order within and across files, each closed by
    ``END_ID``; a NULL text has only that.  Rows that repeat an id follow each
    other, ordered by text; rows without an id are not written.  Returns
    ``file`` and its ``n_ids``; a task that runs again writes the same files."""
    small_batches()
    spark = docs.sparkSession
    shared, version = spark.sparkContext.broadcast(vocabulary_text(vocabulary)), uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered("library", version, lambda: LibraryEncoder(shared.value))
        fs, root = FileSystem.from_uri(folder)
        context = TaskContext.get()
        doc_ids, lengths, ids, size, number, made = [], [], [], 0, 0, []

        def close() -> None:
            name = f"ids-{context.partitionId():06d}-{number:06d}.idf"
            draft = f"{root}/_{name}-{context.taskAttemptId()}"
            with fs.open_output_stream(draft) as out:
                out.write(pack_file(np.concatenate(doc_ids), np.concatenate(lengths), np.concatenate(ids)))
            fs.move(draft, f"{root}/{name}")
            made.append((name, size))

        for batch in batches:
            coded = encoder.encode(batch.column("text"))
            counts = np.diff(coded.offsets.to_numpy())
            ends = np.cumsum(counts)
            doc_ids.append(batch.column("doc_id").to_numpy())
            lengths.append(counts + 1)
            ids.append(np.insert(coded.values.to_numpy(), ends, END_ID))
            size += len(ids[-1])
            if size >= FILE_IDS:
                close()
                doc_ids, lengths, ids, size, number = [], [], [], 0, number + 1
        if size:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in made], pa.string()), pa.array([s for _, s in made], pa.int64())],
                                         names=["file", "n_ids"])

    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return Workspace(spark, "token-manifest").keep(ordered.mapInArrow(write, "file string, n_ids long"), "files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` in the whole sequence, and ``ids``."""
    spark = files.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                doc_ids, lengths, ids = unpack_file(content.as_buffer().to_pybytes())
                offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
                for at in range(0, len(doc_ids), 1000):  # rows at a time
                    cut = offsets[at:at + 1001]
                    lists = pa.ListArray.from_arrays(pa.array(cut - cut[0], pa.int32()), pa.array(ids[cut[0]:cut[-1]], pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.rsplit("/", 1)[-1]] * len(lists)), pa.array(doc_ids[at:at + 1000]), pa.array(cut[:-1]), lists],
                        names=["file", "doc_id", "place", "ids"])

    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # a row for each file
    bases = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.idf").load(folder).select("path", "content")
    return (stored.mapInArrow(read, "file string, doc_id long, place long, ids array<int>").join(bases, "file")
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "ids"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    target = Workspace(spark, "token-files").folder
    rows = read_token_files(write_token_files(docs, target), target)

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        offsets, raw = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        return pa.array([zlib.crc32(raw[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return rows.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
