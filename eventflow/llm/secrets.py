"""Credentials in texts, found through a trigram index.

Each rule's pattern yields a Boolean trigram query: the three-byte strings that
every match must hold.  Every batch of texts is indexed for the trigrams that
the rules ask for; a rule reads only the texts left after intersecting its
posting lists.  A rule without mandatory trigrams reads every text.  Matches
always come from the pattern itself, over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import small_batches
from eventflow.session import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    # Published formats of common services.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

# Strings followed at once while deriving a query, and bytes indexed at once.
_MAX_STRINGS = 64
_SLICE = 4_000_000

Query = list[list[frozenset[bytes]]]  # all of (any of (all of these trigrams))


def _strings(item: tuple) -> set[str] | None:
    """All strings that a piece of a pattern can match, or None if there are many."""
    op, value = item
    if op is ops.LITERAL:
        return {chr(value)}
    if op is ops.IN and len(value) <= 8 and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(c) for _, c in value}
    if op is ops.SUBPATTERN:
        return _all(value[-1])
    if op is ops.BRANCH:
        found = [_all(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
        once = _all(value[2])
        return once and (once if value[0] else once | {""})
    return None


def _all(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(out) * len(more) > _MAX_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` must hold, in lower case; empty if nothing."""
    query: Query = []

    def need(strings: set[str]) -> None:
        words = [s.lower().encode() for s in strings]
        if words and min(map(len, words)) >= 3:
            query.append([frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in sorted(words)])

    def walk(items) -> None:
        run = {""}
        for item in items:
            more = _strings(item)
            if more is not None and len(run) * len(more) <= _MAX_STRINGS:
                run = {a + b for a, b in product(run, more)}
                continue
            need(run)
            run = more if more is not None and len(more) <= _MAX_STRINGS else {""}
            if item[0] is ops.SUBPATTERN and more is None:
                walk(item[1][-1])
            elif item[0] in (ops.MAX_REPEAT, ops.MIN_REPEAT) and item[1][0] > 0:
                walk(item[1][2])
        need(run)

    walk(parser.parse(pattern))
    return query


class Scanner:
    """Finds the matches of a set of rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern))
                      for rule in rules]
        self.trigrams = sorted({t for _, _, q in self.rules for any_of in q for all_of in any_of for t in all_of})
        self.number = np.zeros(1 << 24, np.uint16)  # trigram -> its number, from 1
        for i, t in enumerate(self.trigrams, 1):
            self.number[int.from_bytes(t, "big")] = i
        self.fold = np.arange(256, dtype=np.uint32)
        self.fold[65:91] += 32

    def postings(self, texts: pa.StringArray) -> dict[bytes, np.ndarray]:
        """For each trigram of the rules, which of the texts hold it."""
        found = {t: np.zeros(len(texts), bool) for t in self.trigrams}
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        for start in range(int(offsets[0]), len(data), _SLICE):
            low = self.fold[data[start:start + _SLICE + 2]]
            if len(low) < 3:
                break
            hits = self.number[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            at = np.flatnonzero(hits)
            rows = np.searchsorted(offsets, at + start, side="right") - 1
            for number in np.unique(hits[at]):
                found[self.trigrams[number - 1]][rows[hits[at] == number]] = True
        return found

    def scan(self, texts: pa.StringArray) -> list[list[tuple[int, int, int]]]:
        """Per text: start, number of the rule and end of each match, in order."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        if not len(texts):
            return out
        postings = self.postings(texts)
        candidates = []
        for rule, pattern, query in self.rules:
            rows = np.ones(len(texts), bool)
            for any_of in query:
                rows &= np.logical_or.reduce([np.logical_and.reduce([postings[t] for t in all_of]) for all_of in any_of])
            candidates.append(rows)
        for row in np.flatnonzero(np.logical_or.reduce(candidates)):
            text = texts[int(row)].as_py() or ""
            for i, (rule, pattern, _) in enumerate(self.rules):
                if candidates[i][row]:
                    out[row] += [(m.start(), i, m.end()) for m in pattern.finditer(text)
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            out[row].sort()
        return out


def find_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text as an array of ``kind, start, end``.

    Offsets count characters, the end is exclusive.  Matches of one kind don't
    overlap; those of different kinds may.  They are ordered by start, then by
    the order of the rules.  A NULL or empty text has none."""
    small_batches()
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array([[{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in found]
                            for found in scanner.scan(texts.cast(pa.string()))], pa.list_(item))

    return spans(text)


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""

    def cut(done: Column, s: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        piece = F.when(s["start"] >= done["at"], F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(secrets, start, cut, lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cleaned).otherwise(text)


def _listing(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds and all spans."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = docs.select("doc_id", find_secrets("text").alias("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listing(base), 256).alias("base_sha256"),
                        _listing(F.col("secrets")).alias("spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every secret replaced; all are kept, with all their columns."""
    found = docs.withColumn("_secrets", find_secrets("text"))
    clean = found.withColumn("text", redact(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)
