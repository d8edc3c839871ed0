"""Language of a text by cross-parsing against suffix automata.

For every language a suffix automaton holds all substrings of some labelled
text.  A word is cut into phrases, each the longest match that the automaton
allows; a text costs its number of phrases times the bits that name a place in
the labelled text.  The language with the lowest cost wins.

The automata are learnt from a bounded sample (``fit_chars`` characters of
distinct words per language); every text is parsed whole, each distinct word once
per task.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.batches import remembered, small_batches
from eventflow.session import table_path

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_PIECE = 200_000  # characters of a very long text handled at once


class SuffixAutomaton:
    """All substrings of a text, as states with one link per next character."""

    def __init__(self, text: str):
        self.size = max(len(text), 2)
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            new, at = len(self.next), last
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = new
                at = link[at]
            if at >= 0:
                target = self.next[at][char]
                if length[at] + 1 < length[target]:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = copy
                        at = link[at]
                    link[target] = target = copy
                link[new] = target
            last = new

    def phrases(self, text: str) -> int:
        """Number of longest matches that make up ``text``; an unseen character is one."""
        count, state, links = 0, 0, self.next
        for char in text:
            onward = links[state].get(char)
            if onward is None:
                count += 1
                onward = links[0].get(char, 0)
                if not onward and state:  # the phrase before ended, and this character is one itself
                    count += 1
            state = onward
        return count + (state != 0)


@dataclass
class LanguageModel:
    names: list[str]
    automata: list[SuffixAutomaton]


class _Costs(dict):
    """Word -> its number, the row of ``table`` with its cost in every language."""

    LIMIT = 400_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.automata = model.automata
        self.bits = [math.log2(a.size) for a in model.automata]
        self.table = np.zeros((2 * self.LIMIT, len(self.bits)))

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):  # signs like ½ and ², which Python counts as word characters
            self[word] = -1
            return -1
        marked = f" {word} "
        self[word] = number = len(self)
        self.table[number] = [bits * a.phrases(marked) for a, bits in zip(self.automata, self.bits)]
        return number

    def of(self, text: str) -> np.ndarray | None:
        """Cost of a text in every language, or None if it has no letter."""
        total, start = None, 0
        while start < len(text):
            if len(self) > self.LIMIT:
                self.clear()
            end = start + _PIECE
            while end < len(text) and text[end].isalpha():  # don't cut words
                end += 1
            found = [n for n in map(self.__getitem__, _LETTERS.findall(text[start:end].lower())) if n >= 0]
            if found:
                cost = self.table[found].sum(axis=0)
                total = cost if total is None else total + cost
            start = end
        return total


def fit(docs: DataFrame, fit_chars: int = 40_000, fit_rows: int = 200) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a NULL or empty one are ignored.

    For each language the ``fit_rows`` distinct texts with the lowest hashes are read,
    each up to ten times ``fit_chars`` characters."""
    usable = docs.where("lang is not null and lang <> '' and length(text) > 0").select(
        "lang", F.substring("text", 1, 10 * fit_chars).alias("text"), F.xxhash64("text").alias("draw"))
    # Copies go first, by hash alone, so that only the texts drawn are moved.
    drawn = (usable.select("lang", "draw").distinct()
             .withColumn("_i", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
             .where(F.col("_i") <= fit_rows).select("lang", "draw"))
    sample = usable.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    words: dict[str, dict[str, None]] = {}
    for row in sample.orderBy("lang", "draw").toLocalIterator():
        words.setdefault(row.lang, {}).update(dict.fromkeys(_LETTERS.findall(row.text.lower())))
    texts = {lang: " " + " ".join(found) + " " for lang, found in words.items() if found}
    return LanguageModel(list(texts), [SuffixAutomaton(t[:fit_chars]) for t in texts.values()])


def identify(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of a text column.

    The score is how much dearer the second-best language is, from 0 (a tie, won
    by the first name in order) to 1.  A text without letters is ``und`` with 0."""
    small_batches()
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of languages
    version = uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = shared.value.names
        costs = remembered("language", version, lambda: _Costs(shared.value))
        for texts in batches:
            out = []
            for value in texts:
                cost = costs.of(value or "") if names else None
                if cost is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    best = int(np.argmin(cost))
                    second = np.partition(cost, 1)[1] if len(cost) > 1 else np.inf
                    out.append((names[best], 1 - float(cost[best] / second)))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return guess(text)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    return (docs.select("doc_id", identify(spark, "text", model).alias("guess"))
            .select("doc_id", held_out.alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score"))
