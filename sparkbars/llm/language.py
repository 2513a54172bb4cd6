"""Identify the language of texts by cross-parsing them with suffix automata of labelled words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkbars.llm.shared_tables import aside
from sparkbars.llm.suffix_automaton import SuffixAutomaton
from sparkbars.llm.text_bytes import pieces, text_bytes, words

UNKNOWN = "und"
#: Words whose phrases a task remembers before it starts afresh.
MOST_WORDS = 300_000


def _phrases(automaton: SuffixAutomaton, word: str) -> int:
    """The fewest runs known to the automaton that make up a word; an unknown character is one."""
    state, count = 0, 1
    for symbol in word:
        if symbol in automaton.next[state]:
            state = automaton.next[state][symbol]
        else:
            count += state > 0
            state = automaton.next[0].get(symbol, 0)
            count += state == 0
    return count - (state == 0)


class LanguageModel:
    """One suffix automaton per language, of the words in its labelled texts with a space on either side."""

    def __init__(self, texts: dict[str, list[str]], most_letters: int):
        self.languages = sorted(texts)
        self.automata = [SuffixAutomaton(self._words(texts[name], most_letters)) for name in self.languages]
        self.known: dict[int, int] = {}
        self.table = np.zeros((0, len(texts) + 1))

    @staticmethod
    def _words(texts: list[str], most_letters: int) -> list[str]:
        """The words that stand in most texts, up to a total length."""
        counts: Counter[str] = Counter()
        for text in texts:
            data, offsets = text_bytes(pa.array([text]))
            spans, raw = words(data, offsets)[0], data.tobytes()
            counts.update({_plain(raw[a:b]) for a, b in zip(spans.start.tolist(), spans.end.tolist())} - {""})
        chosen, total = [], 0
        for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            if (total := total + len(word) + 2) > most_letters:
                break
            chosen.append(f" {word} ")
        return chosen

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and mean phrase length in the chosen language of each text."""
        data, offsets = text_bytes(texts)
        spans, keys = words(data, offsets)
        which, keys = pd.factorize(keys)
        sample = np.zeros(len(keys), np.int64)
        sample[which] = np.arange(len(which))
        if len(self.known) > MOST_WORDS:
            self.known, self.table = {}, self.table[:0]
        keys, raw = keys.tolist(), data.tobytes()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        rows = []
        for i in new:
            self.known[keys[i]] = len(self.table) + len(rows)
            word = _plain(raw[spans.start[sample[i]] : spans.end[sample[i]]])
            rows.append([len(word), *(_phrases(x, f" {word} ") for x in self.automata)] if word else [0] * self.table.shape[1])
        if rows:
            self.table = np.concatenate((self.table, np.array(rows, float)))
        sums = self.table[np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]]
        sums = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)))
        sums = sums[spans.first[1:]] - sums[spans.first[:-1]]
        letters, phrases = sums[:, 0], sums[:, 1:]
        known = letters > 0
        best = phrases.argmin(axis=1)
        ranked = np.sort(phrases, axis=1)
        second = ranked[:, 1] if ranked.shape[1] > 1 else np.full(len(ranked), np.inf)
        score = np.where(known, 1 - ranked[:, 0] / np.where(known, second, 1), 0)
        length = np.where(known, letters / np.where(known, ranked[:, 0], 1), 0)
        return [self.languages[k] if x else UNKNOWN for k, x in zip(best, known)], score, length


def _plain(word: bytes) -> str:
    """Lower-cased text without digits and non-letters; empty if no letter is left."""
    text = word.decode().lower()
    return text if text.isalpha() else "".join(c for c in text if c.isalpha())


def learn_languages(labelled: DataFrame, most_texts: int = 400, most_letters: int = 60_000, most_characters: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample of rows with `text` and `lang`.

    Each language has the `most_texts` rows with the smallest hashes of `doc_id` (ties in any order), of which at most
    the first `most_characters` characters each and the most widespread words up to `most_letters` characters are learned.
    Rows without text or language teach nothing.
    """
    ids = labelled.filter("lang is not null and doc_id is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    chosen = ids.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most_texts).select("doc_id").collect()
    sample = labelled.filter(F.col("doc_id").isin([row.doc_id for row in chosen])).filter("lang is not null")
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", F.substring("text", 1, most_characters).alias("text")).collect():
        texts.setdefault(row.lang, []).append(row.text or "")
    if not texts:
        return LanguageModel({UNKNOWN: []}, most_letters)
    return LanguageModel(texts, most_letters)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add `language`: a struct of lang (a learned language), score (0 to 1) and phrase_length.

    A text is parsed, word by word, into the longest runs of letters that each language's automaton knows; the
    language with the fewest phrases wins, the first by name of equals. The score tells by what share of the phrases
    it beats the next language; phrase_length is the mean number of letters of a phrase. Null texts and texts without
    a letter are `und` with score 0. `keep` names the columns to return (default: all); one named `language` is
    replaced. Whole texts are read.
    """
    keep = [c for c in keep or docs.columns if c != "language"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                lang, score, length = shared.value.predict(part.column("text"))
                found = pa.StructArray.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(score), pa.array(length)], ["lang", "score", "phrase_length"]
                )
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), found], [*keep, "language"])

    result = StructType.fromDDL("lang string, score double, phrase_length double")
    schema = StructType([*(docs.schema[c] for c in keep), StructField("language", result)])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(identify, schema)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents without any text in letters; the others stay as they are."""
    return aside(docs, ("language",), lambda rows: identify_languages(rows, model).filter(F.col("language.lang") != UNKNOWN))
