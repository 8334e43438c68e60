"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters, digits and signs standing for
letters, and case all map to one plain form, so a disguised word reads like the
word.  Accents stay, as they tell words apart.  The lexicon is learned from
labelled documents: whole words, and word beginnings that turn toxic once
something follows them; such a beginning alone is an exception.  One
Aho-Corasick pass over a folded text finds all entries.  Exception phrases are
entries too, with the negative weight of the toxic word inside them.  The sum is
divided by the text's length and mapped to a probability.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.labelled import held_out, training_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cyrillic and Greek letters, digits and signs, each with the Latin letter it looks like.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "г": "r", "п": "n", "ӏ": "l", "ɡ": "g", "ı": "i",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i", "€": "e",
}
#: Harmless phrases that hold a word which is often an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum", "idiot proof")
SHORTEST, LONGEST = 4, 12  # letters of a word beginning


class Folding(dict):
    """Table for ``str.translate``: one plain letter per letter, a space for anything else."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = LOOKALIKES.get(char) or LOOKALIKES.get(char.lower())
        if plain is None:
            base = unicodedata.normalize("NFKC", char).lower()
            plain = "".join(LOOKALIKES.get(c, c) for c in base if c.isalnum()) or " "
        if unicodedata.category(char) in ("Mn", "Cf"):
            plain = ""  # accents of their own and invisible signs inside a word
        self[code] = plain = plain.replace("l", "i")  # 1, l, I and ! are hard to tell apart
        return plain


def folded(text: str | None, table: Folding) -> str:
    """Plain words with one space around each."""
    words = (text or "").split()
    # Signs at a word's end are punctuation; inside or in front they may stand for a letter.
    return f" {' '.join(' '.join([w.rstrip('!|.,;:?') for w in words]).translate(table).split())} "


def _extreme_triples(text: Column) -> Column:
    """The smallest and the largest checksum of three words in a row."""
    @F.pandas_udf("low long, high long")
    def ends(texts: pd.Series) -> pd.DataFrame:
        def of(text: str | None) -> tuple[int, int]:
            words = (text or "").split()
            found = [crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))]
            return min(found), max(found)

        return pd.DataFrame([of(t) for t in texts], columns=["low", "high"])

    return ends(text)


def lexicon(rows: DataFrame, least: float = 20.0) -> dict[str, float]:
    """Learn weighted entries from labelled texts (text, label).

    A word, or the beginning of a word, is toxic if it marks toxic documents
    far beyond chance: its log-likelihood ratio is at least ``least``.  A
    document counts a beginning once for each different word it starts, three
    times at most.  Counting runs in the tasks; only entries that pass reach the
    driver, and these are few, as clean documents hardly hold them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Folding()
        for batch in batches:
            totals = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(folded(text, table).split())
                own = Counter(f" {w[:k]}" for w in words for k in range(SHORTEST, min(len(w) - 1, LONGEST) + 1))
                totals[label].update({p: min(n, 3) for p, n in own.items()})
                totals[label].update(f" {w} " for w in words if len(w) > 2)
            # What this batch only saw in clean texts matters only where others saw it in toxic ones too.
            entries = list(totals[0].keys() | totals[1].keys())
            yield pd.DataFrame({"entry": entries, "toxic": [totals[1][e] for e in entries],
                                "clean": [totals[0][e] for e in entries]})

    # Near copies of one document are no further evidence.  They share the smallest or the largest hash
    # of three words in a row; other texts hardly ever do.
    rows = (rows.withColumn("ends", _extreme_triples(F.col("text"))).select("label", "text", "ends.*")
            .groupBy("label", "low").agg(F.min(F.struct("high", "text")).alias("one"))
            .groupBy("label", "one.high").agg(F.min("one.text").alias("text")).select("text", "label"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    share = sizes[1] / (sizes[0] + sizes[1])
    seen = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    passed = (rows.mapInPandas(count, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") > 0) & (F.col("clean") * 20 <= F.col("toxic"))).where(ratio >= least)
              .collect())
    counts = {r["entry"]: r["toxic"] for r in passed}
    kept: dict[str, float] = {}
    for entry, n in sorted(counts.items(), key=lambda x: (len(x[0]), x[0])):
        if any(entry[:k] in kept for k in range(SHORTEST + 1, len(entry))):
            continue  # a shorter beginning already covers it
        # What stands for nearly all of it is meant: one word, or the longest beginning.
        longer = [e for e, m in counts.items() if e.startswith(entry) and m >= (0.6 if e[-1] == " " else 0.9) * n]
        entry = max(longer, key=lambda e: (e[-1] == " ", len(e)))
        kept[entry] = math.log((counts[entry] + 0.5) / 0.5)
    return kept


def automaton(entries: dict[str, float]):
    """An Aho-Corasick automaton over the entries and their exception phrases."""
    import ahocorasick

    table, machine = Folding(), ahocorasick.Automaton()
    for entry, weight in entries.items():
        machine.add_word(entry, weight)
        if entry[-1] != " " and f"{entry} " not in entries:
            machine.add_word(f"{entry} ", -weight)
    for phrase in EXCEPTIONS:
        plain = folded(phrase, table)
        inside = sum(weight for entry, weight in entries.items() if entry in plain)
        if inside and plain not in entries:
            machine.add_word(plain, -inside)
    if entries:
        machine.make_automaton()
    return machine


def density(text: str | None, machine, table: Folding) -> float:
    """Weight found per thousand words, on a log scale; 0 if nothing was found."""
    plain = folded(text, table)
    found = sum(weight for _, weight in machine.iter(plain)) if len(machine) else 0.0
    return math.log1p(max(0.0, found) * 1000 / max(1, plain.count(" ") - 1))


def _densities(rows: DataFrame, entries: dict[str, float]) -> DataFrame:
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, table = automaton(entries), Folding()
        for texts in batches:
            yield pd.Series([density(t, machine, table) for t in texts], dtype="float64")

    return rows.withColumn("density", of(F.col("text")))


def fitted_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.05, 0.01])
        beta += np.linalg.solve(curvature, design.T @ (y - p) - np.array([0.05, 0.01]) * beta)
    return max(0.0, float(beta[0])), float(beta[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    max_labelled: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a lexicon learned from ``labels`` (doc_id, toxic).

    The model is fitted on at most ``max_labelled`` labelled documents outside
    the held-out quarter.  Returns one row for each input row: doc_id, held_out,
    score (0 to 1, higher is more likely toxic) and predicted (1 from
    ``threshold``).

    Null and empty texts score like texts without any entry.  Without labels of
    both kinds the lexicon is empty and every score is 0.  Other columns are
    ignored.
    """
    rows = training_rows(docs, labels, "toxic", max_labelled)
    entries = lexicon(rows)
    slope, offset = 0.0, -math.inf
    if entries:
        # At most max_labelled pairs of numbers.
        known = _densities(rows, entries).select("density", "label").toPandas()
        slope, offset = fitted_curve(known["density"].to_numpy(), known["label"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.col("density") * slope + F.lit(max(offset, -700.0)))))
    return (_densities(docs.select("doc_id", "text"), entries)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
