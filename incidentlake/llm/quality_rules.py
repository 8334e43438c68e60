"""Rule-based and statistical quality verdicts, in Spark's own functions.

A document fails the base rules if it is too short or mostly repeats itself.
The others are judged by how their character n-grams compare with a trusted
set: words are cut into n-grams from their start, so that every character
counts, these are hashed into a fixed number of buckets, and a document's score
is the mean over its n-grams of

    log P(bucket | trusted documents) - log P(bucket | all documents).

Text unlike the trusted set (symbol noise, tables, shouting) scores far below
zero whatever its length, so one fixed threshold decides every document and no
verdict depends on chance.  Only the table of bucket counts, whose size is a
parameter, ever leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
PRIOR_NGRAMS = 300
PRIOR_BUCKET = 20
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words parted by ASCII white space; null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def repeated_word_count(words: Column) -> Column:
    """Words inside a three-word window that the same text holds twice or more.

    Each window becomes one number: its hash, with its place in the lowest
    bits, as many as the text's length needs.  Once sorted, equal windows stand
    side by side, so a long text costs hardly more per word than a short one.
    """
    def count(ws: Column) -> Column:
        return F.when(F.size(ws) >= 3, let(
            F.ceil(F.log2(F.size(ws) + 1)).cast("int"),
            lambda bits: let(packed(ws, bits), lambda windows: covered(windows, bits)))).otherwise(0)

    def packed(ws: Column, bits: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(ws) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(ws[i], ws[i + 1], ws[i + 2]), bits)
            .bitwiseOR(i.cast("long"))))

    def covered(windows: Column, bits: Column) -> Column:
        again = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), lambda k: F.call_function(
            "shiftrightunsigned", windows[k].bitwiseXOR(windows[k - 1]), bits) == 0)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        places = F.array_distinct(F.transform(
            F.flatten(F.transform(again, lambda k: F.array(windows[k - 1], windows[k]))),
            lambda w: w.bitwiseAND(mask)))
        inside = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2))))
        return F.when(F.size(windows) > 1, F.size(inside)).otherwise(0)

    return let(words, count).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.translate(line, BLANKS, "") != "")
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long")


def ngram_buckets(text: Column, n: int, buckets: int) -> Column:
    """Buckets of a text's n-grams: its words, cut every ``n`` characters; the last piece may be shorter."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\x20\x09-\x0D]{{1,{n}}}"), F.lit(0))
    # No bucket is ever null.  Spark needs to know that to sort them as plain numbers.
    return F.transform(pieces, lambda piece: F.coalesce(
        F.pmod(F.xxhash64(piece), F.lit(buckets)).cast("int"), F.lit(0)))


def bucket_counts(docs: DataFrame, trusted_ids: DataFrame, n: int, buckets: int) -> DataFrame:
    """bucket, raw and trusted: its n-grams in all of ``docs`` and in those that ``trusted_ids`` names.

    One pass counts all documents on both sides.  ``trusted_ids`` (doc_id) may
    be of any size: they meet the documents in a shuffle, which carries bucket
    numbers and no text.  A document's numbers travel sorted, as the order
    doesn't matter here and equal numbers side by side compress to half the size.
    """
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    number = "smallint" if buckets <= 1 << 15 else "int"
    found = docs.select("doc_id", F.sort_array(ngram_buckets(F.col("text"), n, buckets))
                        .cast(f"array<{number}>").alias("found"))
    # Rows without an id match nothing; in the join they would all go to one task.
    marked = (found.where("doc_id is not null").join(trusted.hint("shuffle_hash"), "doc_id", "left")
              .unionByName(found.where("doc_id is null"), allowMissingColumns=True))
    return (marked.select(F.explode("found").alias("bucket"), "trusted")
            .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")))


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame, n: int, buckets: int) -> list[float]:
    """Log ratio of each bucket's share in the trusted set to its share in ``docs``.

    The trusted share leans on the corpus share as if ``PRIOR_NGRAMS`` n-grams
    had been seen there, so that a small trusted set condemns nothing, and
    ``PRIOR_BUCKET`` more in every bucket, so that a bucket too rare to be
    expected among the trusted n-grams weighs almost nothing.  Without any
    trusted document every weight is zero.
    """
    counts = bucket_counts(docs, trusted_ids, n, buckets).collect()
    raw_total = sum(r["raw"] for r in counts)
    trusted_total = sum(r["trusted"] for r in counts)
    weights = [0.0] * buckets
    for r in counts:
        expected = trusted_total * r["raw"] / raw_total
        prior = PRIOR_NGRAMS * r["raw"] / raw_total + PRIOR_BUCKET
        weights[r["bucket"]] = math.log((r["trusted"] + prior) / (expected + prior))
    return weights


def _figures(text: Column, weights: list[float], n: int, buckets: int) -> Column:
    """What the rules look at, as a struct."""
    # A constant array: parsed once when the plan is made, not once per row.
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")

    def mean_weight(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda total, b: total + F.get(table, b))
        return F.when(F.size(found) > 0, total / F.size(found)).otherwise(0.0)

    text = F.coalesce(text, F.lit(""))
    words = let(words_of(text), lambda ws: F.struct(F.size(ws).cast("long").alias("n"), repeated_word_count(ws).alias("repeated")))
    return let(words, lambda w: F.struct(
        w["n"].alias("n_words"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_line_count(text).alias("n_dup_lines"),
        w["repeated"].alias("n_repeat_words"),
        let(ngram_buckets(text, n, buckets), mean_weight).alias("score")))


def _failed(figures: Column) -> Column:
    return (figures["n_words"] < 50) | (100 * figures["n_repeat_words"] > 50 * figures["n_words"])


def _trusted(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 and doc_id is not null")


def quality_verdicts(docs: DataFrame, labels: DataFrame, n: int = 4, buckets: int = 8192,
                     min_score: float = -0.4) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) names the trusted documents: all those of
    quality 1.  All documents make the corpus side.  Returns one row for each input row:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score.

    Null and empty texts have zero words and fail the base rules; their score
    is 0.  Repeated rows each get a row.  Other columns are ignored.
    """
    weights = bucket_weights(docs, _trusted(labels), n, buckets)

    def verdict(v: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[v[name].alias(name) for name in names], _failed(v).alias("base_failed"),
                        (~_failed(v) & (v["score"] >= min_score)).alias("kept"), v["score"].alias("score"))

    return docs.select("doc_id", F.inline(F.array(let(_figures(F.col("text"), weights, n, buckets), verdict))))


def good_documents(docs: DataFrame, labels: DataFrame, n: int = 4, buckets: int = 8192,
                   min_score: float = -0.4) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns and without a join."""
    weights = bucket_weights(docs, _trusted(labels), n, buckets)
    return docs.where(let(_figures(F.col("text"), weights, n, buckets),
                          lambda v: ~_failed(v) & (v["score"] >= min_score)))
