"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, root), where ``root`` holds the other tables, and
returns the documents that remain, with the columns of ``documents``.  The last
stage returns the encoded texts.

Decisions concern rows, not ids: a document without an id, or with the id of
another one, is judged like any other.  Only repeated passages are looked for
by id: documents without one keep theirs, and rows with one id don't cut each
other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.llm.bpe_trie import encode_texts
from incidentlake.llm.decontamination import contaminated
from incidentlake.llm.jobs import WORD_TOKENIZER, tokenizer_file
from incidentlake.llm.quality_rules import good_documents
from incidentlake.llm.repeated_passages import remove_repeated_passages
from incidentlake.llm.simhash import near_duplicates
from incidentlake.sources.tables import materialize, read_table


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of its own for each row; the same on every read, as ``docs`` comes straight from files."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, or any if none has one."""
    rows = with_row_numbers(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id <> component_id")
    return rows.join(copies.select("doc_id._row"), "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts that lose none stay as they are.

    Documents of which nothing is left go.
    """
    cut = remove_repeated_passages(docs).withColumn(
        "text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.where("n_removed = 0 or kept <> ''").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    rows = with_row_numbers(docs)
    leaks = contaminated(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs.select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER)).drop("text", "decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read by the next."""
    folder = RunFolder(spark, "corpus_pipeline")
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, root), folder(stage[0].replace(" ", "_"))),
                  STAGES, read_table(spark, root, "documents"))
