"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.

Each takes the session and the folder of the tables and returns one row per
document or page, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.llm.bpe_trie import encode_texts
from incidentlake.llm.common_lines import drop_common_lines
from incidentlake.llm.conversation_trie import prefix_trie
from incidentlake.llm.decontamination import contaminated
from incidentlake.llm.lexical_search import search
from incidentlake.llm.main_text import extract_main_text
from incidentlake.llm.quality_rules import quality_verdicts
from incidentlake.llm.quality_trees import quality_scores
from incidentlake.llm.repeated_passages import remove_repeated_passages
from incidentlake.llm.simhash import near_duplicates
from incidentlake.llm.token_counts import count_tokens
from incidentlake.llm.toxicity import toxicity_scores
from incidentlake.llm.warc import read_archives, write_archives
from incidentlake.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it overruns a context window."""
    counted = count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(BYTE_TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each page."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html")).drop("html")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score, with a fixed quarter of the labels held out."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages: one row for each document and passage."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, with a fixed quarter of the labels held out."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many an earlier document already holds, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list their records."""
    folder = RunFolder(spark, "page_archives").path
    write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's base figures and the verdict of the quality rules."""
    return quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, how many were common ones held by a later document, and a digest of the rest."""
    cut = drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Shared beginnings of conversations, branched off in fives, and what storing each once would save.

    Conversations of each five share a head of up to 8 turns, taken from the first of the five.
    """
    conv_id = F.col("conv_id")
    return prefix_trie(read_table(spark, root, "conversations"), base_of=conv_id - conv_id % 5,
                       head=F.crc32(conv_id.cast("string").cast("binary")) % 9)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by keywords."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
