"""Token counts of whole texts, without producing the tokens.

Byte-pair encoders never merge across the pieces that their first splitting
step makes, and no such piece runs from a word into the white space after it.
So a text can be cut there, each distinct pre-token be counted once, and a
document's count be the sum over its own pre-token frequencies.
"""

from __future__ import annotations

import os
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: White space by Unicode's property, for a regular expression's character class.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Pre-tokens remembered by a task at a time; more are counted again, never wrongly.
REMEMBERED = 400_000


def token_counter(tokenizer_json: str) -> Column:
    """n_bytes and n_tokens of the column ``text``, for a tokenizer given as JSON text."""
    @F.pandas_udf("n_bytes long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokens = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
        pieces: dict[str, int] = {}

        def of(text: str | None) -> tuple[int, int]:
            if not text:
                return 0, 0
            frequencies = Counter(pre_tokens.findall(text))
            if len(pieces) > REMEMBERED:
                pieces.clear()
            new = [p for p in frequencies if p not in pieces]
            for pre_token, encoded in zip(
                    new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                pieces[pre_token] = len(encoded)
            return len(text.encode()), sum(n * pieces[p] for p, n in frequencies.items())

        for texts in batches:
            yield pd.DataFrame([of(t) for t in texts], columns=["n_bytes", "n_tokens"])

    return count(F.col("text"))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens of ``text`` to every row of ``docs``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file with a byte-level splitting
    step; it is read here and travels with the job.  Counts equal the library's
    for the whole text without added special tokens; special strings inside a
    text count as the library's default has it.

    Null and empty texts have zero bytes and tokens.  Every input row gives one
    row; columns named n_bytes or n_tokens are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        counted = token_counter(file.read())
    rest = docs.drop("n_bytes", "n_tokens")
    return rest.withColumn("_counted", counted).select(*rest.columns, "_counted.*")
