"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

The last token of an encoded prefix is enough to encode anything that continues
it: the encoding of ``p + t`` ends in token ``t`` exactly if the last token of
``p`` and ``t`` stay apart when encoded together.  Words sorted alphabetically
are a trie: a prefix that a word shares with the word before is encoded once.
All prefixes of one length are worked out together, as arrays.
"""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_letters
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.token_counts import BLANK

if TYPE_CHECKING:
    from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Letters of the texts whose words make one trie.
TOGETHER = 3_000_000
#: Runs of letters in the texts that are handed on at a time.
HANDED_ON = 100_000
#: Words split by one call of the library.
_SPLIT = 10_000
#: Longer words are worked out letter by letter, not together with others.
_LONG = 64
#: Stands for the end of a word among letters, which are code points.
_END = 0x110000


class TrieEncoder:
    """Encodes words with the vocabulary and merges of a BPE model.

    Tokens are referred to by their ids; -1 is no token.
    """

    def __init__(self, model: dict):
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(ids.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        rank = {ids[a] * self.size + ids[b]: i for i, (a, b) in enumerate(merges)}
        self.pairs, self.ranks = pd.Index([*rank]), np.array([*rank.values(), len(merges)])
        # The first merge that makes each token: its rank and the two tokens it joins.
        self.made, self.left, self.right = np.full((3, self.size), -1)
        for a, b in reversed(merges):
            i = rank[ids[a] * self.size + ids[b]]
            self.made[ids[a + b]], self.left[ids[a + b]], self.right[ids[a + b]] = i, ids[a], ids[b]

        # A trie of the tokens read backwards finds the longest one that ends a prefix.
        self.letters = np.zeros(self.size, np.int64)
        steps: dict[int, int] = {}
        node_of: dict[int, int] = {}
        for token, i in ids.items():
            last = bool(end) and token.endswith(end)
            codes = [*map(ord, token.removesuffix(end) if last else token)]
            self.letters[i] = len(codes)
            node = 0
            for code in [*codes, _END][::-1] if last else codes[::-1]:
                node = steps.setdefault(node << 21 | code, len(steps) + 1)
            if codes:
                node_of[node] = i
        self.steps = pd.Index([*steps])
        self.last_letter = steps.get(_END, 0)
        longest, shorter = [-1], np.full(self.size, -1)
        for node, step in enumerate(steps, 1):
            longest.append(node_of.get(node, longest[step >> 21]))
            if node in node_of:
                shorter[node_of[node]] = longest[step >> 21]
        self.longest, self.shorter = np.array(longest), shorter

        # Whether a token's own letters encode to it.
        joined = np.flatnonzero(self.made >= 0)
        self.alone = self.letters == 1
        self.alone[joined] = self._apart(self.left[joined], self.right[joined], self.made[joined])
        before = -1
        while before != (before := np.count_nonzero(self.alone)):
            self.alone[joined] &= self.alone[self.left[joined]] & self.alone[self.right[joined]]

    def _apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether two tokens side by side keep their border.

        Their last merges are undone in turn, latest first.  The border breaks
        if the tokens that meet there at some point would have merged before.
        """
        apart = np.ones(len(left), bool)
        limit = np.full(len(left), len(self.ranks)) if limit is None else limit
        at = np.flatnonzero(left >= 0)
        left, right, limit = left[at].astype(np.int64), right[at], limit[at]
        while len(at):
            found = self.pairs.get_indexer(left * self.size + right)
            breaks = (found >= 0) & (self.ranks[found] < limit)
            apart[at[breaks]] = False
            left_made, right_made = self.made[left], self.made[right]
            undo_left = left_made > right_made
            go = np.flatnonzero(~breaks & (undo_left | (right_made >= 0)))
            at, undo_left = at[go], undo_left[go]
            limit = np.where(undo_left, left_made[go], right_made[go] + 1)
            left, right = left[go], right[go]
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return apart

    def _longest(self, text: np.ndarray, ends: np.ndarray, node: int) -> np.ndarray:
        """The longest token that ends with the letter at each place, whether it fits or not."""
        nodes = np.full(len(ends), node)
        open_ = np.arange(len(ends))
        back = 0
        while len(open_):
            found = self.steps.get_indexer(nodes[open_] << 21 | text[ends[open_] - back]) + 1
            open_ = open_[found > 0]
            nodes[open_] = found[found > 0]
            back += 1
        return self.longest[nodes]

    def _last_tokens(self, text: np.ndarray, ends: np.ndarray, last: np.ndarray, node: int = 0) -> np.ndarray:
        """The last token of each prefix, from those of the shorter prefixes in ``last``."""
        tokens = self._longest(text, ends, node)
        open_ = np.arange(len(ends))
        while len(open_):
            token = tokens[open_]
            if token.min() < 0:
                raise ValueError("the vocabulary cannot spell a word")
            fits = self.alone[token]
            fits[fits] = self._apart(last[ends[open_[fits]] - self.letters[token[fits]]], token[fits])
            open_ = open_[~fits]
            tokens[open_] = self.shorter[tokens[open_]]
        return tokens

    def _walk(self, text: np.ndarray, start: int, end: int, last: np.ndarray) -> None:
        """Fill ``last`` for one long word, after judging all pairs of tokens that may meet in it."""
        ends = np.arange(start, end)
        longest = self._longest(text, ends, 0)
        meet, right = [], longest
        while len(ends):
            before = ends - self.letters[right]
            left = np.where(before >= start, longest[before - start], -1)
            while (left >= 0).any():
                meet.append(np.unique((left * self.size + right)[left >= 0]))
                left = np.where(left >= 0, self.shorter[left], -1)
            ends, right = ends[self.shorter[right] >= 0], self.shorter[right]
            right = right[right >= 0]
        pairs = np.unique(np.concatenate(meet))
        apart = set(pairs[self._apart(pairs // self.size, pairs % self.size)].tolist())
        alone, letters, shorter = self.alone.tolist(), self.letters.tolist(), self.shorter.tolist()
        found = [-1]
        for token in longest.tolist():
            while token >= 0 and not (alone[token] and (
                    (left := found[-letters[token]]) < 0 or left * self.size + token in apart)):
                token = shorter[token]
            found.append(token)
        last[start:end] = found[1:]
        if last[start:end].min() < 0:
            raise ValueError("the vocabulary cannot spell a word")

    def encode(self, words: list[str]) -> pa.ListArray:
        """The token ids of every word; ``words`` are sorted and distinct and hold no space."""
        text = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths
        last = np.full(len(text), -1, np.int32)  # of the prefix that ends with each letter
        before = np.concatenate([[0], starts[:-1]])
        new = np.zeros(len(words), bool)  # whether the prefix differs from that of the word before
        new[:1] = True
        long = lengths > _LONG
        for word in np.flatnonzero(long):
            self._walk(text, starts[word], starts[word] + lengths[word], last)
        alive = np.arange(len(words))
        for depth in range(_LONG):
            alive = alive[lengths[alive] > depth]
            if not len(alive):
                break
            ends = starts[alive] + depth
            new[alive] |= text[ends] != text[before[alive] + depth]
            first = new[alive]
            last[ends] = self._last_tokens(text, ends[first], last)[np.cumsum(first) - 1]

        # From the last token of a whole word back to its first.
        at = starts + lengths - 1
        token = self._last_tokens(text, at, last, self.last_letter)
        found, alive = [], np.arange(len(words))
        counts = np.zeros(len(words), np.int64)
        while len(alive):
            found.append((alive, token))
            counts[alive] += 1
            at = at - self.letters[token]
            more = last[at] >= 0
            alive, at = alive[more], at[more]
            token = last[at]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        tokens = np.empty(offsets[-1], np.uint32)
        for i, (word, token) in enumerate(found, 1):
            tokens[offsets[word + 1] - i] = token
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)


def _parts(sizes: list[int] | np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring items that together have about ``limit`` in size; a larger one may stand alone."""
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(sizes)]
    return zip(cuts, cuts[1:])


def _words(library: Tokenizer, runs: list[str]) -> tuple[list[str], np.ndarray]:
    """The words of runs without white space, and the run of each; one library call serves them all.

    The words of a run are in order, but runs may be mixed.
    """
    def normal(text: str) -> str:
        return library.normalizer.normalize_str(text) if library.normalizer else text

    split = library.pre_tokenizer.pre_tokenize_str
    parts = normal(" ".join(runs)).split(" ")
    if len(parts) != len(runs):  # a run vanished or gained a space
        found = [[w for w, _ in split(normal(run))] for run in runs]
        return [w for ws in found for w in ws], np.repeat(np.arange(len(runs)), [len(ws) for ws in found])
    whole = np.zeros(len(parts), bool)
    if [w for w, _ in split(ascii_letters)] == [ascii_letters]:  # nothing to split among these letters
        whole[:] = [part.isascii() and part.isalpha() for part in parts]
    runs_left = np.flatnonzero(~whole)
    left = [parts[i] for i in runs_left.tolist()]
    found = split(" ".join(left))
    ends = np.cumsum(np.fromiter(map(len, left), np.int64, len(left)) + 1)
    run = runs_left[np.searchsorted(ends, np.array([start for _, (start, _) in found], np.int64), "right")]
    runs_whole = np.flatnonzero(whole)
    return [parts[i] for i in runs_whole.tolist()] + [w for w, _ in found], np.concatenate([runs_whole, run])


def _encode_runs(trie: TrieEncoder, library: Tokenizer, runs: list[str]) -> pa.ListArray:
    """The token ids of runs without white space."""
    number: dict[str, int] = defaultdict(lambda: len(number))
    used, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for first in range(0, len(runs), _SPLIT):
        some = runs[first:first + _SPLIT]
        words, run = _words(library, some)
        used.append(np.array([number[w] for w in words], np.int64)[np.argsort(run, kind="stable")])
        counts.append(np.bincount(run, minlength=len(some)))
    words = sorted(number)
    place = np.empty(len(words), np.int64)
    place[[number[w] for w in words]] = np.arange(len(words))
    del number
    tokens = trie.encode(words).take(pa.array(place[np.concatenate(used)]))
    return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(np.cumsum(np.concatenate(counts)))), tokens.flatten())


def encoder(tokenizer_json: str) -> Column:
    """ids (little-endian unsigned 32-bit integers) and decoded text of the column ``text``."""
    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        trie = TrieEncoder(spec["model"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        alone = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        find_runs = re.compile(f"[^{BLANK}]+").findall
        token_of = {i: token for token, i in (spec["model"]["vocab"] | special).items()}
        spelling = pa.array([token_of.get(i, "") for i in range(max(token_of) + 1)])

        def runs_of(text: str | None) -> list[str]:
            text = text or ""
            return find_runs(alone.sub(r" \1 ", text) if any(s in text for s in special) else text)

        for batch in batches:
            for first, end in _parts(pc.fill_null(pc.utf8_length(batch), 0).to_numpy(), TOGETHER):
                number: dict[str, int] = defaultdict(lambda: len(number))
                number.update(zip(special, range(len(special))))
                texts = [np.array([*map(number.__getitem__, runs_of(text))], np.int32)
                         for text in batch[first:end].to_pylist()]
                tokens = pa.concat_arrays([
                    pa.array([[i] for i in special.values()], pa.list_(pa.uint32())),
                    _encode_runs(trie, library, [*number][len(special):])])
                del number
                lengths = [len(runs) for runs in texts]
                # Handed on in small parts: all encoded texts at once would take far more memory.
                for a, b in _parts(lengths, HANDED_ON):
                    taken = tokens.take(pa.array(np.concatenate(texts[a:b])))
                    ids = taken.flatten()
                    bounds = taken.offsets.to_numpy()[np.cumsum([0, *lengths[a:b]])]
                    packed = pa.Array.from_buffers(
                        pa.binary(), b - a, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.to_numpy())])
                    decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), spelling.take(ids)), " ")
                    yield pa.StructArray.from_arrays([packed, decoded], ["ids", "decoded"])

    return encode(F.col("text"))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_tokens, ids and decoded to every row of ``docs``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file of a BPE model that drops
    white space and has no decoding step of its own: ``ids`` holds the ids as
    little-endian unsigned 32-bit integers, ``decoded`` the tokens joined by
    spaces, as the library decodes them, special tokens included.

    Null and empty texts have no ids and an empty decoded text.  Every input row
    gives one row; columns with the new names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoded = encoder(file.read())
    rest = docs.drop("n_tokens", "ids", "decoded")
    return rest.withColumn("_encoded", encoded).select(
        *rest.columns, (F.octet_length("_encoded.ids") / 4).cast("long").alias("n_tokens"), "_encoded.*")
