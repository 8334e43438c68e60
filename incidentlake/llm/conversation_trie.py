"""The prefix trie of conversations that begin with turns of another one.

A rebuilt conversation is the head of a base conversation followed by its own
later turns.  Its texts are never put together.  Every stored turn gets a
content address, and every conversation the fingerprint of each of its
prefixes, the sum of ``address * base ** position`` modulo a prime.  Such
fingerprints compose: that of a joined sequence follows from those of its two
parts and the length of the first.  Rebuilt prefixes with one depth and one
fingerprint form a node of the trie.

Each node is then verified: all its members must agree in the address of the
last turn and in the node before.  Should a fingerprint ever stand for two
sequences, everything is done again with other bases, so the trie is exact.

Sums over a node's subtree need no walk down the trie.  Each node belongs to
its smallest member; sums along conversations, then over a node's members, give
the same.  Long conversations are cut into pieces and joined by their totals.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIME = (1 << 31) - 1
#: Pairs of bases to try in turn.
BASES = [(48271, 69621), (742938285, 950706376), (1226874159, 62089911), (1343714438, 630360016)]
MAX_HEAD = 8
PIECE = 100_000  # turns of one conversation that share a join key


def power(base: int, n: Column) -> Column:
    """``base ** n`` modulo the prime, for n from 0 below 2**32."""
    squares = F.array(*[F.lit(pow(base, 1 << i, PRIME)).cast("long") for i in range(32)])
    bits = F.sequence(F.lit(0), F.ceil(F.log2(n + 1)).cast("int"))
    return F.aggregate(bits, F.lit(1).cast("long"), lambda product, i: F.when(
        F.call_function("shiftrightunsigned", n.cast("long"), i) % 2 == 1,
        product * F.element_at(squares, i + 1) % PRIME).otherwise(product))


def in_pieces(rows: DataFrame, by: list[str], order: list[str], keep: list[Column]) -> DataFrame:
    """Sort rows by ``by``, then ``order``, and keep where each came to lie as _part and _at.

    Rows equal in ``by`` stay together; a key with several values of ``by`` may
    fill many partitions.
    """
    ensure_rdd_checkpoint_dir(rows.sparkSession)
    return (rows.repartitionByRange(*by).sortWithinPartitions(*by, *order)
            .select(*keep, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
            .checkpoint())


def running_sums(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add the sums of ``values`` over each key's rows up to and with the row.

    ``rows`` come from ``in_pieces``.  A key's rows may fill many partitions:
    each is summed alone, then raised by the total of those before.
    """
    within = Window.partitionBy("_part", key).orderBy("_at")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part", key).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    # Only the first key of a partition can have begun before it: at most one row a partition.
    earlier = (totals.select("_part", key, *[F.sum(n).over(before).alias(f"_{n}") for n in values])
               .where(F.coalesce(*[F.col(f"_{n}") for n in values]).isNotNull()))
    return (rows.select("*", *[F.sum(v).over(within).alias(n) for n, v in values.items()])
            .join(F.broadcast(earlier), ["_part", key], "left")
            .withColumns({n: F.col(n) + F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in values})
            .drop(*[f"_{n}" for n in values]))


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Every turn's place (``pos``, from 1), content address and bytes, without its text.

    The address is 120 bits of a SHA-256 over role and text, as two longs.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = (conversations.where("conv_id is not null")
             .select("conv_id", "turn", role.alias("role"), text.alias("text")))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    laid = in_pieces(turns, ["conv_id", "turn"], ["role", "text"], [
        F.col("conv_id"), F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("digest")])
    return running_sums(laid, "conv_id", pos=F.lit(1).cast("long")).select(
        "conv_id", "pos", "n_bytes", "_part", "_at",
        *[F.conv(F.substring("digest", 1 + 15 * k, 15), 16, 10).cast("long").alias(f"ref{k}") for k in (0, 1)])


def term(k: int, base: int, position: str) -> Column:
    """What one turn adds to a fingerprint at its position."""
    return F.col(f"ref{k}") % PRIME * power(base, F.col(position)) % PRIME


def rebuilt_prefixes(turns: DataFrame, base_of: Column, head: Column, bases: tuple[int, int]) -> DataFrame:
    """One row for each conversation and depth: the prefix's fingerprint, its parent's, and its last turn.

    ``base_of`` and ``head`` give, from conv_id, the conversation that lends its
    first turns and how many (at most MAX_HEAD).  Depth 0 is the root.
    """
    summed = running_sums(turns, "conv_id", **{f"sum{k}": term(k, b, "pos") for k, b in enumerate(bases)})
    summed = summed.select("conv_id", "pos", "n_bytes", "ref0", "ref1",
                           *[(F.col(f"sum{k}") % PRIME).alias(f"sum{k}") for k in (0, 1)]).checkpoint()
    first = F.when(F.col("pos") <= MAX_HEAD, F.struct("pos", "n_bytes", "ref0", "ref1", "sum0", "sum1"))
    own = summed.groupBy("conv_id").agg(F.max("pos").alias("own"), F.sort_array(F.collect_list(first)).alias("turns"))
    facts = (own.withColumns({"base": base_of, "h": head})
             .join(own.select(F.col("conv_id").alias("base"), F.col("turns").alias("lent")), "base", "left")
             .withColumn("lent", F.slice(F.coalesce("lent", F.array().cast(own.schema["turns"].dataType)), 1, F.col("h")))
             .withColumn("taken", F.size("lent"))
             .withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0)))
             .withColumns({f"{part}{k}": F.when(n > 0, F.element_at(turn, n)[f"sum{k}"]).otherwise(0)
                           for part, turn, n in (("lent", F.col("lent"), F.col("taken")),
                                                 ("skipped", F.col("turns"), F.least("h", "own").cast("int")))
                           for k in (0, 1)})
             .drop("turns").checkpoint())

    def prefixes(rows: DataFrame, sums: list[Column]) -> DataFrame:
        parents = [F.pmod(s - term(k, bases[k], "depth"), F.lit(PRIME)) for k, s in enumerate(sums)]
        return rows.select("conv_id", "depth", "n_bytes", "ref0", "ref1", (F.col("depth") == F.col("length")).alias("ends"),
                           *[(x * (1 << 31) + y).alias(name) for name, (x, y) in (("node", sums), ("parent", parents))])

    root = facts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
                        (F.col("length") == 0).alias("ends"), F.lit(0).cast("long").alias("node"))
    heads = facts.select("conv_id", "length", F.explode("lent").alias("turn")).select(
        "conv_id", "length", "turn.*").withColumnRenamed("pos", "depth")
    # A long conversation's turns meet its facts piece by piece.
    pieces = facts.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("own") / PIECE))))
    tails = (summed.withColumn("piece", F.floor(F.col("pos") / PIECE)).join(pieces, ["conv_id", "piece"])
             .where("pos > h").withColumn("depth", F.col("pos") - F.col("h") + F.col("taken")))

    def joined(k: int) -> Column:
        back = F.array(*[F.lit(pow(bases[k], -shift, PRIME)).cast("long") for shift in range(MAX_HEAD + 1)])
        moved = F.pmod(F.col(f"sum{k}") - F.col(f"skipped{k}"), F.lit(PRIME)) * back[(F.col("h") - F.col("taken")).cast("int")]
        return (F.col(f"lent{k}") + moved % PRIME) % PRIME

    return (prefixes(heads, [F.col("sum0"), F.col("sum1")]).unionByName(prefixes(tails, [joined(0), joined(1)]))
            .unionByName(root, allowMissingColumns=True))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (``conv_id``, ascending, joined by commas) that end at each depth and node.

    Ids are joined in sorted stretches by many tasks; only these go to the task
    that hashes a node's list, one after the other.
    """
    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["depth"], batch["node"], batch["conv_id"], strict=True)
            found = [(*key, ids[0], ",".join(map(str, ids))) for key, group in groupby(rows, lambda r: r[:2])
                     if (ids := [r[2] for r in group])]
            yield pd.DataFrame(found, columns=["depth", "node", "first", "ids"])

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, digest = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(batch["depth"], batch["node"], batch["ids"], strict=True):
                if (depth, node) == at:
                    digest.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest = (depth, node), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "node", "ends_sha256"])
        if at:
            yield pd.DataFrame([(*at, digest.hexdigest())], columns=["depth", "node", "ends_sha256"])

    order = ["depth", "node", "conv_id"]
    return (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(stretches, "depth long, node long, first long, ids string")
            .repartition("depth", "node").sortWithinPartitions("depth", "node", "first")
            .mapInPandas(hashes, "depth long, node long, ends_sha256 string"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, the parent node's ``conv_id``; the root gets null.

    Parents of more than a thousandth of all nodes, which are under a thousand,
    are broadcast, so that no task gets all the children of one.
    """
    many = nodes.count() // 1000
    key = ["depth", "parent"]
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    small = parents.where(F.col("n_children") <= many).drop("n_children")
    return nodes.join(large, key).unionByName(nodes.join(large, key, "left_anti").join(small, key, "left"))


def prefix_trie(conversations: DataFrame, base_of: Column, head: Column,
                bases: list[tuple[int, int]] | None = None) -> DataFrame:
    """The trie over the rebuilt conversations of ``conversations`` (conv_id, turn, role, text).

    Every conversation begins with the first ``head`` turns of the conversation
    ``base_of`` (both columns over conv_id; at most MAX_HEAD turns; fewer if it
    has fewer, none if there is no such conversation), followed by its own
    turns after its first ``head``.  Turns are ordered by turn, null first, then
    by role and text.

    Returns one row for each node, that is each distinct sequence of first
    turns, from the root at depth 0: conv_id (smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (over its
    subtree), and ends_sha256 over the ids of the conversations that end there.

    Null roles and texts count as empty.  Rows without a conv_id are left out;
    repeated rows are turns like any other; no rows give no nodes.
    """
    turns = stored_turns(conversations).checkpoint()
    for pair in bases or BASES:
        prefixes = in_pieces(rebuilt_prefixes(turns, base_of, head, pair).withColumn("up", -F.col("depth")),
                             ["conv_id", "up"], [], [F.col(c) for c in (
                                 "conv_id", "depth", "node", "parent", "n_bytes", "ref0", "ref1", "ends")])
        same = ("parent", "ref0", "ref1")
        nodes = prefixes.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
            *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_") for c in same]).checkpoint()
        if nodes.where(" or ".join(f"{c} <> {c}_" for c in same)).isEmpty():
            break
    else:
        raise RuntimeError("no pair of bases tells all prefixes apart")

    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    nodes = (nodes.join(children, ["depth", "node"], "left").fillna(0, ["n_children"])
             .select("depth", "node", "parent", "conv_id", "n_convs", "n_bytes", "n_children").checkpoint())
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
                         (F.col("n_children") == 0).cast("long").alias("leaf"))
    # From the deepest turn of a conversation upwards, so that each sum covers the prefix and all below.
    below = running_sums(prefixes.select("conv_id", "depth", "node", "_part", "_at").join(owned, ["conv_id", "depth"], "left"),
                         "conv_id", saved_tokens=F.coalesce("saved", F.lit(0)), n_leaves=F.coalesce("leaf", F.lit(0)))
    subtrees = below.groupBy("depth", "node").agg(F.sum("saved_tokens").alias("saved_tokens"),
                                                  F.sum("n_leaves").alias("n_leaves"))
    return (with_parents(nodes).join(subtrees, ["depth", "node"])
            .join(digests_of_ends(prefixes.where("ends")), ["depth", "node"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
