"""The tree of shared beginnings of conversations that were rebuilt from two others.

A rebuilt conversation is the head of a base conversation, then its own turns. Its texts
are never put together: each turn is reduced to a reference (two numbers from a SHA-256 of
role and text) and a word count, and a sequence of turns has the fingerprint
``sum of turn i * B^i`` modulo a prime. Fingerprints compose: the one of a head followed by
a suffix follows from those of its parts, so every prefix of a rebuilt conversation gets its
fingerprint from two stored ones.

Prefixes with the same depth and fingerprint form a node. Each group is verified: all its
last turns must have one reference and all its parents one fingerprint, which proves by
depth that the sequences are equal. If a group fails, all is done again with new bases B.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.ordering import placed, running_totals
from cinerank.llm.source_mix import word_count
from cinerank.llm.tables import written

PRIME = (1 << 31) - 1
BASES = ((1_103_515_245, 1_664_525), (69_069, 1_566_083_941), (48_271, 742_938_285))
#: Conversation ids that are joined into one text before hashing.
IDS_PER_CHUNK = 256


def _power(base: int, n: Column) -> Column:
    """``base ** n`` modulo the prime, for n below 2**32, from a table of powers for each of
    its hexadecimal digits."""
    out = None
    for shift in range(0, 32, 4):
        table = ", ".join(f"{pow(base, k << shift, PRIME)}L" for k in range(16))
        digit = F.shiftright(n, shift).bitwiseAND(15).cast("int") + 1
        factor = F.element_at(F.expr(f"array({table})"), digit)
        out = factor if out is None else out * factor % PRIME
    return out


def stored_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, i, ref_a, ref_b, words): each turn's place from 1, reference and word count."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    refs = turns.where("conv_id is not null").select("conv_id", "turn", part(1).alias("ref_a"), part(16).alias("ref_b"), word_count(text).alias("words"))
    in_order = [F.asc_nulls_first("turn"), F.asc("ref_a"), F.asc("ref_b")]
    return placed(written(refs, "turns"), ["conv_id"], in_order, "i").drop("turn")


def prefixes(turns: DataFrame, base_id: Column, head: Column, max_head: int, bases: tuple[int, int]) -> DataFrame:
    """Every prefix of every rebuilt conversation: conv_id, depth, fingerprint, parent (its
    fingerprint), the last turn's reference and words, and the conversation's length."""
    terms = {f"sum_{k}": (F.col(f"ref_{k}") % PRIME) * _power(b, F.col("i")) % PRIME for k, b in zip("ab", bases, strict=True)}
    own = turns.withColumns(terms).withColumns({f"term_{k}": F.col(f"sum_{k}") for k in "ab"})
    own = running_totals(own, "conv_id", "i", ["sum_a", "sum_b"])
    own = written(own.withColumns({f"sum_{k}": F.col(f"sum_{k}") % PRIME for k in "ab"}), "fingerprints")
    turn = F.struct("i", "sum_a", "sum_b", "term_a", "term_b", "ref_a", "ref_b", "words")
    convs = own.groupBy("conv_id").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list(F.when(F.col("i") <= max_head, turn))).alias("first")
    )
    based = convs.select("conv_id", "n", "first", base_id.alias("base_id"), head.alias("head")).alias("c").join(
        convs.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base")), "base_id", "left"
    )
    based = based.withColumn("base", F.slice(F.coalesce("base", F.array().cast(based.schema["base"].dataType)), 1, F.col("head")))
    based = based.withColumn("kept", F.size("base")).withColumn("length", F.col("kept") + F.greatest(F.lit(0), F.col("n") - F.col("head")))
    sum_at = lambda turns_, n, k: F.when(n > 0, F.try_element_at(turns_, n.cast("int"))[f"sum_{k}"]).otherwise(0)
    plan = based.select(
        "conv_id", "head", "kept", "length",
        *[sum_at(F.col("base"), F.col("kept"), k).alias(f"base_{k}") for k in "ab"],
        *[sum_at(F.col("first"), F.col("head"), k).alias(f"skip_{k}") for k in "ab"],
    )

    def composed(k: str, b: int, total: Column) -> Column:
        # Own turns move up by the turns that the base falls short of the head.
        shift = F.col("head") - F.col("kept")
        inverse = pow(b, PRIME - 2, PRIME)
        factor = F.element_at(F.array(*[F.lit(pow(inverse, s, PRIME)) for s in range(max_head + 1)]), (shift + 1).cast("int"))
        return (F.col(f"base_{k}") + factor.cast("long") * F.pmod(total - F.col(f"skip_{k}"), F.lit(PRIME))) % PRIME

    both = lambda a, b: a * (1 << 31) + b
    last = ["ref_a", "ref_b", "words"]
    sums = [F.col(f"sum_{k}") for k in "ab"]
    earlier = [F.pmod(F.col(f"sum_{k}") - F.col(f"term_{k}"), F.lit(PRIME)) for k in "ab"]
    tails = own.join(plan, "conv_id").where(F.col("i") > F.col("head")).select(
        "conv_id", (F.col("i") - F.col("head") + F.col("kept")).alias("depth"),
        *[both(*[composed(k, b, t) for k, b, t in zip("ab", bases, of, strict=True)]).alias(name)
          for name, of in (("fingerprint", sums), ("parent", earlier))],
        *last, "length",
    )
    heads = based.select("conv_id", "length", F.inline("base")).select(
        "conv_id", F.col("i").alias("depth"), both(*sums).alias("fingerprint"), both(*earlier).alias("parent"), *last, "length"
    )
    none = F.lit(0).cast("long")
    roots = based.select("conv_id", none.alias("depth"), none.alias("fingerprint"), none.alias("parent"), *[none.alias(c) for c in last], "length")
    return tails.unionByName(heads).unionByName(roots)


def grouped_ids(ends: DataFrame) -> DataFrame:
    """(depth, fingerprint, ends_sha256) from conversations and the nodes where they end.

    The ids of a node are joined in chunks first; one task then hashes a node's chunks in
    turn, without ever holding them all.
    """
    node = ["depth", "fingerprint"]
    chunk = F.shiftright(F.col("place") - 1, IDS_PER_CHUNK.bit_length() - 1).alias("chunk")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = placed(ends.select(*node, "conv_id"), node, [F.asc("conv_id")]).groupBy(*node, chunk).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, now, state = [*node, "ends_sha256"], None, None
        for batch in batches:
            done = []
            for depth, fingerprint, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (depth, fingerprint) == now:
                    state.update(b"," + text.encode())
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = (depth, fingerprint), hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*now, state.hexdigest())], names=names)

    dealt = chunks.repartition(*node).sortWithinPartitions(*node, "chunk")
    return dealt.select(*node, "ids").mapInArrow(digest, "depth long, fingerprint long, ends_sha256 string")


def prefix_trie(turns: DataFrame, base_id: Column, head: Column, max_head: int) -> DataFrame:
    """One row per node of the tree of rebuilt conversations.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Each conversation
    is rebuilt from the first ``head`` turns (at most ``max_head``) of ``base_id`` and its own
    turns after as many. Null turns come first; turns with the same number stand in the order
    of their references; repeated rows are turns of their own; a null role or text is empty.
    Rows without a conv_id belong to no conversation. An empty table has no node.

    A node is named by its smallest conversation. That conversation owns it, and then all
    nodes below it on its own path too; so a node's subtree adds up from what it owns there
    and from the whole paths owned by its other members.
    """
    stored = written(stored_turns(turns), "stored-turns")
    node = ["depth", "fingerprint"]
    for bases in BASES:
        rows = written(prefixes(stored, base_id, head, max_head, bases), "prefixes")
        kinds = ("parent", "ref_a", "ref_b")
        nodes = rows.groupBy(*node).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"), F.max("words").alias("words"),
            *[F.min(c).alias(c) for c in kinds], *[F.max(c).alias(f"{c}_") for c in kinds],
        )
        nodes = written(nodes, "nodes")
        if nodes.where(" or ".join(f"{c} <> {c}_" for c in kinds)).isEmpty():
            break
    else:
        raise RuntimeError("different beginnings kept the same fingerprint with every base")
    nodes = nodes.select(
        *node, "conv_id", "n_convs", F.col("parent").alias("parent"), (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    passed = rows.select("conv_id", *node).join(owners, "conv_id").where("depth < top").groupBy(*node).agg(
        F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves")
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = grouped_ids(rows.where("depth = length"))
    totals = running_totals(nodes, "conv_id", "depth", ["saved", "leaf"], backwards=True)
    found = totals.join(passed, node, "left").join(children, node, "left").join(ends, node, "left").join(parents, ["depth", "parent"], "left")
    sum_of = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        sum_of("leaf", "more_leaves")("n_leaves"), sum_of("saved", "more_saved")("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def forked_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of conversations that each continue the first one of their twenty.

    How many turns a conversation takes over, 0 to 3, follows from a checksum of its id.
    """
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    conv = F.col("conv_id")
    return prefix_trie(turns, conv - conv % 20, F.crc32(conv.cast("string")) % 4, 3)
