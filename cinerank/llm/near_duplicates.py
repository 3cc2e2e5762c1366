"""Near duplicates: MinHash bands find candidates, sequential tests prune them, and full
shingle sets confirm them.

Documents with equal shingle sets form one class, which one of them stands for. Bands of
each representative's signature are its buckets. In every bucket the members are first
compared with the bucket's smallest id only; the links found join most of a large group
of copies. Then only members of one bucket that are still in different components are
compared, so no link between components is lost. In a large bucket that happens inside
tasks of bounded size, which give back links only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.components import components
from cinerank.llm.tables import written


@dataclass(frozen=True)
class NearDuplicateOptions:
    """``percent``: least similarity of a link, as intersection over union of the sets of
    ``shingle`` successive words. A pair is dropped once the chance that it reaches this
    falls under ``miss``, by ``step`` more hashes at a time. Members of buckets of more than
    ``large_bucket`` are compared in blocks of about ``block`` documents."""

    shingle: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5
    step: int = 30
    miss: float = 1e-6
    large_bucket: int = 24
    block: int = 4000

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, A-Z folded to a-z, and where each text's begin.

    A text with fewer words than ``width`` has its whole word sequence as its one shingle.
    """
    data, at = at_.text_view(texts)
    words, first = at_.word_hashes(data, at, lower=True)
    counts = np.diff(first)
    few = np.flatnonzero((counts > 0) & (counts < width))
    shingles, starts = at_.shingle_hashes(words, first, width)
    if len(few):
        whole = np.array([int(np.bitwise_xor.reduce(at_.mix(words[first[i] : first[i + 1]] + np.arange(counts[i], dtype=np.uint64) * np.uint64(7)))) for i in few], np.uint64)
        shingles = np.insert(shingles, starts[few], whole)
        starts = starts + np.concatenate([[0], np.cumsum((counts > 0) & (counts < width))])
    _, again = at_.repeats(shingles, starts)
    return shingles[~again], np.concatenate([[0], np.cumsum(~again)])[starts]


@cache
def _multipliers(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return rng.integers(0, 2**32, hashes, dtype=np.uint32), rng.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(shingles: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """Two bytes per hash of the smallest shingle under each of ``hashes`` orders; a row
    per text that has shingles."""
    flips, factors = _multipliers(hashes)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    begin = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(begin), hashes), np.uint16)
    for k in range(hashes if len(begin) else 0):
        out[:, k] = np.minimum.reduceat((short ^ flips[k]) * factors[k], begin) & np.uint32(0xFFFF)
    return out


@cache
def least_matches(options: NearDuplicateOptions) -> dict[int, int]:
    """For each number of hashes seen, the fewest matches that leave a chance of at least
    ``miss`` for the wanted similarity, when all similarities are equally likely at first."""
    x = (np.arange(20_000) + 0.5) / 20_000
    limits = {}
    for n in range(options.step, options.hashes + 1, options.step):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            weight = np.exp(log - log.max())
            if weight[x >= options.percent / 100].sum() >= options.miss * weight.sum():
                limits[n] = m
                break
    return limits


def _signatures(docs: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """id, number of shingles, a fingerprint of the set and its MinHash signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text", 1 << 20):
            shingles, starts = shingle_sets(part.column("text"), options.shingle)
            sizes = np.diff(starts)
            begin, full = starts[:-1][sizes > 0], sizes > 0
            sums = np.zeros((2, len(sizes)), np.uint64)
            signature = np.full(len(sizes), None, object)
            if len(begin):
                sums[0, full], sums[1, full] = np.add.reduceat(shingles, begin), np.add.reduceat(at_.mix(shingles), begin)
                signature[full] = [row.tobytes() for row in minhashes(shingles, starts, options.hashes)]
            columns = [part.column("id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.array(signature, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "shingles", "sum_a", "sum_b", "signature"])

    return docs.mapInArrow(run, "id long, shingles long, sum_a long, sum_b long, signature binary")


def _likely(pairs: DataFrame, sets: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """The pairs (a, b) whose signatures leave a chance of the wanted similarity."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"n_{c}"), F.col("signature").alias(f"s_{c}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    possible = 100 * F.least("n_a", "n_b") >= options.percent * F.greatest("n_a", "n_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = least_matches(options)
        for batch in batches:
            a, b = (np.frombuffer(at_.text_view(batch.column(c))[0], np.uint16).reshape(-1, options.hashes) for c in ("s_a", "s_b"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, least in limits.items():
                seen = slice(n - options.step, n)
                matches[left] += (a[left, seen] == b[left, seen]).sum(1)
                left = left[matches[left] >= least]
            yield batch.select(["a", "b"]).take(pa.array(left))

    return joined.where(possible).select("a", "b", "s_a", "s_b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have the wanted similarity."""
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"t_{c}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for half in at_.slices(batches, "t_a") for x in at_.slices(iter([half]), "t_b")):
            (a, at_a), (b, at_b) = (shingle_sets(part.column(c), options.shingle) for c in ("t_a", "t_b"))
            rows = np.concatenate([at_.row_of(at_a), at_.row_of(at_b)])
            order = np.argsort(rows, kind="stable")
            starts = at_a + at_b
            twice, _ = at_.repeats(np.concatenate([a, b])[order], starts)
            common = at_.row_sums(twice, starts) // 2
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= options.percent * (np.diff(starts) - common)))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "t_a", "t_b").mapInArrow(run, "a long, b long")


def block_links(ids: np.ndarray, components: np.ndarray, shingles: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the components of one block of documents, from their full sets.

    Every document outside the largest component meets all others.
    """
    names, sizes = np.unique(components, return_counts=True)
    distinct, number = np.unique(shingles, return_inverse=True)
    held, counts, links = np.zeros(len(distinct), bool), np.diff(starts), []
    for i in np.flatnonzero(components != names[sizes.argmax()]):
        own = number[starts[i] : starts[i + 1]]
        held[own] = True
        common = at_.row_sums(held[number], starts)
        held[own] = False
        near = (100 * common >= percent * (counts + counts[i] - common)) & (components != components[i])
        links += [(int(ids[i]), int(j)) for j in ids[near]]
    return links


def _large_bucket_links(members: DataFrame, texts: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """Links (a, b) between components in large buckets (bucket, id, component, size).

    A bucket is dealt into blocks, and each pair of blocks is one group.
    """

    def run(group: pa.Table) -> pa.Table:
        shingles, starts = shingle_sets(group.column("text").combine_chunks(), options.shingle)
        found = block_links(group.column("id").to_numpy(), group.column("component").to_numpy(), shingles, starts, options.percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    blocks = F.ceil(F.col("size") / options.block).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component")
    return dealt.join(texts, "id").groupBy("bucket", "i", "j").applyInArrow(run, "a long, b long").distinct()


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """One row per input row: its id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links, the row's own included, and
    ``kept`` marks the row with that id. A text without words, or null, has no shingles
    and no links. Rows that share an id count as one document with several texts. A row
    without an id stands alone: no component, kept. Other columns are not read; an empty
    table gives no rows.
    """
    docs = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    sets = written(_signatures(docs, options), "shingle-sets")
    same = ["shingles", "sum_a", "sum_b"]
    linked = sets.where(F.col("id").isNotNull() & (F.col("shingles") > 0))
    classes = written(linked.groupBy(*same).agg(F.min("id").alias("id")), "classes")
    chosen = written(linked.join(classes, [*same, "id"], "left_semi").select("id", "shingles", "signature"), "signatures")

    width = 2 * options.rows
    keys = F.transform(F.sequence(F.lit(0), F.lit(options.bands - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))
    buckets = chosen.select("id", F.explode(keys).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = written(buckets.join(shared, "bucket").select("bucket", "id", "first"), "buckets")
    texts = written(docs.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    pairs = members.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = written(_confirmed(written(_likely(pairs, chosen, options), "likely"), texts, options), "links")
    group = components(links)

    placed = members.join(group.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high")
    placed = written(placed.join(mixed.select("bucket", "size"), "bucket"), "open-buckets")
    small = placed.where(F.col("size") <= options.large_bucket)
    a, b = small.alias("a"), small.alias("b")
    across = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") < F.col("b.component")))
    across = across.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _confirmed(written(_likely(across, chosen, options), "likely"), texts, options)
    more = written(more.union(_large_bucket_links(placed.where(F.col("size") > options.large_bucket), texts, options)), "links")
    if not more.isEmpty():
        group = components(group.toDF("a", "b").union(more))

    smallest = classes.withColumnRenamed("id", "first").join(group.withColumnRenamed("node", "first"), "first", "left")
    smallest = smallest.select(*same, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sets.drop("signature")
        .join(smallest, same, "left")
        .select(F.col("id").alias(id_column), F.col("shingles").alias("n_shingles"), component.alias("component_id"), (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """``docs`` with one document of each group, all columns as they are.

    Where ids are null or repeat, a document is an id with its text: different texts under
    one id are judged each on their own, and of equal rows one stays.
    """
    name = id_column
    if not docs.groupBy(id_column).count().where(F.col("count") > 1).union(docs.where(F.col(id_column).isNull()).select(id_column, F.lit(1)).limit(1)).isEmpty():
        name = "name of text"
        docs = docs.withColumn(name, F.xxhash64(id_column, text_column))
    groups = written(duplicate_groups(docs, name, text_column, options), "duplicate-groups")
    out = docs.join(groups.where(~F.col("kept")).select(name).distinct(), name, "left_anti").select(docs.columns)
    return out if name == id_column else out.dropDuplicates([name]).drop(name)


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents, by sets of two successive words."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), options=NearDuplicateOptions(shingle=2))
