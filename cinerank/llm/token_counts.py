"""Token counts of documents from flat token files, by a search for the end id.

A flat token file holds ids of one width end to end, each document followed by the end
id, and no offsets. Tasks search blocks of the files; running totals over the blocks then
tell where each block starts, how many documents ended before it and where its first
document began, so a document may run over any number of blocks and files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.tables import written
from cinerank.llm.tokens import encode_column, tokenizer_path
from cinerank.operators.common import bounded_broadcast
from cinerank.session import run_folder

#: ``<|endoftext|>`` of word_bpe_49k.json, which no text is encoded to.
END_OF_TEXT = 49407
BLOCK_IDS = 4 << 20
PIECES_PER_FILE = 16
MAX_BROADCAST_BLOCKS = 5_000_000


def write_flat_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_type: str = "<u2", text_column: str = "text") -> None:
    """Encode every text, null as an empty one, and write the ids as flat files to ``folder``.

    Documents keep the order of ``docs``; sort it first where positions are to follow a
    column. Texts are not shuffled. An id that ``id_type`` cannot hold raises an error, and so does a
    text that holds ``end_id``, as its count would be wrong.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in at_.slices(batches, "text", 2 << 20):
            ids, _ = encode_column(tokenizer, piece.column("text"), end_id, specials_as_text=True)
            if ids.max() > np.iinfo(id_type).max:
                raise OverflowError(f"token id {ids.max()} does not fit {id_type}")
            if np.count_nonzero(ids == end_id) != piece.num_rows:
                raise ValueError(f"end id {end_id} stands for text in this tokenizer")
            yield pa.RecordBatch.from_arrays([pa.array([ids[:-1].astype(id_type).tobytes()], pa.binary())], names=["ids"])

    pieces = docs.select(docs[text_column].alias("text")).mapInArrow(run, "ids binary")
    # The text writer copies bytes as they are and ends each row with the separator: here the end id.
    end = np.array([end_id], id_type).tobytes().decode("latin-1")
    options = {"lineSep": end, "encoding": "ISO-8859-1", "compression": "none", "maxRecordsPerFile": PIECES_PER_FILE}
    pieces.select(F.col("ids").cast("string")).write.options(**options).text(folder)


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_type: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """(position, start, n_tokens) of each document in the flat files of ``folder``.

    Files are read as one run of ids in the order of their names, numbers in names by
    value. ``position`` counts documents from 0, ``start`` all ids before the document, and
    ``n_tokens`` includes the end id. Ids after the last end id are a document as well. A
    file holds at most 2 GB.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                ids = np.frombuffer(content.as_buffer(), id_type)
                for block, a in enumerate(range(0, len(ids), block_ids)):
                    ends = np.flatnonzero(ids[a : a + block_ids] == end_id) + 1
                    columns = [pa.array([path.as_py()]), pa.array([block]), pa.array([min(block_ids, len(ids) - a)]), pa.array([ends], pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "block", "n_ids", "ends"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                before, position, opened, left = (batch.column(c)[i].as_py() for c in ("before", "position", "opened", "left"))
                cuts = np.concatenate([[opened], batch.column("ends")[i].values.to_numpy() + before])
                if left is not None and left > cuts[-1]:
                    cuts = np.append(cuts, left)
                columns = [position + np.arange(len(cuts) - 1), cuts[:-1], np.diff(cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["position", "start", "n_tokens"])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    blocks = written(files.mapInArrow(search, "path string, block long, n_ids long, ends array<long>"), "token-ends")
    by_value = F.regexp_replace(F.regexp_replace("path", r"(\d+)", "000000000000$1"), r"\d*(\d{12})", "$1")
    totals = blocks.select("path", "block", by_value.alias("name"), "n_ids", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last"))
    order = W.orderBy("name", "block")
    totals = totals.withColumn("after", F.sum("n_ids").over(order)).withColumn("before", F.col("after") - F.col("n_ids"))
    opened = F.max(F.col("before") + F.col("last")).over(order.rowsBetween(W.unboundedPreceding, -1))
    starts = totals.select(
        "path",
        "block",
        "before",
        (F.sum("n_ends").over(order) - F.col("n_ends")).alias("position"),
        F.coalesce(opened, F.lit(0)).alias("opened"),
        F.when(F.lead("block").over(order).isNull(), F.col("after")).alias("left"),
    )
    return blocks.join(bounded_broadcast(starts, MAX_BROADCAST_BLOCKS), ["path", "block"]).mapInArrow(measure, "position long, start long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens there."""
    folder = run_folder(spark, "flat-tokens")
    write_flat_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"), END_OF_TEXT)
    return count_tokens(spark, folder, END_OF_TEXT)
