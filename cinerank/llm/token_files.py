"""Token files: whole texts as compressed ids in document order, and the way back.

A file is a Parquet table of chunks. A chunk lists its documents (id, number of tokens)
and holds their ids end to end in the format of ``id_codec``. Chunks follow each other by
``part`` and ``chunk``, documents by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.id_codec import decode_ids, encode_ids
from cinerank.llm.tokens import encode_column, tokenizer_path
from cinerank.operators.common import bounded_broadcast
from cinerank.session import run_folder

CHUNK_IDS = 4 << 20
MAX_BROADCAST_CHUNKS = 5_000_000
CHUNKS = "part int, chunk int, n_ids long, doc_ids array<long>, sizes array<long>, payload binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, null as an empty one, add ``end_id`` and write to ``folder``.

    Rows without an id come first; rows that share one follow each other by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            keys, sizes = ([x for h in held for x in h[k]] for k in (0, 1))
            columns = [[part], [chunk], [len(ids)], [keys], [sizes], [encode_ids(ids)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[f.split()[0] for f in CHUNKS.split(", ")])

        for piece in at_.slices(batches, "text", 2 << 20):
            ids, at = encode_column(tokenizer, piece.column("text"), end_id)
            held.append((piece.column("id").to_pylist(), np.diff(at).tolist(), ids))
            if sum(len(h[2]) for h in held) >= CHUNK_IDS:
                yield flush()
                held, chunk = [], chunk + 1
        if held:
            yield flush()

    narrow = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    narrow.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, CHUNKS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document; ``start`` counts all ids before it,
    ``ids`` are little-endian unsigned 32-bit integers. Damaged blocks raise an error."""
    chunks = spark.read.schema(CHUNKS).parquet(folder)
    before = F.sum("n_ids").over(W.orderBy("part", "chunk")) - F.col("n_ids")
    starts = bounded_broadcast(chunks.select("part", "chunk", before.alias("before")), MAX_BROADCAST_CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = decode_ids(batch.column("payload")[i].as_buffer().to_pybytes()).astype("<u4")
                sizes = batch.column("sizes")[i].values.to_numpy()
                at = np.concatenate([[0], np.cumsum(sizes)])
                for a in range(0, len(sizes), 1000):
                    b = min(a + 1000, len(sizes))
                    texts = [ids[x:y].tobytes() for x, y in zip(at[a:b].tolist(), at[a + 1 : b + 1].tolist(), strict=True)]
                    columns = [batch.column("doc_ids")[i].values[a:b], pa.array(at[a:b] + batch.column("before")[i].as_py()), pa.array(sizes[a:b]), pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return chunks.join(starts, ["part", "chunk"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, and describe each document as read back."""
    folder = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
