"""Token-id files: ids in document order, stored as compressed byte planes.

Ids are cut into blocks of a fixed size. A block's 32-bit ids are transposed, so that all lowest bytes come first, then
all second bytes and so on; the upper planes are nearly constant and the lower ones compress better alone. Each plane
is compressed with zstandard by itself.

A file's rows are segments of whole documents: the blocks, and an index of the segment's place, its documents and their
lengths. So any segment can be read on its own, and a reader looking for some ids opens only the segments whose id range
holds them. The files are written through Spark's Parquet writer, so they can be in any store and a lost task leaves
nothing behind.

Defined cases: a null text has just the end id; documents without id come first; rows that repeat an id follow each
other; an empty table gives an empty file set; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costweave.llm.batches import map_texts
from costweave.llm.word_tokens import shared_encoder

BLOCK_IDS = 1 << 15
_SEGMENT = """part int, at bigint, first_doc bigint, last_doc bigint, n_ids bigint,
doc_ids array<bigint>, doc_lengths array<bigint>, blocks array<array<binary>>"""
_DOCUMENT = "part int, at bigint, doc_id bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """One block of ids as four compressed byte planes, lowest byte first."""
    packer = zstandard.ZstdCompressor(level=level)
    return [packer.compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one block."""
    opener = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(opener.decompress(p), np.uint8) for p in planes], axis=1).ravel().view("<u4")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = (
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )

    def make():
        encoder, at = shared_encoder(source.value), 0

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal at
            ids = [np.append(encoder.encode(t), np.uint32(end_id)) for t in batch.column("text").to_pylist()]
            row = {
                "part": batch.column("part")[0].as_py(),
                "at": at,
                "first_doc": batch.column("doc_id")[0].as_py(),
                "last_doc": batch.column("doc_id")[-1].as_py(),
                "n_ids": sum(map(len, ids)),
                "doc_ids": batch.column("doc_id").to_pylist(),
                "doc_lengths": list(map(len, ids)),
            }
            run = np.concatenate(ids)
            row["blocks"] = [to_planes(run[i : i + block_ids]) for i in range(0, len(run), block_ids)]
            at += row["n_ids"]
            return pa.RecordBatch.from_pylist([row], schema=segment_schema)

        return apply

    segment_schema = pa.schema(
        [("part", pa.int32())]
        + [(n, pa.int64()) for n in ("at", "first_doc", "last_doc", "n_ids")]
        + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "doc_lengths")]
        + [("blocks", pa.list_(pa.list_(pa.binary())))]
    )
    map_texts(ordered, "text", make, _SEGMENT).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        segments.groupBy("part")
        .agg(F.sum("n_ids").alias("_n"))
        .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    )

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([from_planes(b) for b in row["blocks"]])
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["at"], pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["doc_lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["part", "at", "doc_id", "n_tokens", "ids"],
                )

    return (
        segments.select("part", "at", "doc_ids", "doc_lengths", "blocks")
        .mapInArrow(documents, _DOCUMENT)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("at") + F.col("_base")).alias("start"), "n_tokens", "ids")
    )
