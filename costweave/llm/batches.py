"""Feeding texts to Python in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts of about this many bytes are handled at a time, so that a task's memory doesn't depend on text lengths.
SLICE_BYTES = 4 << 20


#: What this Python worker keeps for its next tasks, and what the present task asked for.
_kept: dict[str, tuple[str, object]] = {}
_asked: set[str] = set()


def kept_in_worker(name: str, source: str, make: Callable[[str], object]) -> object:
    """``make(source)``, kept as long as the worker's tasks ask for it; the first text task that doesn't frees it."""
    _asked.add(name)
    source_and_value = _kept.get(name)
    if source_and_value is None or source_and_value[0] != source:
        source_and_value = _kept[name] = source, make(source)
    return source_and_value[1]


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of at most ``SLICE_BYTES``; by default only their number is limited."""
    bound = spark.conf.get(_BATCH_BYTES, None)
    if bound is None or not bound.isdigit() or int(bound) > SLICE_BYTES:
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES))


def free_memory() -> None:
    """Give memory that this Python worker no longer uses back to the system; idle workers would hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(
    df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow`` with batches of bounded size, after which each task frees its memory."""

    def run_and_free(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        free_memory()

    bound_batches(df.sparkSession)
    return df.mapInArrow(run_and_free, schema)


def with_longs(df: DataFrame, *names: str) -> StructType:
    """The schema of ``df`` and further 64-bit integer columns."""
    return StructType([*df.schema.fields, *(StructField(n, LongType()) for n in names)])


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``SLICE_BYTES``; a longer single text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def map_texts(
    df: DataFrame, text: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str
) -> DataFrame:
    """Apply a function to slices of ``df``; ``make`` runs once per task and returns that function."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _asked.clear()
        apply = make()
        for name in _kept.keys() - _asked:
            del _kept[name]
        for batch in batches:
            for part in slices(batch, text):
                out = apply(part)
                if out is not None:
                    yield out

    return map_batches(df, run, schema)
