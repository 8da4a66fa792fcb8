"""Pack token sequences of any length into windows of a fixed capacity with little padding.

Minimum bin slack: each window starts with the longest piece left, and a subset-sum over the remaining lengths picks the
pieces that fill it closest to capacity. Reachable sums are the bits of one integer, so adding a length is a shift; the
sums before each step are kept, and walking back through them gives how many pieces of each length were used.

Only the number of pieces of each length matters, so the plan is made from a histogram with at most ``capacity`` rows.
A filling is repeated for as long as its lengths last, so the plan's size doesn't grow with the data. Pieces find
their window by length and by their rank among pieces of that length; ranks come from counts per partition, so pieces of
one frequent length are never gathered in one task.

Defined cases: a null text has just the end id; documents longer than the capacity are cut into full windows and a
rest; rows that repeat an id are packed as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.batches import map_batches, map_texts, with_longs
from costweave.llm.word_tokens import shared_encoder
from costweave.session import ensure_checkpoint_dir

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
_RANK_BITS = 44


class Filling(NamedTuple):
    """How many pieces of each length fill one window, and for how many windows."""

    used: dict[int, int]
    windows: int


def padding(total: int, capacity: int) -> int:
    """Padding of a window with ``total`` tokens; a power of two isn't padded."""
    return 0 if total & (total - 1) == 0 else capacity - total


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The pieces, the longest one included, that leave the least padding in one window."""
    longest = max(counts)
    sums, steps = 1 << longest, []
    mask = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        size = 1
        while left > 0 and not sums >> capacity & 1:
            many = min(size, left)
            steps.append((length, many, sums))
            sums |= sums << (length * many) & mask
            left -= many
            size *= 2
        if sums >> capacity & 1:
            break
    reached = [t for t in {sums.bit_length() - 1, *(1 << i for i in range(capacity.bit_length()))} if sums >> t & 1]
    total = min(reached, key=lambda t: (padding(t, capacity), -t))
    used = {longest: 1}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + many
            total -= length * many
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that use every piece of a histogram of lengths exactly once."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        used = fill_window(left, capacity)
        windows = min(left[length] // n for length, n in used.items())
        plan.append(Filling(used, windows))
        for length, n in used.items():
            left[length] -= n * windows
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every ``length`` must be from 1 to ``capacity``."""
    ensure_checkpoint_dir(pieces.sparkSession)
    names = pieces.columns

    def rank(batches):
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            order = np.argsort(sizes, kind="stable")
            runs = sizes[order]
            first = np.searchsorted(runs, runs)
            ranks = np.empty(len(sizes), dtype=np.int64)
            ranks[order] = np.arange(len(sizes)) - first + seen[runs]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks)], names=[*batch.schema.names, "_rank"])

    tagged = pieces.withColumn("_part", F.spark_partition_id())
    ranked = map_batches(tagged, rank, with_longs(tagged, "_rank")).checkpoint()
    counts = ranked.groupBy("_part", length).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", length, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    plan = plan_windows({r[0]: r[1] for r in counts.groupBy(length).agg(F.sum("_n")).collect()}, capacity)

    rows, taken, sequence = [], dict.fromkeys(range(capacity + 1), 0), 0
    for used, windows in plan:
        place = 0
        for size, n in used.items():
            rows.append(((size << _RANK_BITS) + taken[size], n, sequence, place))
            taken[size] += n * windows
            place += size * n
        sequence += windows
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)

    def assign(batches):
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            keys = (sizes << _RANK_BITS) + batch.column("_rank").to_numpy() + batch.column("_before").to_numpy()
            first, n, base, place = table[np.searchsorted(table[:, 0], keys, side="right") - 1].T
            window, slot = np.divmod(keys - first, n)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(base + window), pa.array(place + slot * sizes)], names=[*names, "sequence_id", "offset"]
            )

    placed = ranked.join(offsets, ["_part", length])
    return map_batches(placed, assign, with_longs(pieces, "sequence_id", "offset"))


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's ids, ``end_id`` last, cut every ``capacity`` ids: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder = shared_encoder(source.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc, body in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoder.encode(body), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

        return apply

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", make, _PIECES)
