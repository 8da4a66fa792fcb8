"""Join texts whose sets of word runs are similar, and give each text the class it is linked to.

The measure is the Jaccard similarity of the sets of ``size`` consecutive words. The join is exact and has three steps.

1. *Candidates.* Texts with the same set become one node. A set's tokens are dealt into buckets, one more than two
   linked sets can differ by, so linked sets agree in a whole bucket. Nodes that agree in a bucket meet in its list.
2. *Groups.* Each list is led by its most widely shared node. All nodes of the lists that one node leads form its group;
   each is compared with the leader, which links most copies with one comparison each.
3. *Token-group matrix.* A node that isn't linked to its leader may still be linked to another member. Groups are cut into
   blocks; a block keeps the union of its members' tokens, which bounds the overlap that a node can have with any of them.
   Only blocks that the bound lets through are opened and compared member by member.

Tokens travel only for nodes that can be linked. Each node has a row of parity bits: tokens are dealt into cells, and a
cell's bit tells whether it holds an odd number of them. Where two nodes' bits differ, a token is in one set only, so the
number of such cells bounds the overlap from above.

Two linked nodes share a list, so both are in its leader's group: either both are linked to the leader, or one of them
is compared with the whole group. No link is lost, and the links within a group of copies aren't expanded.

Defined cases: texts without words have an empty set and are linked with nothing; with fewer words than ``size``, the
whole sequence is the only token; rows that repeat an id each get a result; tokens and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.batches import map_batches, map_texts
from costweave.llm.columns import broadcast_if_small, text_key
from costweave.llm.components import connected_components
from costweave.llm.hashing import PieceHasher, mix
from costweave.session import ensure_checkpoint_dir

BLOCK_MEMBERS = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit tokens, one per run of ``size`` words."""

    def __init__(self, size: int) -> None:
        self._size, self._hasher = size, PieceHasher()

    def __call__(self, text: str | None) -> np.ndarray:
        data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[data], [True]])))
        words = self._hasher.pieces(self._hasher.sums(data), edges[::2], edges[1::2])
        if not len(words):
            return words
        size = min(self._size, len(words))
        tokens = words[: len(words) - size + 1]
        for i in range(1, size):
            tokens = tokens * _STEP + words[i : len(words) - size + 1 + i]
        return np.unique(mix(tokens))


def set_key(tokens: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(mix(mix(tokens + _STEP).sum(keepdims=True)).view(np.int64)[0])


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """One bit for each of 2 to 4 cells per token, at least 64: whether the cell holds an odd number of tokens."""
    cells = 1 << max(6, (2 * len(tokens) - 1).bit_length())
    held = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little")


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity bits (in the last axis) for ``size`` bytes of cells."""
    while bits.shape[-1] > size:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def most_overlap(bits: np.ndarray, count: int, others: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """The largest overlap that a set can have with others, from their parity bits and sizes."""
    size = min(bits.shape[-1], others.shape[-1])
    apart = np.bitwise_count(folded(bits, size) ^ folded(others, size)).sum(axis=-1, dtype=np.int64)
    return np.minimum((count + counts - apart) // 2, np.minimum(count, counts))


class Buckets:
    """Deals sets into buckets such that sets with at least ``percent`` similarity agree in one."""

    def __init__(self, percent: int) -> None:
        self._percent, self._sizes = percent, [1]
        while self._sizes[-1] < 1 << 40:
            self._sizes.append(max(self._sizes[-1] + 1, math.ceil(self._sizes[-1] * max(100 / percent, 1.3))))

    def _spare(self, buckets: int, tokens: float) -> int:
        """Buckets to add because some stay empty, and agreeing in an empty one says nothing."""
        return math.ceil(2 * buckets * math.exp(-tokens / buckets)) + 1

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        """The hashes of a set's buckets, for its own class of sizes and, if linked sets can be there, the next."""
        n = len(tokens)
        own = int(np.searchsorted(self._sizes, n, side="right")) - 1
        found = []
        for level in (own, own + 1):
            if level > own and n * 100 < self._sizes[level] * self._percent:
                break
            least, most = self._sizes[level] * self._percent / 100, self._sizes[level + 1] - 1
            apart = 2 * most * (100 - self._percent) // (100 + self._percent)
            spare = self._spare(apart + 1, least) if apart else 0
            count = apart + 1 + spare
            place = ((tokens >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
            low = np.bincount(place, (tokens & np.uint64(0xFFFFFFFF)).astype(np.float64), count).astype(np.uint64)
            high = np.bincount(place, (tokens >> np.uint64(32)).astype(np.float64), count).astype(np.uint64)
            filled = np.bincount(place, minlength=count) > 0
            salt = np.arange(count, dtype=np.uint64) * _STEP + np.uint64(level)
            keys = mix(mix(low + (high << np.uint64(32))) + salt)
            found.append(keys[filled] if count - filled.sum() <= spare else keys)
        return np.concatenate(found).view(np.int64)


def set_table(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, node, parity`` of every document.

    ``node`` stands for its set; it and the parity bits are null if the set is empty.
    """

    def make():
        shingle = Shingler(size)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle(t) for t in batch.column("text").to_pylist()]
            counts, nodes = [len(s) for s in sets], [set_key(s) if len(s) else None for s in sets]
            parity = [parity_bits(s).tobytes() if len(s) else None for s in sets]
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(parity, pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "parity"],
            )

        return apply

    columns = "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, parity binary"
    return map_texts(_texts(docs, doc_id, text), "text", make, columns)


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text")
    )


def shared_buckets(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``bucket, node`` for buckets that at least two different sets agree in."""

    def make():
        shingle, buckets, seen = Shingler(size), Buckets(percent), set()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            keys, nodes = [], []
            for body in batch.column("text").to_pylist():
                tokens = shingle(body)
                if len(tokens) and (node := set_key(tokens)) not in seen:
                    seen.add(node)
                    keys.append(buckets(tokens))
                    nodes.append(np.full(len(keys[-1]), node))
            if not keys:
                return None
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["bucket", "node"]
            )

        return apply

    def shared(batches):
        held, joined = np.zeros((2, 0), np.int64), False
        for batch in batches:
            rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            rows = np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.concatenate([[joined], same]) | np.concatenate([same, [False]])
            held, joined = rows[:, -1:], bool(keep[-1])
            done = rows[:, :-1][:, keep[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(done[0]), pa.array(done[1])], names=["bucket", "node"])
        if joined:
            yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["bucket", "node"])

    found = map_texts(docs.select(F.col(text).alias("text")), "text", make, "bucket bigint, node bigint")
    return map_batches(found.repartition("bucket").sortWithinPartitions("bucket", "node"), shared, found.schema)


def token_sets(docs: DataFrame, doc_id: str, text: str, size: int, table: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, tokens`` for the given nodes, from one document of each."""
    one = table.join(nodes, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
    one = one.select("node", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key")).checkpoint()
    one = broadcast_if_small(one)
    texts = _texts(docs, doc_id, text)
    chosen = texts.join(one, texts["doc_id"].eqNullSafe(one["_id"]) & (texts["text_key"] == one["_key"]))

    def make():
        shingle = Shingler(size)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens = [shingle(t).tobytes() for t in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(tokens, pa.binary())], names=["node", "tokens"])

        return apply

    return map_texts(chosen.select("node", "text"), "text", make, "node bigint, tokens binary").dropDuplicates(["node"])


def similar(overlap: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with this overlap are linked."""
    return 100 * overlap >= percent * (a + b - overlap)


def bound_with_leaders(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """``node, leader, near`` for each pair: whether sizes and parity bits allow a link."""

    def bound(batches):
        for batch in batches:
            near = []
            columns = ("parity", "n_shingles", "_parity", "_n_shingles")
            for a, n, b, m in zip(*(batch.column(c).to_pylist() for c in columns)):
                overlap = most_overlap(np.frombuffer(a, np.uint8), n, np.frombuffer(b, np.uint8), m)
                near.append(bool(similar(overlap, n, m, percent)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("leader"), pa.array(near, pa.bool_())], names=["node", "leader", "near"]
            )

    leaders = marks.select(
        F.col("node").alias("leader"), F.col("parity").alias("_parity"), F.col("n_shingles").alias("_n_shingles")
    )
    both = pairs.join(marks, "node").join(leaders, "leader")
    return map_batches(both, bound, "node bigint, leader bigint, near boolean")


def compare_with_leaders(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, leader, linked`` for each pair."""

    def compare(batches):
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("tokens").to_pylist(), batch.column("_tokens").to_pylist()):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                linked.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("leader"), pa.array(linked, pa.bool_())], names=["node", "leader", "linked"]
            )

    leaders = sets.select(F.col("node").alias("leader"), F.col("tokens").alias("_tokens"))
    both = pairs.join(sets, "node").join(leaders, "leader")
    return map_batches(both, compare, "node bigint, leader bigint, linked boolean")


def searches(compared: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Who has to be compared with whom, beside the leaders: ``leader, block, part, node, linked, asks``.

    Nodes that aren't linked to their leader ask every block of its group's members. Rows of nodes that sizes and parity
    bits keep from being linked with anybody on the other side are left out. A node that is alone with its leader has
    nobody else to be compared with.
    """
    loose = compared.where(~F.col("linked"))
    sizes = compared.groupBy("leader").agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("linked")).alias("_loose"))
    sizes = sizes.where("_loose > 0 and _n > 1").select(
        "leader",
        F.ceil(F.col("_n") / BLOCK_MEMBERS).cast("int").alias("_blocks"),
        F.ceil(F.col("_loose") / BLOCK_MEMBERS).cast("int").alias("_parts"),
    )

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    members = compared.join(sizes, "leader").select(
        "leader", "node", "linked", F.lit(False).alias("asks"), dealt("_blocks").alias("block"), every("_parts").alias("part")
    )
    asking = loose.join(sizes, "leader").select(
        "leader", "node", "linked", F.lit(True).alias("asks"), every("_blocks").alias("block"), dealt("_parts").alias("part")
    )

    def able(rows: pd.DataFrame) -> pd.DataFrame:
        held, asks = np.flatnonzero(~rows["asks"]), np.flatnonzero(rows["asks"])
        nodes, counts = rows["node"].to_numpy(), rows["n_shingles"].to_numpy()
        bits = [np.frombuffer(p, np.uint8) for p in rows["parity"]]
        lengths, keep = np.array([len(b) for b in bits], int), np.zeros(len(rows), bool)
        for length in np.unique(lengths[held]):
            some = held[lengths[held] == length]
            table = np.stack([bits[i] for i in some])
            for i in asks:
                if not similar(np.minimum(counts[i], counts[some]), counts[i], counts[some], percent).any():
                    continue
                near = similar(most_overlap(bits[i], counts[i], table, counts[some]), counts[i], counts[some], percent)
                near &= nodes[some] != nodes[i]
                keep[some[near]] = True
                keep[i] |= near.any()
        return rows.loc[keep, ["leader", "block", "part", "node", "linked", "asks"]]

    return (
        members.unionByName(asking)
        .join(marks, "node")
        .groupBy("leader", "block", "part")
        .applyInPandas(able, "leader bigint, block int, part int, node bigint, linked boolean, asks boolean")
    )


def open_groups(asked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` found by the searches, enough to connect all that are linked."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node", "asks"])
        held, asks = rows[~rows["asks"]], rows[rows["asks"]]
        links: list[tuple[int, int]] = []
        if len(held) and len(asks):
            nodes, joined = held["node"].to_numpy(), held["linked"].to_numpy()
            tokens = [np.frombuffer(t, np.uint64) for t in held["tokens"]]
            sizes = np.array([len(t) for t in tokens])
            union, place, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(nodes)), sizes)
            for node, raw in zip(asks["node"], asks["tokens"]):
                own = np.frombuffer(raw, np.uint64)
                at = np.minimum(np.searchsorted(union, own), len(union) - 1)
                at = at[union[at] == own]
                most = int((counts[at] > int(node in nodes)).sum())
                if not similar(most, len(own), max(int(sizes.min()), most), percent):
                    continue
                mine = np.zeros(len(union))
                mine[at] = 1
                near = similar(np.bincount(owner, mine[place], len(nodes)), len(own), sizes, percent) & (nodes != node)
                one_joined = np.flatnonzero(near & joined)[:1]
                links += [(node, other) for other in nodes[np.concatenate([one_joined, np.flatnonzero(near & ~joined)])]]
        return pd.DataFrame(spanning(links), columns=["a", "b"], dtype="int64")

    return asked.join(sets, "node").groupBy("leader", "block", "part").applyInPandas(search, "a bigint, b bigint")


def spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The links without those between nodes that earlier ones connect already."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    kept = []
    for a, b in links:
        x, y = top(a), top(b)
        if x != y:
            above[x] = y
            kept.append((a, b))
    return kept


def similarity_links(docs: DataFrame, table: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between nodes that connect every two linked sets."""
    shared = shared_buckets(docs, text, size, percent).checkpoint()
    reach = shared.groupBy("node").agg(F.count(F.lit(1)).alias("_reach"))
    leaders = (
        shared.join(reach, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("_reach", "node")).alias("_top"))
        .select("bucket", F.col("_top.node").alias("leader"))
    )
    pairs = shared.join(leaders, "bucket").where("node != leader").select("node", "leader").distinct()
    marks = table.join(reach, "node", "left_semi").select("node", "n_shingles", "parity").dropDuplicates(["node"]).checkpoint()
    bounded = bound_with_leaders(pairs, marks, percent).checkpoint()
    near = bounded.where("near").select("node", "leader")
    ends = near.select("node").union(near.select("leader")).distinct()
    far = bounded.where("not near").select("node", "leader", F.lit(False).alias("linked"))
    compared = compare_with_leaders(near, token_sets(docs, doc_id, text, size, table, ends).checkpoint(), percent)
    compared = compared.unionByName(far).checkpoint()
    direct = compared.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    asked = searches(compared, marks, percent).checkpoint()
    sets = token_sets(docs, doc_id, text, size, table, asked.select("node").distinct())
    return direct.unionByName(open_groups(asked, sets, percent))


def similarity_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, component`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included. ``component`` tells classes apart
    even where ids are null or repeated; it is null for an empty set.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    table = set_table(docs, doc_id, text, size).checkpoint()
    classes = connected_components(similarity_links(docs, table, doc_id, text, size, percent))
    firsts = table.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("_first"))
    placed = firsts.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    smallest = placed.groupBy("component").agg(F.min("_first").alias("_smallest"))
    named = placed.join(smallest, "component").select("node", "component", "_smallest")
    return table.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"), "component"
    )
