"""Find benchmark passages inside documents.

Every item is cut into windows of consecutive words (an item shorter than a window is one window). A window can
occur in a document only if all of its words do, so one word is a sufficient prefix: the join runs on the word that
is rarest in the documents. The word's place in the window gives the only possible start in the document, the
window's length bounds it, and the words there are compared with the whole window.

The windows are broadcast in blocks of at most ``block_windows``; a larger benchmark takes more passes over the
documents, never a larger broadcast. Nothing of a document is shuffled but its matches and word count.

Defined cases: null or wordless documents have no words and no hits; null or wordless items have no windows; an item
without id marks words but isn't listed; repeated rows give one result each; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.columns import lower_ascii, text_key
from costweave.session import ensure_checkpoint_dir

_NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NON_WORD), "")


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``_window`` (id), ``_words`` of every distinct window, and ``_items``: the ids of the items that hold it."""
    n = F.size("_all")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    cut = (
        items.select(F.col(item_id).alias("_item"), words(F.col(text)).alias("_all"))
        .where(n > 0)
        .select("_item", F.explode(F.transform(starts, lambda i: F.slice("_all", i, window))).alias("_words"))
    )
    return cut.select("_item", "_words", F.sha2(F.array_join("_words", " "), 256).alias("_window")).distinct()


def _anchored(tokens: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word and that word's place; windows with a word that no document has are gone."""
    places = windows.select("_window", "_words", F.posexplode("_words").alias("_at", "_word"))
    vocabulary = F.broadcast(places.select("_word").distinct())
    seen = tokens.select(F.explode("_all").alias("_word")).join(vocabulary, "_word").groupBy("_word").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("n"), F.col("_word").alias("word"), F.col("_at").alias("at"))
    best = places.join(seen, "_word", "left").groupBy("_window").agg(
        F.min(rarity).alias("_rarest"), F.first("_words").alias("_words")
    )
    return best.where(F.col("_rarest.n") > 0).select(
        "_window", "_words", F.col("_rarest.word").alias("_word"), F.col("_rarest.at").alias("_at")
    )


def _matches(tokens: DataFrame, anchors: DataFrame) -> DataFrame:
    """Exact occurrences ``_doc, _text, _n, _from, _to, _window``, and one row without window per document."""
    end_mark = anchors.sparkSession.sql(
        "select cast(null as string) _window, cast(null as array<string>) _words, '' _word, 0 _at"
    )
    placed = tokens.select(
        "_doc", "_text", "_all", F.posexplode(F.concat("_all", F.array(F.lit("")))).alias("_pos", "_word")
    )
    start = F.col("_pos") - F.col("_at")
    size = F.size("_words")
    return (
        placed.join(F.broadcast(anchors.unionByName(end_mark)), "_word")
        .where(
            F.col("_window").isNull()
            | (
                (start >= 0)
                & (start + size <= F.size("_all"))
                & (F.slice("_all", F.greatest(start, F.lit(0)) + 1, F.greatest(size, F.lit(0))) == F.col("_words"))
            )
        )
        .select("_doc", "_text", F.size("_all").alias("_n"), "_window", start.alias("_from"), (start + size).alias("_to"))
    )


def _covered(spans: Column) -> Column:
    """How many positions a list of spans covers."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["_to"] - F.greatest(span["_from"], seen["end"]), F.lit(0))
        return F.struct((seen["n"] + fresh).alias("n"), F.greatest(seen["end"], span["_to"]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_windows: int = 100_000,
) -> DataFrame:
    """Per document: ``doc_id, text_key, n_words, n_hit`` (words inside any window) and ``item_ids`` found, sorted."""
    ensure_checkpoint_dir(docs.sparkSession)
    held = benchmark_windows(items, item_id, item_text, window).checkpoint()
    windows = held.select("_window", "_words").distinct()
    blocks = max(1, -(-windows.count() // block_windows))
    tokens = docs.select(
        F.col(doc_id).alias("_doc"), text_key(F.col(text)).alias("_text"), words(F.col(text)).alias("_all")
    )
    parts = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("_window"), F.lit(blocks)) == block)
        anchors = _anchored(tokens, own).checkpoint()
        parts.append(_matches(tokens, anchors))
    span = F.when(F.col("_window").isNotNull(), F.struct("_from", "_to"))
    found = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("_doc", "_text")
        .agg(
            F.max("_n").alias("n_words"),
            (F.count_if(F.col("_window").isNull()) / blocks).cast("int").alias("_copies"),
            F.collect_set(span).alias("_spans"),
            F.collect_set("_window").alias("_windows"),
        )
    )
    named = (
        found.where(F.size("_windows") > 0)
        .select("_doc", "_text", F.explode("_windows").alias("_window"))
        .join(held.select("_window", "_item"), "_window")
        .groupBy("_doc", "_text")
        .agg(F.sort_array(F.collect_set(F.col("_item").cast("string"))).alias("_ids"))
    )
    same = [F.col("f._doc").eqNullSafe(F.col("i._doc")), F.col("f._text") == F.col("i._text")]
    return (
        found.alias("f")
        .join(named.alias("i"), same, "left")
        .select(
            F.col("f._doc").alias("doc_id"),
            F.col("f._text").alias("text_key"),
            F.col("n_words").cast("bigint").alias("n_words"),
            _covered(F.col("_spans")).cast("bigint").alias("n_hit"),
            F.coalesce("_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
        )
        .drop("_copy")
    )


def is_contaminated(share: int = 20) -> Column:
    """True where at least one word in ``share`` lies inside a benchmark window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
