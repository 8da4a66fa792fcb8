"""The stages of the corpus pipeline on documents whose ids are repeated or null."""

import random
from collections import Counter

import corpus_pipeline


def test_one_of_near_duplicates_stays_whatever_their_ids(spark, make_docs):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5))
    docs = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, b + " end"), (5, c), (5, d), (7, e), (7, e + " end")]
    docs += [(8, None), (8, None), (9, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, make_docs(docs), "")
    assert kept.columns == make_docs(docs).columns
    found = Counter((r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert found == Counter([(1, a), (None, b), (5, c), (5, d), (7, e), (8, ""), (9, "")])


def _passage(rng, words=60):
    """A text of invented words."""
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def test_stages_keep_columns_and_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    tested, fresh, line = _passage(rng, 30), _passage(rng), "a line that two documents have"
    schema = "doc_id bigint, text string, n_chars bigint, _named string, _lettered int, n_dropped int, _quality double, _lines int"
    rows = [(1, f"{line}\n{fresh}"), (2, f"{line}\nnew"), (3, tested), (4, None), (5, ""), (None, fresh), (2, "same id")]
    docs = spark.createDataFrame([(*r, 7, "x", 1, 2, 0.5, 3) for r in rows], schema)
    spark.createDataFrame([(1, tested)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    extra = ("x", 1, 2, 0.5, 3)

    lines = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    got = {(r.doc_id, r.text, r.n_chars) for r in lines.collect()}
    assert (2, "new", 3) in got and (4, None, 7) in got and (1, f"{line}\n{fresh}", 7) in got
    assert lines.columns == docs.columns and all(tuple(r)[3:] == extra for r in lines.collect())

    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert Counter(r.text for r in clean.collect()) == Counter(t for _, t in rows if t != tested)
    # Nothing is known about quality without labels, so no text reaches the limit.
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).columns == docs.columns

    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert len(packed) == len(rows) and sorted(r.length for r in packed)[:2] == [1, 1]
    none = docs.where("false")
    stages = [stage for name, stage in corpus_pipeline.STAGES]
    assert all(stage(spark, none, str(tmp_path)).count() == 0 for stage in stages)
