"""Held-out accuracy of the trained models, plain versions of their scores, and their defined cases."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from costweave.llm import article_text, language_id, queries, quality_vote
from costweave.llm.labelled_pages import labelled_pages
from costweave.llm.page_blocks import page_blocks


def test_languages_of_held_out_documents(spark, data_dir):
    stated = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, f"{data_dir}/sf0.01").join(stated, "doc_id").where("held_out").collect()
    right = sum(r.lang_pred == r.lang for r in rows)
    assert right >= 0.97 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark, make_docs):
    known = spark.createDataFrame([("en", "the cat and the dog " * 9), ("fr", "le chat et le chien " * 9), (None, "x")], "lang string, text string")
    texts = ["the dog", "le chien", None, "", "12 !?"]
    found = language_id.predict_language(make_docs(texts), language_id.train(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und"]
    untrained = language_id.train(known.where("false"))
    assert {r.lang_pred for r in language_id.predict_language(make_docs(texts), untrained).collect()} == {"und"}


def test_language_with_one_short_text_is_learned(spark, make_docs):
    known = spark.createDataFrame([("en", "the cat and the dog " * 99), ("fr", "le chat et le chien")], "lang string, text string")
    model = language_id.train(known)
    assert model.languages == ["en", "fr"]
    found = language_id.predict_language(make_docs(["the dog", "le chien"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "fr"]


def plain_code_length(learned, text):
    """Bits of a text under frozen counts: an unseen symbol costs an escape and is looked up in the next shorter context."""
    fold = language_id.fold_bytes()

    def symbols(body):
        return [0, 0, 0, *(int(fold[b]) for b in body.encode())]

    after = defaultdict(Counter)
    for body in learned:
        row = symbols(body)
        for i in range(3, len(row)):
            for order in range(4):
                after[tuple(row[i - order : i])][row[i]] += 1
    row, bits = symbols(text), 0.0
    for i in range(3, len(row)):
        for order in (3, 2, 1, 0):
            seen = after.get(tuple(row[i - order : i]))
            if seen is None:
                continue
            total = seen.total() + len(seen)
            if row[i] in seen:
                bits += math.log2(total / seen[row[i]])
                break
            bits += math.log2(total / len(seen))
        else:
            bits += math.log2(language_id.SYMBOLS)
    return bits


def test_code_lengths_equal_a_plain_calculation(spark):
    learned = {"de": ["der Hund und die Katze", "das schöne Haus"], "en": ["the dog and the cat"], "ru": ["собака и кошка"]}
    rows = [(lang, text) for lang, texts in learned.items() for text in texts]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    for text in ["the cat", "die Katze ist schön", "кошка", "x", "日本 12!"]:
        bits = model.bits(language_id.fold_bytes()[np.frombuffer(text.encode(), np.uint8)])
        assert bits.tolist() == pytest.approx([plain_code_length(learned[lang], text) for lang in model.languages], rel=1e-5)


def test_votes_equal_a_plain_nearest_neighbour_search():
    rng = np.random.default_rng(4)
    terms, labels = rng.random((60, 40), np.float32), rng.integers(0, 2, 60).astype(np.float32)
    model = quality_vote.fit(terms, labels, axes=8)
    asked = rng.random((20, 40), np.float32)
    expected = []
    for row in asked:
        place = (row * model.weights) @ model.axes
        near = []
        for other, label in zip(model.vectors, labels):
            cosine = float(place @ other) / math.sqrt(float(place @ place) * float(other @ other))
            near.append((max(cosine, 1e-6) ** 8, label))
        best = sorted(near, reverse=True)[:15]
        expected.append(sum(w * label for w, label in best) / sum(w for w, _ in best))
    assert quality_vote.vote(model, asked).tolist() == pytest.approx(expected, rel=1e-3)


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = queries.document_quality(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted for r in rows if r.quality) >= 0.99 * sum(r.quality for r in rows)
    assert sum(not r.predicted for r in rows if not r.quality) >= 0.9 * sum(not r.quality for r in rows)


def test_quality_without_labels_or_text(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = make_docs([None, "", "words"])
    assert {r.score for r in quality_vote.score_quality(docs, quality_vote.train(docs, labels)).collect()} == {0.5}


def test_articles_of_unseen_pages(spark):
    model, known, wrong, blocks = article_text.train(), {}, 0, 0
    for page in labelled_pages(seed=99):
        parsed = page_blocks(page)
        kept = {id(b) for b in article_text.article_blocks(parsed, model, known)}
        wrong += sum((id(b) in kept) != b.marked for b in parsed)
        blocks += len(parsed)
    assert wrong <= 0.01 * blocks
    pages = [
        (1, '<nav><a href="/">Home</a></nav><article><h1>T</h1><p>A &amp; B<br>\n c<aside>Ad</aside><p>D</article><footer>F'),
        (2, None),
        (3, ""),
        (4, "<script>var a = '<p>x</p>'</script>"),
        (5, "<article><p>If <math><mi>x</mi></math> is <object>one</object><p>A<button>Copy<p>B<p>C</article>"),
    ]
    found = article_text.extract_articles(spark.createDataFrame(pages, "page_id int, html string"), model)
    assert [r.text for r in found.orderBy("page_id").collect()] == ["T\nA & B c\nD", "", "", "", "If x is one\nA\nB\nC"]


def test_article_blocks_are_the_best_of_all_labellings():
    rng = np.random.default_rng(6)
    blocks = page_blocks("<nav><a>Home</a></nav><article><h1>T</h1><p>Some words<p>more</article><p>© x<footer>End</footer>")
    names = sorted({f for b in blocks for f in (*b.around, *article_text.text_features(b))})
    for _ in range(50):
        model = article_text.ChainModel(dict(zip(names, rng.normal(size=len(names)).tolist())), rng.normal(size=(2, 2)))

        def total(labels):
            own = [sum(model.weights[f] for f in (*b.around, *article_text.text_features(b))) for b in blocks]
            return sum(o for o, y in zip(own, labels) if y) + sum(model.links[pair] for pair in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(blocks)), key=total)
        assert article_text.article_blocks(blocks, model, {}) == [b for b, y in zip(blocks, best) if y]


def test_what_browsers_hide_is_no_page_text():
    page = "<p>One<noscript>Please enable JavaScript</noscript> two</p><template>row</template><iframe>no frames</iframe><p>three</p>"
    assert [b.text for b in page_blocks(page)] == ["One two", "three"]
