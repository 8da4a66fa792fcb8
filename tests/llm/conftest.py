import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
# Python workers import the library from here, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCS = "doc_id bigint, text string, words int, _text string, score double"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (or id and text pairs), with extra columns whose names could clash with inner ones."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(*row, 7, "x", None) for row in rows], DOCS).repartition(3)

    return make
