from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from clickcart.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_ids_are_the_library_s(model, library):
    table = pieces.WordTable(model, most=20)  # small enough to start anew all the time

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.text(alphabet=" ab\n\t▁é漢😀\0.12　theing", max_size=30), max_size=4))
    def check(texts):
        assert [ids.tolist() for ids in table.encode(texts)] == [library.encode(t) for t in texts]

    check()


def test_round_trip_over_odd_rows(documents, model, library):
    texts = ["plain words", "  led  by spaces ", "", None, "line\nbreak", "word " * 20_000, "plain words"]
    rows = (documents([(i, t) for i, t in enumerate(texts)])
            .select("doc_id", pieces.encoded(model).alias("ids"))
            .select("doc_id", "ids", pieces.decoded(model, "ids").alias("back")).orderBy("doc_id").collect())
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.back for r in rows] == [t or "" for t in texts]
    assert documents([]).select(pieces.encoded(model)).count() == 0
