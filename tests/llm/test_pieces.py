import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm.pieces import SPACE, PieceVocabulary, encode_pieces

ODD = ["a", "th", "e", "B", "é", "é", "1", "23", " ", "  ", "\n", "\t", "\xa0", "ﬁ", SPACE, "漢", "\U0001f600", "\r\n", "\x00", "<s>", "<0x0A>"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model_file):
    rnd = random.Random(4)
    rows = [(i, "".join(rnd.choice(ODD) for _ in range(rnd.randrange(40))), i) for i in range(600)]
    rows += [(-1, None, 0), (None, "x y", 0), (None, "x y", 0), (-2, "long " * 50_000, 0), (-3, "ab" * 40_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3)
    library = SentencePieceProcessor(model_file=model_file)
    texts = {r[0]: r[1] or "" for r in rows}
    found = encode_pieces(docs, model_file).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = library.encode(texts[r.doc_id])
        assert r.ids == expected and r.n_tokens == len(expected)
        assert r.decoded == library.decode(expected)
    assert encode_pieces(docs.limit(0), model_file).count() == 0


def test_any_ids_decode_like_the_library(model_file):
    with open(model_file, "rb") as file:
        vocabulary = PieceVocabulary(file.read())
    library = SentencePieceProcessor(model_file=model_file)
    rnd = random.Random(5)
    for _ in range(2000):
        ids = [rnd.choice([rnd.randrange(300), rnd.randrange(32_000)]) for _ in range(rnd.randrange(6))]
        assert vocabulary.decode(np.array(ids, dtype="<i4")) == library.decode(ids), ids
