import os
import random

import numpy as np
import pytest
import tiktoken

from starmart.llm.byte_pairs import PATTERN, decode_ids, encode_texts, read_ranks
from starmart.llm.piece_counts import count_pieces

ODD = ["a", "B", "é", "ß", "1", "²", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'re", "$", "|", "漢", "\U0001f600", "\r\n", "\x00"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    rows = [(i, "".join(rnd.choice(ODD) for _ in range(rnd.randrange(40))), i) for i in range(500)]
    rows += [(-1, None, 0), (None, "x y", 0), (None, "x y", 0), (-2, "long " * 50_000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, block long").repartition(3)


def test_ids_equal_the_tokenizer_and_decode_to_the_text(docs, rank_file):
    with open(rank_file, "rb") as file:
        ranks = read_ranks(file.read())
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_ids(encode_texts(docs, rank_file, decode=True), rank_file, to="again").collect()
    assert len(rows) == 504
    for r in rows:
        expected = whole.encode_ordinary(texts[r.doc_id])
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.n_tokens == len(expected)
        assert bytes(r.decoded) == bytes(r.again) == texts[r.doc_id].encode()
    assert encode_texts(docs.limit(0), rank_file).count() == 0


def test_piece_counts_equal_greedy_matching(docs, rank_file):
    with open(rank_file, "rb") as file:
        tokens = set(read_ranks(file.read()))
    longest = max(map(len, tokens))

    def greedy(word: bytes) -> int:
        word, pieces = b" " + word, 0
        while word:
            word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in tokens) :]
            pieces += 1
        return pieces

    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for r in count_pieces(docs, rank_file).collect():
        words = texts[r.doc_id].split()
        assert (r.n_words, r.n_pieces) == (len(words), sum(map(greedy, words)))
