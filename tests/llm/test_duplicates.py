import hashlib
import random
import re
from collections import Counter, defaultdict

from starmart.llm.components import connected_components
from starmart.llm.exact_duplicates import exact_duplicates
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.queries import exact_duplicate_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def family_texts(seed: int) -> list[str | None]:
    """Texts made up for the test: families of edited copies around the threshold, and odd ones."""
    rnd = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one one", "a b", "a  b"]
    for _ in range(6):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([12, 40, 90]))]
        for _ in range(14):
            copy = [w if rnd.random() > 0.07 else f"x{rnd.randrange(99)}" for w in base]
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 3
    return texts


def brute_components(texts: list[str | None]) -> list[int]:
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_equal_brute_force(spark):
    texts = family_texts(5)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    rows = {r.doc_id: r for r in near_duplicates(docs, width=2).collect()}
    label = brute_components(texts)
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert all(rows[i].kept == (label[i] == i) for i in rows)
    assert [rows[i].n_shingles for i in range(8)] == [0, 0, 0, 1, 1, 1, 1, 1]


def test_near_duplicates_without_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == {(None, None, True): 2, (3, 3, True): 2}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 140)}


def test_exact_duplicates_equal_grouping(spark):
    texts = ["a b", "a \n b", "A b", None, "", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + "1", " a b", "a\x0bb"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "a b")], "doc_id long, text string")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, g[0], len(g), i == g[0]) for g in groups.values() for i in g} | {(None, None, 1, True)}
    found = exact_duplicates(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == 11
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_every_row_keeps_its_own_digest(spark, tmp_path):
    rows = [(1, "a b"), (1, "b a"), (None, "a b"), (None, "b a"), (2, "c"), (2, "c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter((r.doc_id, r.text_sha256) for r in exact_duplicate_documents(spark, str(tmp_path)).collect())
    assert got == Counter((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
