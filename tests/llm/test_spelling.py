import random
import re
from collections import Counter

from starmart.llm.spelling import count_words, near_words, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_near_words_equal_comparing_all(spark):
    rnd = random.Random(6)
    # Made-up words over few letters, so that runs and shared halves are common; some are longer than the trie is deep.
    words = {"".join(rnd.choice("aabé") for _ in range(rnd.choice([1, 2, 5, 6, 7, 11, 12, 13]))) for _ in range(700)}
    base = ["".join(rnd.choice("ab") for _ in range(12)) for _ in range(20)]
    words |= {w[:i] + c + w[i + k :] for w in base for i in range(13) for c in ("", "a", "ß") for k in (0, 1)} | {"", "a" * 3000, "a" * 3001}
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    table = spark.createDataFrame([(w,) for w in [*words, None, "a"]], "word string").repartition(3)
    found = [(r.word, r.near) for r in near_words(table, longest=12).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert near_words(table.limit(0)).count() == 0


def test_forms_and_roots_equal_brute_force(spark):
    counts = {"generally": 5000, "generaly": 300, "generlly": 300, "genraly": 20, "genrly": 2, "gxnrly": 2, "another": 7, "anothér": 7}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        expected[word] = [form if form and counts[form] >= 10 * n else None, len(near)]
    for word in counts:
        root = word
        while expected[root][0]:
            root = expected[root][0]
        expected[word].append(root)
    found = spelling_forms(rows).collect()
    assert {r.word: [r.form, r.n_near, r.root] for r in found} == expected
    assert all(r.form_n == counts.get(r.form) and r.n == counts[r.word] for r in found)
    assert expected["genrly"][2] == "generally"
    assert spelling_forms(rows.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Straße ÀÉÎ×÷ÿ x1Abcdefg,abcdefg", None, "", "ABCDEFG ÀÉÎ×÷ÿ àéî×÷ÿ", "hundred hundred-Hundred", "hundred hundred-Hundred"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word long")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 2}
    assert {r.word: r.n for r in count_words(docs, min_length=6).collect()} == expected
