import re
from collections import Counter

import pytest

from starmart.llm.mixing import mix_sources
from starmart.llm.quality import learn_quality, quality_score
from starmart.llm.quality_rules import judge_texts
from starmart.llm.surrogates import replace_personal_data
from starmart.llm.url_filters import UrlRule, confirmed_rules, judge_urls, mine_rules
from starmart.llm.web_archives import read_archives, write_archives


def test_mix_meets_every_target(spark):
    rows = [(i, "w " * (i % 7 + i % 4), f"s{i % 4}" if i % 4 else None) for i in range(400)] + [(None, None, "s1"), (5, "a b", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    by = {}
    for r in got:
        size, target, taken = by.get(r.source_size, (0, 0, 0))
        by[r.source_size] = size + r.size, r.target, taken + r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert len(got) == 402 and sum(t for _, t, _ in by.values()) == pytest.approx(1.5 * sum(by))
    assert all(size == of and taken == int(target + 1e-9) for of, (size, target, taken) in by.items())
    assert Counter(got) == Counter(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_quality_tells_junk_on_held_out_texts(spark):
    good = "The quiet river runs past old houses, and people walk there {} in the evening."
    rows = [(i, " ".join([good.format(i + k) for k in range(4)]), 1) for i in range(0, 200, 2)]
    rows += [(i, "### $$$ BUY {} ### ".format(i) * 20, 0) for i in range(1, 200, 2)]
    docs = spark.createDataFrame([*rows, (None, None, 0), (-1, "", 0)], "doc_id long, text string, quality int")
    model = learn_quality(docs.drop("quality"), docs.filter("doc_id between 0 and 99"))
    scored = docs.withColumn("score", quality_score(docs["text"], model)).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored if r.doc_id is not None and r.doc_id >= 100)
    assert all(0 <= r.score <= 1 for r in scored)


def test_rule_counts_equal_plain_loops(spark):
    texts = ["", None, "a b c a b c x", "a a a a a", "# one\n\n# one\n two | three\n# one", "é " * 60, "v w x y z " * 20, "p q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in judge_texts(docs, docs.filter("doc_id = 5")).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words)) and r.n_repeat_words == len(inside)
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and (not r.kept or not r.base_failed)


def test_listed_rules_and_mined_ones(spark):
    urls = [None, "no scheme", "HTTP://A.Example.COM/en/1?x", "http://www.example.com/en/1", "http://b.com", "http://b.com/#x"]
    urls += ["http://c.net/es/2", "http://notnet/es/2"] + ["http://shop.net/ads/buy"] * 30 + ["http://shop.org/ads/buy"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]
    rules += [UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/ads/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow") and got[4] == ("b.com", "", None, "allow")
    assert got[5][2] == "com/" and got[6][2:] == ("net/es/", "block") and got[7][2] is None
    assert got[38] == ("shop.org", "/ads/buy", None, "block")


def test_long_equal_addresses_are_mined_quickly_and_odd_rows_are_judged(spark):
    long = "/".join(f"part{chr(97 + k)}" for k in range(25))
    rows = [(1, f"http://shop.net/ads/{long}", "x", "y")] * 50 + [(2, f"http://shop.org/ads/{long}", "x", "y"), (None, None, "x", "y")]
    rows += [(3, "http://far.org/" + "a/" * 50_000, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    rules = [UrlRule("block", "net", "/ads/")]
    got = judge_urls(pages, rules).collect()
    assert Counter((r.page_id, r.verdict) for r in got) == {(1, "block"): 50, (2, "block"): 1, (None, "allow"): 1, (3, "allow"): 1}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_mined_rules_must_hold_outside_their_main_host(spark):
    rows = [("big.net", "block")] * 95 + [("a.net", "allow"), ("b.net", "allow")]
    labelled = spark.createDataFrame([(["path:buy", f"host:{h}"], v, h) for h, v in rows], "tokens array<string>, verdict string, host string")
    mined = mine_rules(labelled, 0.02, 0.9)
    found = {tuple(r.tokens) for r in mined.collect()}
    kept = {tuple(r.tokens) for r in confirmed_rules(mined, labelled, 0.9).collect()}
    # Most pages with this path are blocked, but only on one host.
    assert ("path:buy",) in found and kept == found - {("path:buy",)} and ("host:big.net",) in kept


def test_surrogates_keep_identity_and_format(spark):
    # All personal data here is made up for the test.
    text = "Mrs. Smith and Mr. Stone: ann.lee@mail.example, ANN.LEE@MAIL.EXAMPLE, +1 (222) 333-4444, 10.1.2.3"
    rows = [(1, text), (2, "call +1 222 333 4444"), (3, "nothing here"), (4, None), (None, text), (5, "")]
    got = [tuple(r) for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    new = {i: t for i, t, _ in got}
    assert len(got) == 6 and new[3] == "nothing here" and new[4] is None and new[None] == new[1]
    for old in ("Smith", "Stone", "ann.lee", "333-4444", "10.1.2.3"):
        assert old not in new[1]
    low, up = re.findall(r"\S+@[\w.]+", new[1])
    assert up == low.upper() and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1])
    assert re.sub(r"\D", "", new[2]) == re.sub(r"\D", "", re.search(r"\+1 [^,]*", new[1])[0])


def test_secrets_are_replaced_whole(spark):
    # All secrets here are made up for the test.
    long, signed = "k3Yz" * 5000, "eyJhbGciOi.eyJzdWIiOi~x.c2lnbmF0dXJl%3D=="
    rows = [(1, f"secret: {long} end"), (2, f"token = {signed}"), (3, f"See token={signed}. Then go on.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert len(new[1]) == len(rows[0][1]) and new[1].endswith(" end") and "k3yz" not in new[1].lower()
    assert not any(part in new[2].lower() for part in ("eyjh", "eyjz", "c2ln"))
    assert new[3] == f"See token={new[2].removeprefix('token = ')}. Then go on."


def test_names_are_replaced_with_all_their_parts(spark):
    # All names and addresses here are made up for the test.
    texts = [
        "Mr. John Smith met Mr. Smith. He left.", "Mrs Anna Lee-Jones, Mrs. Jones", "Mr. J. R. Smith and Mr. O'Hara's dog",
        "Herr Dr. Ludwig van Bergen", "Mr. Smith Mr. Stone", "Mr. Smith John.Doe@mail.example", "MR. JOHN SMITH", "Г-н Пётр Орлов",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    new = [got[i].text for i in range(len(texts))]
    first, last, alone = re.fullmatch(r"Mr\. (\w+) (\w+) met Mr\. (\w+)\. He left\.", new[0]).groups()
    assert last == alone != first and new[6] == f"MR. {first} {last}".upper()
    double, single = re.fullmatch(r"Mrs \w+ \w+-(\w+), Mrs\. (\w+)", new[1]).groups()
    assert double == single and re.fullmatch(rf"Mr\. \w\. \w\. {last} and Mr\. \w+'s dog", new[2])
    assert re.fullmatch(r"Herr Dr\. \w+ \w+ \w+", new[3]) and re.fullmatch(rf"Mr\. {last} Mr\. \w+", new[4])
    old = "John|Smith|Anna|Lee|Jones|Hara|Ludwig|Bergen|Stone|Doe|Пётр|Орлов"
    assert not any(re.search(rf"\b(?:{old})\b", text) for text in new)
    assert [got[i].n_replaced for i in range(len(texts))] == [2, 2, 2, 1, 2, 2, 1, 1]


def test_plain_phone_numbers_are_replaced(spark):
    # All numbers here are made up for the test.
    phones = ["555-123-4567", "(555) 123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "Room 12 555-123-4567 2 beds"]
    longer = ["9555-123-4567", "555-123-45678", "12-555-123-4567", "555-123-4567-89", "12 555 123 4567 8"]
    docs = spark.createDataFrame(list(enumerate(phones + longer)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(docs, "k").collect()}
    new = [got[i].text for i in range(len(got))]
    digits = re.sub(r"\D", "", new[0])
    assert digits != "5551234567" and all(re.sub(r"\D", "", x) == digits for x in new[:4])
    assert [re.sub(r"\d", "0", x) for x in new[:5]] == [re.sub(r"\d", "0", x) for x in phones[:5]]
    assert "123-4567" not in new[4] and re.fullmatch(r"Room 12 \d{3}-\d{3}-\d{4} 2 beds", new[5]) and digits[3:6] in new[5]
    assert new[6:] == longer and all(got[i].n_replaced == 1 for i in range(6))


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a/\n é", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"))
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: r.record_type for i, r in got.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert got[1].refers_to == "urn:page:2" and got[1].payload is None and got[1].payload_digest == got[2].payload_digest
    assert bytes(got[5].payload).decode() == rows[4][2] and got[3].payload_bytes == 0


def test_archives_keep_pages_without_an_id_and_different_pages_of_one_id(spark, tmp_path):
    rows = [(None, "u", "alone"), (None, "u", "alone"), (None, "u", "shared"), (1, "u", "shared"), (1, "u", "own"), (2, "u", "shared")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = read_archives(spark, str(tmp_path / "a")).collect()
    full = sorted(bytes(r.payload).decode() for r in got if r.record_type == "response")
    assert full == ["alone", "alone", "own", "shared"] and len({r.record_id for r in got}) == 5
    assert [r.refers_to for r in got if r.record_type == "revisit"] == ["urn:page:2"] * 2


def test_archives_have_a_size_limit_and_read_in_linear_time(spark, tmp_path):
    pages = spark.range(3000, numPartitions=1).selectExpr("id page_id", "'u' url", "repeat(sha2(cast(id as string), 512), 20) html")
    write_archives(pages, str(tmp_path / "a"), archive_bytes=100_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").glob("part-*")]
    assert len(sizes) > 3 and max(sizes) < 2_000_000
    got = read_archives(spark, str(tmp_path / "a"))
    assert got.count() == 3000 == got.select("payload_digest").distinct().count()
    assert read_archives(spark, str(tmp_path / "a")).filter("payload_bytes != 2560").isEmpty()


def test_short_addresses_get_longer_surrogates(spark):
    # All addresses, names and secrets here are made up for the test.
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"{a}@{b}.com" for a in letters[:20] for b in letters[:20]] + ["x" * 90 + "@mail.example", "password: hunter2", "token=***"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    assert len(set(new.values())) == len(texts) and not set(new.values()) & set(texts)
    assert "xxx" not in new[400] and re.fullmatch(r"password: \w{7,}", new[401])


def test_surnames_are_replaced_without_their_title(spark):
    # All names here are made up for the test.
    texts = ["Mr. Smith left. Smith paid; Smithson and smith did not.", "Mrs. Smith", "Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    first, again = re.fullmatch(r"Mr\. (\w+) left\. (\w+) paid; Smithson and smith did not\.", new[0]).groups()
    assert first == again != "Smith" and new[1] == f"Mrs. {first}" and new[2] == "Smith"
    assert replace_personal_data(docs.limit(0), "k").count() == 0
