"""Every operator on null, empty, repeated and oddly named rows, and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from spikewatch.llm import (
    decontamination,
    license_scan,
    line_dedup,
    packing,
    quality_rules,
    repeated_passages,
    simhash_dedup,
    site_quality,
    toxicity,
    url_reputation,
)

# Invented prose for the tests.
LONG = " ".join(f"word{i % 997} of" for i in range(30_000))
ROWS = [
    (1, "a line that is long enough to be judged by itself\nshort", "s", "en", "x"),
    (2, "a line that is long enough to be judged by itself\nother", "s", "en", "x"),
    (2, "a line that is long enough to be judged by itself\nother", "s", "en", "x"),
    (3, None, None, None, None),
    (4, "", "s", None, "x"),
    (5, " \n\t\n ", None, "en", "x"),
    (None, "no id here", "s", "en", "x"),
    (6, LONG, "s", "en", "x"),
]
#: Columns named like those that operators make for themselves.
SCHEMA = "doc_id bigint, text string, source string, lang string, fingerprint string"

PER_ROW = {
    "licences": license_scan.scan_licenses,
    "rules": quality_rules.judge_quality,
    "near duplicates": simhash_dedup.near_duplicates,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.ToxicityModel({"bad": 4.0}, frozenset(["bad"]), 2.0, 3.0, -5.0)),
    "sites": lambda d: site_quality.judge_sites(d, site_quality.train_quality(d, labels(d)), "source", "lang"),
}
TOKENS = os.environ["TOKENIZER_DIR"]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", PER_ROW)
def test_each_row_gets_a_row(name, odd_rows, no_rows):
    assert PER_ROW[name](odd_rows).count() == len(ROWS)
    assert PER_ROW[name](no_rows).count() == 0


def test_packing_keeps_every_token_once(odd_rows, no_rows):
    blocks = packing.pack_documents(odd_rows, TOKENS).toPandas()
    assert (blocks["doc_id"] == 2).sum() == 2
    assert blocks.loc[blocks["doc_id"] == 3, "length"].tolist() == [1]
    filled = blocks.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert filled.sum().max() <= 2048
    assert (filled.cumsum() - blocks["length"] == blocks["offset"]).all()
    long = blocks[blocks["doc_id"] == 6]
    assert long["length"].sum() == long["doc_tokens"].iloc[0]
    assert packing.pack_documents(no_rows, TOKENS).count() == 0


def test_repeated_lines_leave_the_first(odd_rows, no_rows):
    kept = {(r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(odd_rows).collect()}
    assert (1, ROWS[0][1]) in kept and (2, "other") in kept
    assert {(3, None), (4, ""), (None, "no id here"), (6, LONG)} <= kept
    assert line_dedup.drop_repeated_lines(odd_rows).columns == odd_rows.columns
    assert line_dedup.drop_repeated_lines(no_rows).count() == 0


def test_short_lines_are_judged_too(spark):
    rows = [(1, "Menu\nA.\nAll rights reserved."), (2, "A.\nB.\nAll right reserved.\n\nMenu"), (3, "B.\nImprint")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["line_no"], r["kept_doc_id"], r["kept_line_no"]) for r in found) == [
        (2, 0, 1, 1), (2, 2, 1, 2), (2, 4, 1, 0), (3, 0, 2, 1)]


def test_lines_far_from_the_first_of_their_chain_repeat_each_other(spark):
    first = "abcdefghij klmnopqrst uvwxyz abcdefghij klmnopqrst"
    second, third = first.replace("cd", "CD", 1), first.replace("cd", "CD", 1).replace("mn", "MN", 1)
    rows = list(enumerate([first, second, third, third.replace("x", "X")], 1))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(2, 1), (4, 3)}


def test_near_copies_leave_the_first(spark):
    # Made-up copies: 1 and 2 are equal, 3 is another text, 4 and 5 have no words.
    text = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(2, text), (1, text), (3, text[::-1]), (5, None), (4, " ")], "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in simhash_dedup.keep_one_each(docs).collect()) == [1, 3, 4]


def test_leaks_survive_edits_and_spare_the_rest(spark, odd_rows):
    item = " ".join(f"token{i}" for i in range(30))
    edited = item.replace("token7 ", "").replace("token20", "changed")
    items = spark.createDataFrame([(9, item), (9, item), (8, None), (None, "x"), (7, "")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"before {edited.upper()}, after"), (2, item[:100])], "doc_id bigint, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found] == [(1, 9, 1, 2)]
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()] == [2]
    assert decontamination.find_leaks(odd_rows, items.limit(0)).count() == 0


def test_leaks_that_lost_words_at_the_end_of_a_text():
    words = [f"token{i}" for i in range(30)]
    index = decontamination.index_items([(9, " ".join(words))], 0.8)
    for lost in ([4], [29], [3, 11, 12, 20]):
        left = " ".join(w for i, w in enumerate(words) if i not in lost)
        texts = [left, f"some words before {left}", left, " ".join(words[:20]), ""]
        hit = (9, 30 - len(lost), len(lost))
        found = [[(item, size, edits) for item, _, size, edits in hits] for hits in decontamination.find_items(texts, index)]
        assert found == [[hit], [hit], [hit], [], []]


def test_repeated_passage_inside_other_text(spark, odd_rows, no_rows):
    passage = " ".join(f"Shared{i}," for i in range(55))
    rows = [(i, f"{' '.join(f'own{i}x{k}' for k in range(40))} {passage} tail{i}") for i in (1, 2, 3)]
    docs = spark.createDataFrame([*rows, (4, "é\n" + " ".join(f"clean{k}" for k in range(90)))], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs)
    texts = dict(rows)
    assert {(r["doc_id"], r["first_doc_id"]) for r in found.collect()} == {(2, 1), (3, 1)}
    for r in found.collect():
        assert texts[r["doc_id"]][r["start"] : r["end"]] in passage
    left = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(docs, found).collect()}
    assert left[1] == texts[1] and "Shared27" not in left[2] and "own2x5" in left[2]
    assert repeated_passages.repeated_passages(no_rows).count() == 0
    assert {r["doc_id"] for r in repeated_passages.repeated_passages(odd_rows).collect()} <= {6}


def test_repeated_passage_with_other_line_breaks(spark):
    words = [f"shared{i}" for i in range(200)]
    rows = [(n, "\n".join(" ".join(words[i : i + n]) for i in range(0, 200, n))) for n in (7, 11)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["first_doc_id"], r["start"], r["end"], r["n_words"]) for r in found] == [
        (11, 7, 0, len(rows[1][1]), 200)]


def test_units_of_passages_are_stored_and_joined_once(spark, monkeypatch):
    names = []
    monkeypatch.setattr(repeated_passages, "stored", lambda df, name: names.append(name) or df)
    passage = " ".join(f"shared{i}" for i in range(60))
    least, most = -(2**63), 2**63 - 1
    docs = spark.createDataFrame([(most, passage), (least, f"{passage} own {passage}")], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["first_doc_id"], r["start"] > 0) for r in found.collect()) == [
        (least, least, True), (most, least, False)]
    assert names == ["text-units"]


def test_repeated_passage_beside_a_dotted_capital_i(spark):
    passage = " ".join(f"Shared{i}" for i in range(60))
    rows = [(1, passage.lower()), (2, f"\u0130stanbul {passage}")]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["first_doc_id"], r["end"]) for r in found] == [(2, 1, len(rows[1][1]))]
    assert all(len(chr(c).replace("\u0130", "i").lower()) == 1 for c in range(0x110000))


def test_page_verdicts(spark):
    link = '<a class="b" href="{}">x</a>'
    pages = spark.createDataFrame(
        [
            (1, "http://A.example.net/en/1?x", None),
            (2, "https://shop.net#top", ""),
            (3, "https://shop.net/p", link.format("http://free.example.com/")),
            (4, "http://partner.example.com/q", link.format("//shop.net/p")),
            (5, "http://free.example.com/", link.format("/own")),
            (6, None, None),
            (7, "http://x.org/fr/", link.format("http://free.example.com/a")),
        ],
        "page_id bigint, url string, html string",
    )
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_pages(pages).collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("shop.net", "", None, "block")
    assert found[3] == ("shop.net", "/p", "net/", "block")
    assert found[4][2:] == (None, "block")
    assert found[5][2:] == (None, "allow")
    assert found[6] == ("", "", None, "allow")
    assert found[7][2:] == ("org/fr/", "allow")
    assert url_reputation.judge_pages(pages.limit(0)).count() == 0


#: Columns named like those that the removers add for themselves.
CLASHING = "doc_id bigint, text string, row string, gone string, left string, id string, own string, copy string, _verdict string"


def clashing(spark, rows):
    return spark.createDataFrame([(*r, *"abcdefg") for r in rows], CLASHING)


def test_lines_that_say_something_else_stay(spark):
    # Made-up lines: short answers, prices and a chain whose ends have little in common.
    chain = ["the quick brown fox jumps over the lazy dog", "the quick brown fax jumps over the hazy dog",
             "the quick brawn fax jumps aver the hazy dog", "the quack brawn fax jumps aver the hazy dig"]
    rows = [(1, "Answer: 41"), (2, "Answer: 57"), (3, "Answer: 23"), (4, "the large box has a price of 95 EUR"),
            (5, "the large box has a price of 10 EUR"), (6, chain[0]), (7, chain[1]), (8, chain[2]), (9, chain[3])]
    docs = clashing(spark, rows)
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_rows_with_one_id_are_judged_by_their_own_text(spark):
    shared, unique = (" ".join(f"{w}{i}" for i in range(300)) for w in "ab")
    docs = clashing(spark, [(1, shared), (2, shared), (2, unique), (3, "x y"), (3, "x y"), (None, shared), (None, "z"), (None, None)])
    kept = simhash_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == sorted(
        [(1, shared), (2, unique), (3, "x y"), (0, "z"), (0, "")])
    lines = {(r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert {(1, shared), (2, unique), (3, "x y"), (None, shared)} <= lines and (2, shared) not in lines


def test_a_path_rule_leaves_the_rest_of_its_host(spark):
    urls = ["http://example.com/de/a", "http://example.com/en/a", "http://blog.example.com/b"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    assert [r["verdict"] for r in url_reputation.judge_pages(pages).orderBy("page_id").collect()] == ["block", "allow", "allow"]
