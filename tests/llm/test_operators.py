"""Each corpus operator against a brute-force version on small tables with odd rows.

All texts, addresses, numbers and messages here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from palate.llm import (common_lines, decontamination, fertility, licenses, main_text, mixing, near_duplicates, quotes,
                        repeated_passages, surrogates)
from palate.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, size string"
WORDS = "amber bitter cask dry earthy floral golden hoppy inky juicy keg lager malty nutty oaky pale roasted smooth tart wheat".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def edited(text: str, seed: int, edits: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"changed{draw.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 200), prose(2, 150)
    shared = "this very line stands in ten or more of the documents here"
    made = [base, base.upper(), edited(base, 3, 3), edited(base, 4, 12), edited(base, 5, 25), other, other + " tail", None, "", " \n\t ",
            "one", "One", "two words", "aaaa " * 90, "a" * 500, "é" * 120 + "\n" + "é" * 120, prose(9, 3000) + base[:400]]
    made += [f"{shared}\n  {shared.upper()}  \n{prose(20 + i, 30)}\n\n{i}" for i in range(12)]
    return [*made, base, "a" * 500, other]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80), (5, 60)])
def test_near_duplicates_link_all_similar_pairs(docs, texts, width, percent):
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r["id"]: r for r in near_duplicates.near_duplicates(docs, width=width, percent=percent).collect()}
    assert len(got) == len(texts)
    for i, s in enumerate(sets):
        assert (got[i * 3]["n_shingles"], got[i * 3]["component_id"], got[i * 3]["kept"]) == (len(s), root[i] * 3, root[i] == i)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5), (None, 3)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        raw, covered = (text or "").encode(), set()
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at:at + 50], i) < i:
                covered.update(range(at, at + 50))
        kept = bytes(b for at, b in enumerate(raw) if at not in covered)
        want[i * 3] = (len(raw), len(covered), sum(at - 1 not in covered for at in covered), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.drop_repeated_passages(docs).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_common_lines_match_brute_force(docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    got = {r["doc_id"]: r for r in common_lines.drop_common_lines(docs).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 10]
        assert (got[i * 3]["n_lines"], got[i * 3]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert (got[i * 3]["text"] or "") == "\n".join(kept)
    assert sum(r["n_dropped"] for r in got.values()) == 24


def test_line_stage_keeps_one_copy_of_every_line(spark):
    copied, footer = "\n".join(prose(600 + i, 12) for i in range(5)), "a footer under many pages"
    rows = [(i, copied) for i in range(20, 35)] + [(i, f"{prose(i, 9)}\n{footer}") for i in range(40, 52)] + [(60, footer), (61, "")]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.line_dedup(spark, table, "").collect()}
    assert got == {20: copied, 40: f"{prose(40, 9)}\n{footer}", **{i: prose(i, 9) for i in range(41, 52)}, 61: ""}


def test_quality_measures_and_bands(spark):
    clean = [(i, prose(i, 80 + 5 * i), "en") for i in range(40)]
    odd = [(100, "外" * 400 + " x" * 60, "en"), (101, None, None), (102, "few words", "en"), (103, "same three words " * 40, "en"),
           (104, "a b\na b\n \n \na b #$", "en")]
    got = {r["id"]: r for r in fertility.judge(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")).collect()}
    assert sum(got[i]["kept"] for i in range(40)) >= 38
    assert not any(got[i]["kept"] for i, *_ in odd)
    assert (got[104]["n_words"], got[104]["word_chars"], got[104]["n_symbols"], got[104]["n_dup_lines"], got[104]["n_repeat_words"]) == (7, 8, 2, 1, 6)


def test_copies_of_one_text_do_not_narrow_the_bands(spark):
    texts = [" ".join(random.Random(i).choices(WORDS[i % 8:i % 8 + 12], k=150)) for i in range(40)]
    table = lambda copies: spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + [texts[0]] * copies)], "doc_id long, text string, lang string")
    kept = lambda copies: {r["id"] for r in fertility.judge(table(copies), most_repeated_percent=100).where("kept and id < 40").collect()}
    assert len(kept(0)) >= 38 and kept(100) == kept(0)


def test_rows_without_id_are_judged_each(spark, tmp_path):
    item, good = prose(700, 30), [prose(701 + i, 90) for i in range(3)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, t, "en", "s", len(t)) for t in [*good, good[0], good[1] + " " + item, "too short"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = lambda stage: sorted(r["text"] for r in stage(spark, table, str(tmp_path)).collect())
    assert left(corpus_pipeline.quality_rules) == sorted([*good, good[0], good[1] + " " + item])
    assert left(corpus_pipeline.decontaminate) == sorted([*good, good[0], "too short"])
    assert left(corpus_pipeline.near_dedup) == sorted([*good, good[1] + " " + item, "too short"])


def test_test_items_are_found_inside_long_documents(spark):
    items = [(i, prose(500 + i, 8 + 7 * i)) for i in range(9)] + [(50, None), (51, "two words")]
    held = {(1000 + i, i) for i in range(9)}
    rows = [(1000 + i, prose(i, 4000) + " " + text.upper() + "\n" + prose(70 + i, 900)) for i, text in items[:9]]
    rows += [(1, None), (2, ""), (3, "Two words"), (4, prose(3, 4000) + " two words"), (5, " ".join(items[8][1].split()[:20]))]
    found = decontamination.find_test_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == held | {(3, 51)}


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (5 + i % 7), s) for i, s in enumerate(["a"] * 3000 + ["b"] * 200 + ["c"] * 900 + [None] * 400)] + [(9999, None, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.plan_mix(table, [5, 2, 1], 1.5, 2)
    by_source = {r["source"]: r for r in planned.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in by_source.values())
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    for r in by_source.values():
        assert r["target"] <= 2 * r["size"] + 1e-6 and r["most"] <= 2 and abs(r["taken"] - r["target"]) <= 0.1 * r["target"] + 1
    assert mixing.emit_copies(planned).count() == planned.agg(F.sum("copies")).first()[0]
    assert planned.select("doc_id", "copies").exceptAll(mixing.plan_mix(table.repartition(5), [5, 2, 1], 1.5, 2).select("doc_id", "copies")).isEmpty()


def test_license_names_and_edited_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any persn obtaining a copy of this software"
    rows = [(0, "See the MIT License, and the mit-license."), (1, notice), (2, None), (3, "permit license summit license"), (4, "(CC BY) é")]
    got = {r["id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[0])[1:7] == (8, 2, 2, 6, "mit", "mit")
    assert (got[1]["base_labels"], got[1]["labels"]) == ("", "mit")
    span = got[1]["notices"][0]
    assert (span["first_word"], span["last_word"], span["edits"]) == (0, 15, 1) and 0 < got[1]["score"] < 1
    assert tuple(got[2])[1:8] == (0, 0, None, None, "", "", 0.0) and got[3]["n_base"] == 0 and got[4]["base_labels"] == "cc-by"


def test_similar_licenses_keep_their_own_labels(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    texts = {"Licensed under CC BY-ND 4.0": "cc-by,cc-by-nd", "licensed under CC-BY-NC 4.0.": "cc-by,cc-by-nc", "Licenced under CC BY-SA 4.0": "cc-by,cc-by-sa",
             "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", gnu.format("Affero General Public License"): "agpl",
             gnu.format("Lesser General Public License"): "lgpl", gnu.format("General Public License"): "gpl", gnu.format("Genral Public License"): ""}
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("id").collect()
    assert [r["labels"] for r in got] == list(texts.values())


def test_license_places_in_long_texts(spark):
    text = "MIT License x " * 100_000
    got = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got["n_words"], got["n_base"], got["first_word"], got["last_word"]) == (300_000, 100_000, 0, 299_997)


def test_a_text_alone_in_its_class_is_judged_by_its_language(spark):
    draw = random.Random(6)
    plain = [(i, prose(100 + i, 60), "en") for i in range(40)]
    noise = [(100 + i, " ".join("".join(draw.choices("qxzjvkwQXZ", k=9)) for _ in range(n)), lang) for i, (n, lang) in enumerate([(700, "en"), (120, "xx")])]
    got = {r["id"]: r["kept"] for r in fertility.judge(spark.createDataFrame(plain + noise, "doc_id long, text string, lang string")).collect()}
    assert not got[100] and not got[101] and sum(got[i] for i in range(40)) >= 38


def test_main_text_leaves_out_page_furniture(spark):
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/x">menu</a></nav>'
            '<div class="cookie-notice"><p>We use cookies</p></div><div class="post"><h1>A&amp;B</h1><p>First <b>bo</b>ld\n line<p>Second&nbsp;one<br>here</div>'
            '<div class="comments"><p>a reader says</p></div><footer>end</footer></body></html>')
    rows = [(i, f"http://h.example/{i}", page) for i in range(3)] + [(7, None, None), (8, "http://h.example/z", ""), (9, "x", "plain <b")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "A&B First bold line Second one here"), 7: "", 8: "", 9: "plain"}


def main_texts(spark, *bodies):
    rows = [(i, f"http://h{i}.example/", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_wrappers_named_like_asides_keep_the_article(spark):
    story, side = "<p>A long story about ale.</p>", '<div class="sidebar"><p>Ads</p></div>'
    assert main_texts(
        spark, f'<div class="content-sidebar-wrap"><article>{story}</article>{side}</div>', f'<div class="layout has-sidebar"><div>{story}</div>{side}</div>',
        f'<form id="page">{story}</form>', f'<div class="post">{story}</div><div class="comments"><p>{"So true. " * 9}</p></div>',
        f'<article>{story}</article><div class="related"><article>Teaser</article></div>', f'<article>{story}</article><div class="ad">{"Buy now. " * 9}</div>',
    ) == ["A long story about ale."] * 6


def test_long_sidebars_go_and_oddly_named_prose_stays(spark):
    story, more = "<p>A long story about ale.</p>", "Buy now and save. " * 3
    assert main_texts(
        spark, f'<div>{story}</div><div class="sidebar"><p>{more}</p></div>', f'<div class="ad">{more}</div><div>{story}</div>',
        f'<article>{story}<div class="social-history"><p>It is old.</p></div><p class="ad-hoc">Drink it.</p><div class="ad-box">{more}</div></article>',
    ) == ["A long story about ale."] * 2 + ["A long story about ale. It is old. Drink it."]


def test_pages_whose_usual_container_holds_a_link_only(spark):
    story = "An ale is brewed here. " * 5
    bodies = [f'<div class="a"><p>{story}</p></div>'] * 4 + [f'<div class="a"><a href="/x">Read more</a></div><div class="b"><p>{story}</p></div>']
    rows = [(i, f"http://h.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == [story.strip()] * 5


def test_titles_and_closing_paragraphs_stay(spark):
    story = "An ale is brewed here. " * 9
    inner = f'<h1>Title</h1><div class="entry-content"><p>{story}</p></div><p>Closing</p>'
    assert main_texts(spark, f"<article>{inner}</article>", f"<div>{inner}</div>", f'<div>Site name</div><div class="post">{inner}</div><div><a href="/">Home</a></div>') == [
        f"Title {story}Closing"] * 3


def test_quotes_link_to_their_originals(spark):
    rows = [("m", 1, "Shall we\nmeet today?"), ("m", 2, "On Monday A wrote:\n> Shall we meet\n> today?\n\nYes, at noon."),
            ("m", 3, ">> shall we meet today?\n> Yes, at noon.\nFine."), ("m", 4, "Other topic"), ("n", 9, "> Yes, at noon.\nWho?"), ("n", 10, None), (None, 1, "x")]
    got = {(r["mailbox"], r["position"]): r for r in quotes.link_quotes(
        spark.createDataFrame(rows, "box string, at long, body string"), "box", "at", "body").collect()}
    assert {k: (r["parent"], r["root"], r["depth"]) for k, r in got.items()} == {
        ("m", 1): (None, 1, 0), ("m", 2): (1, 1, 1), ("m", 3): (2, 1, 2), ("m", 4): (None, 4, 0), ("n", 9): (None, 9, 0), ("n", 10): (None, 10, 0)}
    assert got["m", 2]["text"].strip() == "Yes, at noon." and got["m", 3]["text"] == "Fine." and got["m", 3]["n_linked"] == 2


def test_trimmed_and_interleaved_quotes_link(spark):
    first = "Hello all,\nthe new cask is in. Who can\ncome and taste it on Friday? Bring\na glass of your own."
    rows = [("m", 1, first), ("m", 2, "> Who can come and taste it on Friday?\nI can."), ("m", 3, "> come and taste it on Friday? Bring\nWhat size?"),
            ("m", 4, "> the new cask is in. Who can\nGood!\n> come and taste it on Friday? Bring\n> a glass of your own.\nSure."),
            ("m", 5, "> Hello all,\n> this was written elsewhere.\nWas it?")]
    got = quotes.link_quotes(spark.createDataFrame(rows, "box string, at long, body string"), "box", "at", "body").collect()
    assert {r["position"]: (r["parent"], r["n_quotes"], r["n_linked"]) for r in got} == {
        1: (None, 0, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 2, 2), 5: (None, 1, 0)}


def test_surrogates_keep_kind_and_identity(spark):
    rows = [(0, "Write to Ann.Lee@mail.example.org or +1 (487) 555-7209, Mrs Ann Lee."), (1, "ann.lee@mail.example.org; Herr Karl Maier, 10.1.2.3!"),
            (2, None), (3, "4785 3805 9239 1139 and 4785380592391139"), (4, "nothing"), (5, "г-жа Анна Петрова")]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()}
    first = re.fullmatch(r"Write to ([\w.]+@\w+\.example\.org) or (\+1 \(\d{3}\) \d{3}-\d{4}), Mrs ([A-Z][a-z]+na) ([A-Z][a-z]+)\.", got[0]["text"])
    second = re.fullmatch(r"([\w.]+@\w+\.example\.org); Herr [A-Z][a-z]+ton [A-Z][a-z]+, \d+\.\d+\.\d+\.\d+!", got[1]["text"])
    assert first and second and first[1] == second[1] != "ann.lee@mail.example.org" and "555-7209" not in first[2]
    left, right = got[3]["text"].split(" and ")
    assert left.replace(" ", "") == right != "4785380592391139" and right[0] == "4"
    assert got[2]["text"] is None and got[4]["text"] == "nothing" and re.fullmatch("г-жа [А-Я][а-я]+на [А-Я][а-я]+", got[5]["text"])
    assert [got[i]["n_entities"] for i in range(6)] == [3, 3, 0, 2, 0, 1]


def test_phone_numbers_of_many_layouts(spark):
    numbers = ["555-382-4410", "+15235551055", "+49 30 1234567", "5553824410", "(555) 382-4410", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "030 1234567", "555.382.4410"]
    other = "on 01-02-2023 12:30, 2023-01-02, 1700000000 s, +3.1415926, 12345678 and 20 ales"
    rows = [(i, f"call {n} 20 times") for i, n in enumerate(numbers)] + [(99, other)]
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()}
    for i, text in rows[:-1]:
        assert got[i]["n_entities"] == 1 and got[i]["text"] != text and re.sub(r"\d", "9", got[i]["text"]) == re.sub(r"\d", "9", text)
    assert got[99]["text"] == other


def test_names_stay_the_same_person_without_title(spark):
    rows = [(0, "Mrs Ann Lee came. Ann Lee sat; Mrs Lee spoke, Mrs Ann laughed. Ann's hat, Lee."), (1, "Ann Lee, Annabel"), (2, "Mr Lee met Lee")]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()}
    given, family = re.match(r"Mrs (\w+na) (\w+) came", got[0]).groups()
    assert got == {i: re.sub(r"\bLee\b", family, re.sub(r"\bAnn\b", given, text)) if i != 1 else text for i, text in rows}


def test_more_surnames_than_short_surrogates(spark):
    letters = "abcdefghijklmnopqr"
    names = ["Q" + a + b + c for a in letters for b in letters for c in letters][:5000]
    table = spark.createDataFrame([(i, f"Mr {name}") for i, name in enumerate(names)], "doc_id long, text string")
    assert surrogates.replace_personal_data(table, "test").select("text").distinct().count() == 5000


def test_empty_tables_give_empty_results(spark, empty):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(empty), repeated_passages.drop_repeated_passages(empty), common_lines.drop_common_lines(empty),
                   fertility.judge(empty), decontamination.find_test_items(empty, items), mixing.plan_mix(empty, [1], 1.5, 2),
                   licenses.scan_licenses(empty), main_text.extract_main_text(pages), surrogates.replace_personal_data(empty, "test"),
                   quotes.link_quotes(empty, "source", "doc_id", "text")):
        assert result.count() == 0
