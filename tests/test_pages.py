"""Page extraction and review assembly on a small site built by the test.

All pages, names and reviews below are made up for the test.
"""

import datetime as dt

import pyarrow as pa
import pytest

from palate.operators import crawl
from palate.operators.pages import PAGES_AT_ONCE, few_at_once
from palate.plans import pages
from palate.schemas import FETCHED_PAGES

ROOT = "https://beer-reviews.example"
NAV = '<nav><a href="/">Home</a> <a href="/place/directory/9/US/ZZ/">Nav US</a></nav><div class="ad">ad</div>'


def page(body):
    return f"<html><body>{NAV}{body}</body></html>"


DIRECTORY = page('<div class="break"><a href="/place/directory/9/US/AA/">Alpha</a> '
                 '<a href="/place/directory/9/CA/ON/">Ontario</a> '
                 '<a href="/place/directory/9/US/BB/">Beta</a> '
                 '<a href="/place/directory/9/US/AB/">Alpha</a></div>')
LOCATION = page('<table><tr><td><table><tr><td><a href="/place/list/?s=AB&start=0">Breweries (3)</a>'
                '</td><td><a href="/bars/">Bars</a></td></tr></table></td></tr></table>')
LIST_1 = page('<table><tr><td>AB makers</td></tr>'
              '<tr><td><a href="/place/list/?s=AB&start=0">first</a> <a href="/place/list/?s=AB&start=20">next</a>'
              ' <a href="/place/list/?s=AB&start=20">last</a></td></tr>'
              '<tr><td>Name</td></tr>'
              '<tr><td><a href="/beer/profile/1/"><b>One Works</b></a></td></tr>'
              '<tr><td class="hr_bottom_dark">1 Main  St,\n Town</td></tr>'
              '<tr><td><a href="/beer/profile/2/">Comma, Inc</a></td></tr>'
              '<tr><td class="hr_bottom_dark">2 Side St</td></tr>'
              '<tr><td>footer</td></tr></table>')
LIST_2 = page('<table><tr><td>AB makers</td></tr>'
              '<tr><td><a href="/place/list/?s=AB&start=0">first</a> <a href="/place/list/?s=AB&start=0">next</a>'
              ' <a href="/place/list/?s=AB&start=20">last</a></td></tr>'
              '<tr><td>Name</td></tr>'
              '<tr><td><a href="/beer/profile/3/">Three Co</a></td></tr>'
              '<tr><td>footer</td></tr></table>')
MAKER_1 = page('<h1>One Works</h1><div class="break"><span>3.50</span><span>1,203</span><span>2</span>'
               '<span>Place Score</span></div>'
               '<table><tr><td>Beers</td></tr><tr><td>Sort</td></tr><tr><td>Name</td></tr>'
               '<tr><td><a href="/beer/profile/1/11/">Ale A</a></td><td>Pale Ale</td><td>5.0</td>'
               '<td>3.9</td><td>48,112</td><td>-</td></tr>'
               '<tr><td><a href="/beer/profile/1/12/">Ale B</a></td><td>Amber, Red</td><td>?</td>'
               '<td>4.1</td><td>7</td><td>3.2</td></tr>'
               '<tr><td><a href="/beer/profile/1/11/">Ale A</a></td><td>Pale Ale</td><td>5.5</td>'
               '<td>3.9</td><td>48,113</td><td>-</td></tr></table>')


def review(score, aspects, body, user="u1"):
    parts = [f'<div class="user-comment"><span class="BAscore_norm">{score}</span>']
    if aspects is not None:
        parts.append(f"<br>{aspects}")
    if body is not None:
        parts.append(f'<br>{body}<br><br><span class="muted">10 characters</span>&#9733; {user}')
    parts.append("</div>")
    return "".join(parts)


ITEM_A0 = page('<h1>Ale A</h1><div class="break"><span> 4.05 </span><span>3.9</span></div>'
               + review("4.25", "look: 4 | smell: 4.5 | look: 3", "Good &amp; hoppy")
               + review("3.00", "look 4 | smell: 4", "no colon in aspects"))
ITEM_A25 = page("<h1>Ale A</h1>")
ITEM_A50 = page("<h1>Ale A</h1>" + review("5.00", "overall: 5", "beyond an empty page"))
ITEM_B0 = page('<h1>Ale B</h1><div class="break"><span>-</span></div>'
               + review("N/A", "overall: 4", "not a score")
               + review("4.00", "overall: 4", None)
               + review("3.75", "taste: 3.5 | overall: 4", "Fine, cut off here ★ by someone"))

T0 = dt.datetime(2016, 1, 1)
PAGES = [
    (1, f"{ROOT}/place/directory/0/", DIRECTORY, 200),
    (2, f"{ROOT}/place/directory/9/US/AB/", LOCATION, 200),
    (3, f"{ROOT}/place/list/?s=AB&start=0", LIST_1, 200),
    (4, f"{ROOT}/place/list/?s=AB&start=20", LIST_2, 200),
    (5, f"{ROOT}/beer/profile/1/", MAKER_1, 200),
    (6, f"{ROOT}/beer/profile/1/11/", ITEM_A0, 200),
    (7, f"{ROOT}/beer/profile/1/11/?view=beer&sort=&start=25", ITEM_A25, 200),
    (8, f"{ROOT}/beer/profile/1/11/?view=beer&sort=&start=50", ITEM_A50, 200),
    (9, f"{ROOT}/beer/profile/1/12/", ITEM_B0, 200),
    (10, f"{ROOT}/beer/profile/1/12/", "<html><body><h1>503 Service Unavailable</h1></body></html>", 503),
    (11, f"{ROOT}/beer/profile/1/", MAKER_1[:40] + "<div cla", 200),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("site")
    rows = [(pid, url, html, status, T0 + dt.timedelta(hours=pid)) for pid, url, html, status in PAGES]
    # the truncated re-fetch of the maker page is older, so the full fetch stays the latest
    rows[-1] = rows[-1][:4] + (T0,)
    spark.createDataFrame(rows, FETCHED_PAGES).coalesce(1).write.parquet(str(d / "fetched_pages.parquet"))
    return str(d)


def collect(df):
    return [r.asDict() for r in df.collect()]


def test_links_last_one_wins(spark, folder):
    got = {(r["location"], r["url"]) for r in collect(pages.extract_links(spark, folder))}
    assert got == {("Alpha", f"{ROOT}/place/directory/9/US/AB/"), ("Beta", f"{ROOT}/place/directory/9/US/BB/")}


def test_category_link(spark, folder):
    got = collect(pages.first_category_link(spark, folder))
    assert got == [{"page_id": 2, "url": f"{ROOT}/place/list/?s=AB&start=0", "category": "Breweries"}]


def test_listing_and_next_links(spark, folder):
    got = sorted((r["page_id"], r["pos"], r["name"], r["address"]) for r in collect(pages.extract_listing(spark, folder)))
    assert got == [(3, 3, "One Works", "1 Main St, Town"), (3, 5, "Comma, Inc", "2 Side St"), (4, 3, "Three Co", None)]
    nxt = {r["page_id"]: r["next_url"] for r in collect(pages.next_page_link(spark, folder))}
    assert nxt == {3: f"{ROOT}/place/list/?s=AB&start=20", 4: f"{ROOT}/place/list/?s=AB&start=0"}


def test_chain_stops_at_cycle(spark, folder):
    got = sorted((r["url"], r["depth"]) for r in collect(pages.follow_page_chain(spark, folder)))
    assert got == [(f"{ROOT}/place/list/?s=AB&start=0", 0), (f"{ROOT}/place/list/?s=AB&start=20", 1)]


def test_long_chains_cycles_and_shared_tails(spark):
    chain = [(f"p{i}", f"p{i + 1}") for i in range(300)] + [("a", "b"), ("b", "c"), ("c", "d"), ("d", "b"), ("self", "self"), ("x", "p290")]
    starts = spark.createDataFrame([("p0",), ("a",), ("self",), ("x",), ("alone",)], "start_url string")
    found = {}
    for r in crawl.follow_links(starts, spark.createDataFrame(chain, "url string, next_url string")).collect():
        found.setdefault(r["start_url"], {})[r["url"]] = r["depth"]
    assert found["p0"] == {f"p{i}": i for i in range(301)}
    assert found["a"] == {"a": 0, "b": 1, "c": 2, "d": 3} and found["self"] == {"self": 0} and found["alone"] == {"alone": 0}
    assert found["x"] == {"x": 0} | {f"p{290 + i}": i + 1 for i in range(11)}


def test_item_history_has_a_period_for_each_change(spark):
    fields = ["beer_name", "beer_style", "abv", "avg_rating", "num_ratings", "bros"]
    day = lambda n: T0 + dt.timedelta(days=n)
    seen = [(4, 1, "4.0", "u"), (1, 2, "4.0", "u"), (2, 3, "4.1", "u"), (3, 3, "4.1", "u"), (5, 9, "4.0", "u"), (6, 8, None, "u"), (7, 5, "1", "v")]
    rows = [(page, day(n), url, "Ale", "Stout", "5", rating, "1,000", "-") for page, n, rating, url in seen]
    records = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, url string, " + ", ".join(f"{f} string" for f in fields))
    got = sorted((r["url"], r["period"], r["valid_from"], r["valid_to"], r["avg_rating"], r["fetches"]) for r in crawl.item_history(records).collect())
    assert got == [("u", 1, day(1), day(3), "4.0", 2), ("u", 2, day(3), day(9), "4.1", 2), ("u", 3, day(9), None, "4.0", 1), ("v", 1, day(5), None, "1", 1)]


def test_frontier_lists_pages_never_fetched(spark, folder, tmp_path):
    got = {r["url"]: r["failed_fetches"] for r in pages.crawl_frontier(spark, folder).collect()}
    known = {url for _, url, _, status in PAGES if status == 200}
    assert f"{ROOT}/place/directory/9/US/BB/" in got and not known & got.keys() and set(got.values()) == {0}
    assert f"{ROOT}/beer/profile/1/12/?view=beer&sort=&start=25" in got  # after the only review page of an item
    assert f"{ROOT}/beer/profile/1/11/?view=beer&sort=&start=50" not in got
    failed = [(100 + i, url, "", 503, T0) for i, url in enumerate(got)]
    fetched = [(200 + i, url, "<p>made up</p>", 200, T0) for i, url in enumerate(got)]
    stored = spark.read.parquet(f"{folder}/fetched_pages.parquet")
    for name, more in (("failed", failed), ("fetched", fetched)):
        stored.union(spark.createDataFrame(more, FETCHED_PAGES)).write.parquet(f"{tmp_path}/{name}/fetched_pages.parquet")
    assert {r["url"]: r["failed_fetches"] for r in pages.crawl_frontier(spark, f"{tmp_path}/failed").collect()} == dict.fromkeys(got, 1)
    assert pages.crawl_frontier(spark, f"{tmp_path}/fetched").count() == 0


def test_table_records_cell_by_cell_and_last_wins(spark, folder):
    recs = collect(pages.extract_table_records(spark, folder))
    b = [r for r in recs if r["url"].endswith("/12/")]
    assert b[0]["beer_style"] == "Amber, Red" and b[0]["abv"] == "?"
    last = {(r["page_id"], r["url"]): r for r in collect(pages.dedupe_last_wins(spark, folder))}
    assert last[(5, f"{ROOT}/beer/profile/1/11/")]["abv"] == "5.5"


def test_numeric_stats_skip_thousands(spark, folder):
    got = {r["page_id"]: r for r in collect(pages.extract_numeric_stats(spark, folder))}
    assert (got[5]["beer_avg"], got[5]["num_beers"], got[5]["num_place_reviews"]) == (3.5, 2.0, None)


def test_headline_and_sequence(spark, folder):
    head = {r["page_id"]: r["score"] for r in collect(pages.extract_headline_score(spark, folder))}
    assert head[6] == "4.05" and head[9] == "-" and head[10] is None
    seq = sorted((r["item_url"], r["offset"], r["page_id"], r["n_reviews"])
                 for r in collect(pages.review_page_sequence(spark, folder)))
    assert seq == [(f"{ROOT}/beer/profile/1/11/", 0, 6, 2), (f"{ROOT}/beer/profile/1/12/", 0, 9, 3)]


def test_review_blocks_and_malformed(spark, folder):
    raw = {(r["page_id"], r["pos"]): r for r in collect(pages.extract_reviews(spark, folder))}
    assert raw[(6, 0)]["aspects"] == {"look": "3", "smell": "4.5"}
    assert raw[(6, 0)]["body"] == "Good & hoppy\n\n10 characters"
    assert raw[(6, 1)]["aspects"] is None
    assert raw[(9, 1)]["body"] is None
    kept = sorted((r["page_id"], r["pos"]) for r in collect(pages.drop_malformed_reviews(spark, folder)))
    assert kept == [(6, 0), (8, 0), (9, 2)]


def test_assembled_reviews(spark, folder):
    got = sorted(collect(pages.assemble_reviews(spark, folder)), key=lambda r: (r["page_id"], r["pos"]))
    assert [(r["page_id"], r["pos"]) for r in got] == [(6, 0), (9, 2)]
    a, b = got
    assert (a["brewery_name"], a["state"], a["beer_name"], a["abv"], a["weighted_ba_score"]) == \
        ("One Works", "Alpha", "Ale A", "5.5", "4.05")
    assert (a["look"], a["smell"], a["overall"], a["ba_score"]) == ("3", "4.5", None, 4.25)
    assert (b["beer_style"], b["text"], b["taste"]) == ("Amber, Red", "Fine, cut off here", "3.5")
    stored = collect(pages.write_reviews(spark, folder))
    assert len(stored) == 2 and len({r["review_id"] for r in stored}) == 2


def test_elements_read_leniently(spark):
    from palate.operators.pages import extract_elements
    html = ('<DIV class="x user-comment">Outer &amp; <div class="user-comment">inner\n  one</div> tail</DIV>'
            '<div class="user-comments">not this</div><p><div class="user-comment">unclosed <b>bold</p>'
            '<div class="User-comment">wrong case</div><div class="user-comment">cut <sp')
    df = spark.createDataFrame([(1, html), (2, "<p>none</p>"), (3, None)], "page_id long, html string")
    got = sorted((r["page_id"], r["pos"], r["text"]) for r in extract_elements(df).collect())
    assert got == [(1, 0, "Outer & inner one tail"), (1, 1, "inner one"), (1, 2, "unclosed bold"),
                   (1, 3, "cut")]


def test_whole_crawl_stores_the_assembled_reviews(spark, folder):
    stored = collect(pages.crawl_reviews_from_pages(spark, folder))
    assembled = collect(pages.assemble_reviews(spark, folder))
    assert sorted(r["text"] for r in stored) == sorted(r["text"] for r in assembled)
    assert sorted(r["review_id"] for r in stored) == [0, 1]


def test_a_bare_less_than_sign_is_text():
    from palate.functions.html import parse, text_of
    assert text_of(parse("<p>IBU < 20 and a dry finish")) == "IBU < 20 and a dry finish"
    assert text_of(parse("<p>cut off <div class='x")).strip() == "cut off"


def test_pages_are_filtered_before_they_are_parsed(spark, folder):
    for query in (pages.extract_headline_score, pages.extract_table_records, pages.extract_reviews):
        plan = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow") == 1
        assert "Filter" in plan[plan.index("MapInArrow"):]


def test_long_batches_are_parsed_in_short_parts():
    batch = pa.record_batch({"page_id": list(range(1000))})
    parts = list(few_at_once([batch]))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE < 100
    assert [i for part in parts for i in part["page_id"].to_pylist()] == list(range(1000))
