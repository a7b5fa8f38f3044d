"""HTML extraction: rendered rows come back exactly; dirty markup is handled.

All page content here is made up for the tests.
"""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from menuscope.functions import html as html_reader
from menuscope.functions.html import Field, RecordSpec, extract_page
from menuscope.operators import extract, ingest, pages
from menuscope.schemas import LISTING_PAGES, MENU_PAGES
from menuscope.sources.tables import read_table

from .conftest import data_dir

CARD = ('<div class="card result"><a class="link" href="/en/place/{id}"><img src="x.jpg">'
        '<h3 class="name">{name}</h3></a><span class="area">{area}</span>'
        '<span class="cuisine">{cuisine}</span>{rating}{reviews}<button>Book</button></div>')


def _card(id_, name, area, cuisine, rating=None, reviews=None):
    r = f'<div class="rating">{rating[:-2]}<span>/6</span></div>' if rating else ""
    v = f'<span class="reviews">{reviews}</span>' if reviews else ""
    return CARD.format(id=id_, name=name, area=area, cuisine=cuisine, rating=r, reviews=v)


def test_cards_round_trip_with_dirty_markup():
    body = ("<html><head><script>var t='<p>{x}</p>';</script></head><body>"
            "<nav><b>Find a table</nav>"
            + _card("alba-1", "Alba &amp; Co", "Mitte", "Italian", "5.5/6", "20 reviews")
            + '<div class="card result sponsored">' + _card("ad-9", "Ad", "X", "Y") + "</div>"
            + '<div class="result card"><a class="link" href="/en/place/no"></a></div>'
            + _card("caf&#233;-2?ref=top", "Caf&#233;", "Pankow", "French")
            + _card("slash-3/", "Slash", "Mitte", "Thai", "4/6", "1 review")
            + "</body></html>")
    got = extract_page(body, extract.LISTING_CARD)
    # The sponsored wrapper holds an exact 'card result' card, which counts.
    assert [p for p, _ in got] == [1, 2, 3, 4]
    first = got[0][1]
    assert first == {"href": "/en/place/alba-1", "restaurant_name": "Alba & Co",
                     "restaurant_area": "Mitte", "restaurant_cuisine": "Italian",
                     "rating": "5.5/6", "reviews": "20 reviews"}
    assert got[2][1]["href"] == "/en/place/café-2?ref=top"
    assert got[2][1]["rating"] is None and got[2][1]["reviews"] is None
    assert got[3][1]["href"] == "/en/place/slash-3/"


def test_truncated_container_is_dropped_and_empty_field_is_empty_text():
    spec = extract.MENU_ENTRY
    body = ('<div class="item wide"><h5 class="name"> Soup </h5><p class="desc"></p></div>'
            '<div class="item wide promo"><h5 class="name">Promo</h5></div>'
            '<div class="item narrow"><span class="price">€5</span></div>'
            '<div class="item narrow"><h5 class="name">Cut')
    got = extract_page(body, spec)
    assert got == [(1, {"menu_item_name": " Soup ", "menu_item_desc": "", "menu_item_price": None}),
                   (2, {"menu_item_name": None, "menu_item_desc": None, "menu_item_price": "€5"})]


def test_first_matching_descendant_wins():
    spec = RecordSpec("div", ("box",), (Field("t", "span", "v"),))
    got = extract_page('<div class="box"><span class="v">one</span><span class="v w">two</span></div>',
                       spec)
    assert got == [(1, {"t": "one"})]


def test_listing_end_rules(spark):
    rows = [(1, "x", 1, "u1", "r1", 200), (2, "x", 2, "u2", "u2", 200), (3, "x", 3, "u3", "u3", 500),
            (4, "x", 4, "u4", "u4", 200), (5, "x", 5, "u5", "r5", 200), (6, "x", 6, "u6", "u6", 200),
            (7, "y", 1, "v1", "v1", 200), (8, "y", 2, "v2", "v2", 503)]
    df = spark.createDataFrame([r + (None, None) for r in rows], LISTING_PAGES)
    got = sorted((r.location, r.page) for r in pages.accepted_listing_pages(df).collect())
    assert got == [("x", 1), ("x", 2), ("x", 4), ("y", 1)]


def test_extraction_matches_card_count_on_crawl(spark):
    folder = data_dir("sf0.01")
    lp = read_table(spark, folder, "listing_pages")
    accepted = pages.accepted_listing_pages(lp)
    cards = extract.extract_restaurants(accepted).groupBy("fetch_id").count().collect()
    got = {r.fetch_id: r["count"] for r in cards}
    for row in accepted.select("fetch_id", "html").collect():
        expected = len(re.findall(r'<div class="card result">', row.html))
        if row.html.rstrip().endswith("</html>"):
            assert got.get(row.fetch_id, 0) == expected, row.fetch_id


def test_menu_entries_only_for_listed_restaurants(spark):
    folder = data_dir("sf0.01")
    lp = read_table(spark, folder, "listing_pages")
    mp = read_table(spark, folder, "menu_pages", MENU_PAGES)
    ids = ingest.kept_restaurant_ids(ingest.restaurant_records(lp))
    recs = ingest.menu_records(mp, ids)
    assert recs.join(ids, "restaurant_id", "left_anti").count() == 0
    batch = ingest.menu_batch(recs, "2024-03-22 09:00:00.000000")
    assert batch.count() == batch.distinct().count()
    assert batch.filter(F.col("menu_item_name").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_splits_records(spark, folder):
    lp = read_table(spark, data_dir(folder), "listing_pages")
    recs = ingest.restaurant_records(lp)
    bad = recs.filter(F.col("reason").isNotNull())
    assert bad.filter(F.col("restaurant_cuisine").isNotNull()
                      & (F.char_length("restaurant_name") <= 255)
                      & F.col("restaurant_id").isNotNull()).count() == 0
    assert recs.count() == bad.count() + recs.filter(F.col("reason").isNull()).count()


def test_listing_page_urls(spark):
    wanted = spark.createDataFrame([("holden", 1), ("holden", 2)], "location string, page int")
    got = [r.url for r in pages.listing_page_urls(wanted, "https://x.example.org/r?d={location}&p={page}")
           .orderBy("page").collect()]
    assert got == ["https://x.example.org/r?d=holden&p=1", "https://x.example.org/r?d=holden&p=2"]


def test_fetch_list_and_menu_pages_follow_listed_ids(spark):
    from menuscope.plans import jobs
    folder = data_dir("odd")
    batch_ids = {r.restaurant_id for r in jobs.ingest_restaurants(spark, folder, "t").collect()}
    fetch = {r.restaurant_id: r.menu_url for r in jobs.menu_fetch_list(spark, folder).collect()}
    assert set(fetch) == batch_ids
    assert all(url == f"https://tables.example.org/en/place/{rid}/menu" for rid, url in fetch.items())
    pages_ = read_table(spark, folder, "menu_pages", MENU_PAGES).select(
        "fetch_id", "restaurant_id", "status").collect()
    want = {(p.fetch_id, p.restaurant_id) for p in pages_ if p.status == 200 and p.restaurant_id in batch_ids}
    got = {(r.fetch_id, r.restaurant_id) for r in jobs.menu_pages_for_crawl(spark, folder).collect()}
    assert got == want


def test_length_violations_match_extracted_records(spark):
    from menuscope.plans import jobs
    folder = data_dir("sf0.01")
    want = set()
    for r in jobs.extract_restaurants(spark, folder).collect():
        for c in ["restaurant_id", "restaurant_name", "restaurant_area", "restaurant_cuisine",
                  "rating", "reviews"]:
            if r[c] is not None and len(r[c]) > 255:
                want.add(("restaurant", r.fetch_id, r.position, c, len(r[c])))
    for r in jobs.extract_menu_items(spark, folder).collect():
        for c in ["menu_item_name", "menu_item_price"]:
            if r[c] is not None and len(r[c]) > 255:
                want.add(("menu", r.fetch_id, r.position, c, len(r[c])))
    got = {tuple(r) for r in jobs.record_length_violations(spark, folder).collect()}
    assert got == want and want


def test_generic_extraction_covers_both_layouts(spark):
    from menuscope.plans import jobs
    folder = data_dir("odd")
    got = jobs.extract_records(spark, folder)
    counts = {r.page_table: r["count"] for r in got.groupBy("page_table").count().collect()}
    ok_listing = pages.ok_pages(read_table(spark, folder, "listing_pages"))
    ok_menus = pages.ok_pages(read_table(spark, folder, "menu_pages", MENU_PAGES))
    assert counts["listing_pages"] == extract.extract_restaurants(ok_listing).count()
    assert counts["menu_pages"] == extract.extract_menu_items(ok_menus).count()
    row = got.filter(F.col("page_table") == "menu_pages").first()
    assert set(row.fields) == {"menu_item_name", "menu_item_desc", "menu_item_price"}


def test_a_page_read_in_pieces_gives_the_same_records():
    body = ("<!-- <div> --><script>var t='<p>';</script>"
            + _card("alba-1", "Alba &amp; Co €", "a < b", "Caf&#233;", "5.5/6", "20 reviews") * 3
            + '<div class="card result"><a class="link" href="/x<y">').encode()
    want = extract_page(body.decode(), extract.LISTING_CARD)
    assert len(want) == 3
    for size in (1, 2, 7, 50):
        pieces = html_reader._decoded(memoryview(body), size)
        assert list(html_reader.page_records(pieces, extract.LISTING_CARD)) == want


def test_records_of_a_huge_page_are_handed_on_in_parts():
    entry = '<div class="item wide"><h5 class="name">Soup</h5><p class="desc">€</p></div>'
    page = pa.record_batch({"fetch_id": [1, 2], "restaurant_id": ["a", "b"], "html": [entry * 12_000, None]})
    read = html_reader.arrow_extractor(extract.MENU_ENTRY, "fetch_id", ("restaurant_id",))
    parts = list(read(iter([page])))
    assert max(part.num_rows for part in parts) <= 5_000
    assert pa.Table.from_batches(parts)["position"].to_pylist() == list(range(1, 12_001))


def test_pages_cut_into_pieces_by_the_reader_give_the_same_records(spark):
    # Made-up pages: two-byte letters, so that cuts fall inside them; the last row has no body.
    bodies = ["".join(f'<div class="item wide"><h5 class="name">Käse {n}</h5><p class="desc">süß &amp; grün</p></div>'
                      for n in range(count)) for count in (50, 0, 1, 7)] + [None]
    rows = spark.createDataFrame([(n, f"r{n}", body) for n, body in enumerate(bodies)],
                                 "fetch_id long, restaurant_id string, html string").coalesce(1)
    cut = extract.in_pieces(rows, 101)
    assert max(len(r.html) for r in cut.collect()) == 101
    read = html_reader.arrow_extractor(extract.MENU_ENTRY, "fetch_id", ("restaurant_id",))
    found = [row for part in read(cut.toArrow().to_batches(max_chunksize=3)) for row in part.to_pylist()]
    assert [(r["fetch_id"], r["restaurant_id"], r["position"], r["menu_item_name"], r["menu_item_desc"]) for r in found] == [
        (n, f"r{n}", at, values["menu_item_name"], values["menu_item_desc"])
        for n, body in enumerate(bodies) for at, values in extract_page(body, extract.MENU_ENTRY)]


def test_a_worker_never_gets_a_huge_page_as_one_value(spark):
    plan = extract.extract_menu_items(spark.createDataFrame([], MENU_PAGES))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "substring" in plan
