"""Extraction of restaurant cards and menu entries from fetched pages.

Pages are parsed where they are stored: ``mapInArrow`` runs the parser over
Arrow batches of each input split, with no shuffle, so HTML never crosses the
network and no page passes through the driver. The selectors below describe
the site's markup; they are arguments so another layout needs no code change.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import html as html_reader
from ..functions.html import Field, RecordSpec, arrow_extractor
from ..functions.parsing import id_from_href

# The parser is shipped to Python workers by value, so executors need no copy
# of this package installed.
cloudpickle.register_pickle_by_value(html_reader)

# Markup of a result card on a listing page.
LISTING_CARD = RecordSpec(
    tag="div", classes=("card result",),
    fields=(Field("href", "a", "link", attr="href"),
            Field("restaurant_name", "h3", "name"),
            Field("restaurant_area", "span", "area"),
            Field("restaurant_cuisine", "span", "cuisine"),
            Field("rating", "div", "rating"),
            Field("reviews", "span", "reviews")))

# Markup of a menu entry: two layouts, read together in page order.
MENU_ENTRY = RecordSpec(
    tag="div", classes=("item wide", "item narrow"),
    fields=(Field("menu_item_name", "h5", "name"),
            Field("menu_item_desc", "p", "desc"),
            Field("menu_item_price", "span", "price")))


# Python workers get a page's HTML in rows of at most this many bytes.
ROW_BYTES = 16 << 20


def in_pieces(pages: DataFrame, size: int = ROW_BYTES) -> DataFrame:
    """Pages with their ``html`` as bytes, cut into rows of at most ``size`` bytes.

    ``piece`` counts a page's rows from 0; they follow each other. An empty page
    has one row, a page without a body none.
    """
    bodies = pages.where("html is not null").withColumn("html", F.col("html").cast("binary"))
    last = F.floor((F.greatest(F.octet_length("html"), F.lit(1)) - 1) / size).cast("int")
    cut = bodies.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    return cut.withColumn("html", F.substring("html", F.col("piece") * size + 1, F.lit(size)))


def extract_records(pages: DataFrame, spec: RecordSpec, id_column: str = "fetch_id",
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of each page: the page id, ``position`` (1-based among
    the page's matching containers), carried page columns and one text column
    per field.

    Pages are parsed where they are read, and reach the Python workers in pieces,
    whose memory thus doesn't grow with the largest page; for more parallel tasks,
    read with smaller splits (``spark.sql.files.maxPartitionBytes``).
    """
    pages = pages.select(id_column, *(F.col(c).cast("string").alias(c) for c in carry), "html")
    schema = StructType([StructField(id_column, LongType()), StructField("position", LongType())]
                        + [StructField(c, StringType()) for c in carry]
                        + [StructField(f.name, StringType()) for f in spec.fields])
    return in_pieces(pages).mapInArrow(arrow_extractor(spec, id_column, tuple(carry)), schema)


def extract_restaurants(listing_pages: DataFrame, spec: RecordSpec = LISTING_CARD,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Every restaurant card on the given listing pages as one text record.

    restaurant_id is the text after the last '/' of the card link. Columns of
    the page named in ``carry`` follow as text.
    """
    cards = extract_records(listing_pages, spec, carry=carry)
    return cards.select("fetch_id", "position",
                        id_from_href("href").alias("restaurant_id"),
                        "restaurant_name", "restaurant_area", "restaurant_cuisine",
                        "rating", "reviews", *carry)


def extract_menu_items(menu_pages: DataFrame, spec: RecordSpec = MENU_ENTRY) -> DataFrame:
    """Every menu entry on the given menu pages, with the page row's restaurant_id."""
    entries = extract_records(menu_pages, spec, carry=("restaurant_id",))
    return entries.select("fetch_id", "position", "restaurant_id", "menu_item_name",
                          "menu_item_desc", "menu_item_price")
