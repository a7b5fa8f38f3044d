"""Independent SQL statements of what the main queries return, for DuckDB.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare the result with the Spark job row for
row. The statements are written the plain way (self-joins instead of windows
with ``lead``, integer arithmetic for exact rounding) so they check the Spark
plans rather than repeat them.
"""

# -- parsing, as in menuscope.functions.parsing --------------------------------

def _decimal(text: str) -> str:
    stripped = f"regexp_replace({text}, '^ +| +$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({stripped} AS DECIMAL(18,4)) END")


def _rating(c: str) -> str:
    return _decimal(f"replace({c}, '/6', '')")


def _reviews(c: str) -> str:
    stripped = f"regexp_replace(replace({c}, ' reviews', ''), '^ +| +$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({stripped} AS BIGINT) END")


def _price(c: str) -> str:
    return _decimal(f"replace(replace({c}, '€', ''), ',', '.')")


def _load_time(c: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
    return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _mean2(x: str) -> str:
    """Exact mean of a DECIMAL(18,4) column, rounded half away from zero to 2 places."""
    s = f"CAST(sum({x}) * 10000 AS HUGEINT)"
    n = f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST((CASE WHEN sum({x}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({s}) + 100 * {n}) // (200 * {n})) AS DECIMAL(18,0)) * 0.01 "
            f"AS DECIMAL(18,2)) END")


def _band_of_mean(x: str) -> str:
    return (f"CASE WHEN sum({x}) <= 8 * count({x}) THEN 'Low Price' "
            f"WHEN sum({x}) <= 10 * count({x}) THEN 'Medium Price' "
            f"WHEN sum({x}) <= 13 * count({x}) THEN 'High Price' ELSE 'Very High Price' END")


def _band_counts(x: str) -> str:
    return (f"CAST(count(*) FILTER (WHERE {x} <= 8) AS BIGINT) AS low_price_count, "
            f"CAST(count(*) FILTER (WHERE {x} > 8 AND {x} <= 10) AS BIGINT) AS medium_price_count, "
            f"CAST(count(*) FILTER (WHERE {x} > 10 AND {x} <= 13) AS BIGINT) AS high_price_count, "
            f"CAST(count(*) FILTER (WHERE {x} > 13) AS BIGINT) AS very_high_price_count")


# -- shared CTEs ---------------------------------------------------------------

RESTAURANT_RANKED = f"""
r_typed AS (
  SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine,
         {_rating('rating')} AS rating, {_reviews('reviews')} AS reviews,
         {_load_time('uploaded_at')} AS uploaded_at,
         rating AS rating_text, reviews AS reviews_text, uploaded_at AS uploaded_at_text
  FROM (SELECT DISTINCT * FROM staging_restaurants)),
r_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY
      uploaded_at DESC NULLS LAST, restaurant_name DESC NULLS LAST,
      restaurant_area DESC NULLS LAST, restaurant_cuisine DESC NULLS LAST,
      rating DESC NULLS LAST, reviews DESC NULLS LAST, rating_text DESC NULLS LAST,
      reviews_text DESC NULLS LAST, uploaded_at_text DESC NULLS LAST) AS rn
  FROM r_typed),
r_versions AS (
  SELECT a.*, b.rating AS prev_rating, b.reviews AS prev_reviews,
         b.uploaded_at AS prev_uploaded_at
  FROM r_ranked a LEFT JOIN r_ranked b
    ON a.restaurant_id = b.restaurant_id AND b.rn = a.rn + 1)"""

RESTAURANTS_CURRENT_CTE = RESTAURANT_RANKED + """,
rc AS (
  SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine,
         rating, prev_rating, CAST(rating - prev_rating AS DECIMAL(18,4)) AS rating_change,
         reviews, prev_reviews, reviews - prev_reviews AS review_change,
         TRUE AS current_record, uploaded_at
  FROM r_versions WHERE rn = 1)"""

MENU_RANKED = f"""
m_typed AS (
  SELECT restaurant_id, menu_item_name, menu_item_desc,
         {_price('menu_item_price')} AS menu_item_price,
         {_load_time('uploaded_at')} AS uploaded_at,
         menu_item_price AS price_text, uploaded_at AS uploaded_at_text
  FROM (SELECT DISTINCT * FROM staging_menu)),
m_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id, menu_item_name, menu_item_desc
      ORDER BY uploaded_at DESC NULLS LAST, menu_item_price DESC NULLS LAST,
      price_text DESC NULLS LAST, uploaded_at_text DESC NULLS LAST) AS rn
  FROM m_typed),
m_versions AS (
  SELECT a.*, p.menu_item_price AS prev_price, u.uploaded_at_text AS prev_update_at
  FROM m_ranked a
  LEFT JOIN m_ranked p
    ON a.restaurant_id = p.restaurant_id AND a.menu_item_name = p.menu_item_name
   AND a.menu_item_desc = p.menu_item_desc AND p.rn = a.rn + 1
  LEFT JOIN m_ranked u
    ON a.restaurant_id IS NOT DISTINCT FROM u.restaurant_id
   AND a.menu_item_name IS NOT DISTINCT FROM u.menu_item_name
   AND a.menu_item_desc IS NOT DISTINCT FROM u.menu_item_desc AND u.rn = a.rn + 1)"""

MENU_CURRENT_CTE = MENU_RANKED + """,
mc AS (
  SELECT restaurant_id, menu_item_name, menu_item_desc, menu_item_price,
         CAST(menu_item_price - prev_price AS DECIMAL(18,4)) AS menu_item_price_change,
         uploaded_at, prev_update_at
  FROM m_versions WHERE rn = 1)"""

OVERVIEW_CTE = RESTAURANTS_CURRENT_CTE + "," + MENU_CURRENT_CTE.lstrip() + """,
ov AS (
  SELECT r.restaurant_id, r.restaurant_name, r.restaurant_area, r.restaurant_cuisine,
         r.rating, r.prev_rating, r.rating_change, r.reviews, r.review_change,
         m.menu_item_name, m.menu_item_desc, m.menu_item_price, m.menu_item_price_change,
         r.uploaded_at AS restaurant_data_uploaded_at, m.uploaded_at AS menu_data_uploaded_at
  FROM rc r LEFT JOIN mc m ON r.restaurant_id = m.restaurant_id)"""

# -- one statement per query ---------------------------------------------------------

CLEAN_RESTAURANTS_SQL = f"""
SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine,
       {_rating('rating')} AS rating, {_reviews('reviews')} AS reviews,
       {_load_time('uploaded_at')} AS uploaded_at
FROM staging_restaurants"""

CLEAN_MENU_SQL = f"""
SELECT restaurant_id, menu_item_name, menu_item_desc,
       {_price('menu_item_price')} AS menu_item_price,
       {_load_time('uploaded_at')} AS uploaded_at
FROM staging_menu"""

RESTAURANTS_CURRENT_SQL = f"WITH {RESTAURANTS_CURRENT_CTE}\nSELECT * FROM rc"

MENU_CURRENT_SQL = f"WITH {MENU_CURRENT_CTE}\nSELECT * FROM mc"

RESTAURANT_VERSIONS_SQL = f"""WITH {RESTAURANT_RANKED}
SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine, rating, reviews,
       uploaded_at, CAST(rn AS BIGINT) AS version_rank, prev_rating, prev_reviews,
       prev_uploaded_at, CAST(rating - prev_rating AS DECIMAL(18,4)) AS rating_change,
       reviews - prev_reviews AS review_change
FROM r_versions"""

MENU_VERSIONS_SQL = f"""WITH {MENU_RANKED}
SELECT restaurant_id, menu_item_name, menu_item_desc, menu_item_price, uploaded_at,
       CAST(rn AS BIGINT) AS version_rank, prev_price,
       CAST(menu_item_price - prev_price AS DECIMAL(18,4)) AS menu_item_price_change,
       prev_update_at
FROM m_versions"""

OVERVIEW_SQL = f"WITH {OVERVIEW_CTE}\nSELECT * FROM ov"

PRICE_BY_RESTAURANT_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT restaurant_id, {_mean2('menu_item_price')} AS average_price,
       CAST(count(*) AS BIGINT) AS number_of_menu_items
FROM mc WHERE menu_item_price IS NOT NULL GROUP BY restaurant_id"""

ITEMS_PER_RESTAURANT_SQL = f"""WITH {OVERVIEW_CTE}
SELECT restaurant_id, restaurant_cuisine, CAST(count(menu_item_name) AS BIGINT) AS number_of_menu_items
FROM ov GROUP BY restaurant_id, restaurant_cuisine"""

MENU_SIZE_BY_CUISINE_SQL = f"""WITH {OVERVIEW_CTE},
per_restaurant AS (
  SELECT restaurant_id, restaurant_cuisine, count(menu_item_name) AS n
  FROM ov GROUP BY restaurant_id, restaurant_cuisine)
SELECT restaurant_cuisine,
       CAST((2 * sum(n) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_items,
       CAST(count(*) AS BIGINT) AS number_of_restaurants
FROM per_restaurant GROUP BY restaurant_cuisine"""


def _price_profile(group: str, count_name: str) -> str:
    return f"""WITH {OVERVIEW_CTE}
SELECT {group}, CAST(count(*) AS BIGINT) AS {count_name},
       {_mean2('menu_item_price')} AS average_price,
       {_band_of_mean('menu_item_price')} AS price_range,
       {_band_counts('menu_item_price')}
FROM ov WHERE menu_item_price IS NOT NULL GROUP BY {group}"""


PRICE_PROFILE_BY_CUISINE_SQL = _price_profile("restaurant_cuisine", "number_of_restaurants")
PRICE_PROFILE_BY_AREA_SQL = _price_profile("restaurant_area", "number_of_items")


def _ratings(group: str) -> str:
    return f"""WITH {RESTAURANTS_CURRENT_CTE}
SELECT {group}, {_mean2('rating')} AS average_rating,
       CAST(sum(reviews) AS BIGINT) AS number_of_ratings,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS number_of_restaurants
FROM rc WHERE rating IS NOT NULL GROUP BY {group}"""


RATINGS_BY_CUISINE_SQL = _ratings("restaurant_cuisine")
RATINGS_BY_AREA_SQL = _ratings("restaurant_area")


# -- history over time -----------------------------------------------------------

ITEM_PRICES_CTE = f"""
ip AS (
  SELECT restaurant_id, menu_item_name, menu_item_desc, ts AS uploaded_at,
         max(p) AS menu_item_price
  FROM (SELECT restaurant_id, menu_item_name, menu_item_desc,
               {_price('menu_item_price')} AS p, {_load_time('uploaded_at')} AS ts
        FROM staging_menu)
  WHERE ts IS NOT NULL
  GROUP BY restaurant_id, menu_item_name, menu_item_desc, ts)"""

_ITEM = "restaurant_id, menu_item_name, menu_item_desc"

RATING_CHANGE_EVENTS_SQL = f"""WITH {RESTAURANT_RANKED}
SELECT restaurant_id, prev_uploaded_at AS from_uploaded_at, uploaded_at AS to_uploaded_at,
       prev_rating AS old_rating, rating AS new_rating,
       CAST(rating - prev_rating AS DECIMAL(18,4)) AS rating_change
FROM r_versions
WHERE rating IS NOT NULL AND prev_rating IS NOT NULL AND rating <> prev_rating"""

REVIEW_VELOCITY_SQL = f"""WITH {RESTAURANT_RANKED},
v AS (SELECT restaurant_id, reviews - prev_reviews AS review_change,
             (epoch_us(uploaded_at) - epoch_us(prev_uploaded_at)) / 86400000000.0 AS days
      FROM r_versions WHERE rn = 1 AND reviews IS NOT NULL AND prev_reviews IS NOT NULL)
SELECT restaurant_id, review_change, days,
       CASE WHEN days <> 0 THEN review_change / days END AS reviews_per_day
FROM v"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {ITEM_PRICES_CTE},
l AS (SELECT *, lag(uploaded_at) OVER w AS from_uploaded_at, lag(menu_item_price) OVER w AS old_price
      FROM ip WINDOW w AS (PARTITION BY {_ITEM} ORDER BY uploaded_at))
SELECT {_ITEM}, from_uploaded_at, uploaded_at AS to_uploaded_at, old_price,
       menu_item_price AS new_price, CAST(menu_item_price - old_price AS DECIMAL(18,4)) AS price_change
FROM l WHERE old_price IS NOT NULL AND menu_item_price IS NOT NULL AND old_price <> menu_item_price"""

MENU_HISTORY_SCD2_SQL = f"""WITH {ITEM_PRICES_CTE},
s AS (SELECT *, lag(menu_item_price) OVER w AS prev_p, row_number() OVER w AS n
      FROM ip WINDOW w AS (PARTITION BY {_ITEM} ORDER BY uploaded_at)),
st AS (SELECT * FROM s WHERE n = 1 OR prev_p IS DISTINCT FROM menu_item_price),
iv AS (SELECT {_ITEM}, menu_item_price, uploaded_at AS valid_from,
              lead(uploaded_at) OVER (PARTITION BY {_ITEM} ORDER BY uploaded_at) AS valid_to
       FROM st)
SELECT *, valid_to IS NULL AS is_current FROM iv"""

RESTAURANT_STATES_CTE = f"""{RESTAURANT_RANKED},
s AS (SELECT *, row_number() OVER w AS n,
             lag(restaurant_name) OVER w AS p1, lag(restaurant_area) OVER w AS p2,
             lag(restaurant_cuisine) OVER w AS p3, lag(rating) OVER w AS p4,
             lag(reviews) OVER w AS p5
      FROM r_ranked WHERE uploaded_at IS NOT NULL
      WINDOW w AS (PARTITION BY restaurant_id ORDER BY rn DESC)),
st AS (SELECT * FROM s WHERE n = 1 OR p1 IS DISTINCT FROM restaurant_name
         OR p2 IS DISTINCT FROM restaurant_area OR p3 IS DISTINCT FROM restaurant_cuisine
         OR p4 IS DISTINCT FROM rating OR p5 IS DISTINCT FROM reviews),
iv AS (SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine, rating, reviews,
              uploaded_at AS valid_from,
              lead(uploaded_at) OVER (PARTITION BY restaurant_id ORDER BY rn DESC) AS valid_to
       FROM st)"""

RESTAURANT_HISTORY_SCD2_SQL = f"""WITH {RESTAURANT_STATES_CTE}
SELECT *, valid_to IS NULL AS is_current FROM iv"""

# The default moment of the point-in-time views.
AS_OF = "TIMESTAMP '2024-02-15 00:00:00'"

RESTAURANTS_AS_OF_SQL = f"""WITH {RESTAURANT_STATES_CTE}
SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine, rating, reviews, valid_from
FROM iv WHERE valid_from <= {AS_OF} AND (valid_to IS NULL OR valid_to > {AS_OF})"""

MENU_PRICES_AS_OF_SQL = f"""WITH {ITEM_PRICES_CTE},
s AS (SELECT *, lag(menu_item_price) OVER w AS prev_p, row_number() OVER w AS n
      FROM ip WINDOW w AS (PARTITION BY {_ITEM} ORDER BY uploaded_at)),
st AS (SELECT * FROM s WHERE n = 1 OR prev_p IS DISTINCT FROM menu_item_price),
iv AS (SELECT {_ITEM}, menu_item_price, uploaded_at AS valid_from,
              lead(uploaded_at) OVER (PARTITION BY {_ITEM} ORDER BY uploaded_at) AS valid_to
       FROM st)
SELECT {_ITEM}, menu_item_price, valid_from FROM iv
WHERE valid_from <= {AS_OF} AND (valid_to IS NULL OR valid_to > {AS_OF})"""

RESTAURANTS_IN_LATEST_RUN_SQL = f"""WITH {RESTAURANT_RANKED},
latest AS (SELECT max(uploaded_at) AS m FROM r_typed),
ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY restaurant_id ORDER BY
      restaurant_name DESC NULLS LAST, restaurant_area DESC NULLS LAST,
      restaurant_cuisine DESC NULLS LAST, rating DESC NULLS LAST, reviews DESC NULLS LAST,
      rating_text DESC NULLS LAST, reviews_text DESC NULLS LAST,
      uploaded_at_text DESC NULLS LAST) AS k
  FROM r_typed t, latest WHERE t.uploaded_at = latest.m)
SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine, rating, reviews, uploaded_at
FROM ranked WHERE k = 1"""

RESTAURANTS_MISSING_FROM_LATEST_RUN_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE},
runs AS (SELECT DISTINCT uploaded_at AS ts FROM r_typed WHERE uploaded_at IS NOT NULL)
SELECT restaurant_id, restaurant_name, restaurant_cuisine, uploaded_at AS last_seen,
       CAST((SELECT count(*) FROM runs WHERE runs.ts > rc.uploaded_at) AS BIGINT) AS runs_missed
FROM rc WHERE uploaded_at < (SELECT max(ts) FROM runs)"""

RESTAURANT_RUN_SUMMARY_SQL = f"""WITH {RESTAURANT_RANKED},
per AS (
  SELECT restaurant_id, uploaded_at, rating, row_number() OVER (
      PARTITION BY restaurant_id, uploaded_at ORDER BY restaurant_name DESC NULLS LAST,
      restaurant_area DESC NULLS LAST, restaurant_cuisine DESC NULLS LAST, rating DESC NULLS LAST,
      reviews DESC NULLS LAST, rating_text DESC NULLS LAST, reviews_text DESC NULLS LAST,
      uploaded_at_text DESC NULLS LAST) AS k
  FROM r_typed WHERE uploaded_at IS NOT NULL),
one AS (SELECT * FROM per WHERE k = 1),
firsts AS (SELECT restaurant_id, min(uploaded_at) AS f FROM one GROUP BY restaurant_id)
SELECT o.uploaded_at, CAST(count(*) AS BIGINT) AS restaurants,
       CAST(count(*) FILTER (WHERE o.uploaded_at = firsts.f) AS BIGINT) AS new_restaurants,
       CAST(count(o.rating) AS BIGINT) AS rated_restaurants,
       {_mean2('o.rating')} AS average_rating
FROM one o JOIN firsts ON o.restaurant_id = firsts.restaurant_id
GROUP BY o.uploaded_at"""

MENU_RUN_SUMMARY_SQL = f"""WITH {ITEM_PRICES_CTE},
f AS (SELECT {_ITEM}, min(uploaded_at) AS first_at FROM ip GROUP BY {_ITEM}),
items AS (
  SELECT ip.uploaded_at, CAST(count(DISTINCT ip.restaurant_id) AS BIGINT) AS restaurants,
         CAST(count(*) AS BIGINT) AS items, CAST(count(ip.menu_item_price) AS BIGINT) AS priced_items,
         CAST(count(*) FILTER (WHERE ip.uploaded_at = f.first_at) AS BIGINT) AS new_items
  FROM ip JOIN f ON ip.restaurant_id IS NOT DISTINCT FROM f.restaurant_id
   AND ip.menu_item_name IS NOT DISTINCT FROM f.menu_item_name
   AND ip.menu_item_desc IS NOT DISTINCT FROM f.menu_item_desc
  GROUP BY ip.uploaded_at),
dr AS (SELECT ts AS uploaded_at, CAST(count(*) AS BIGINT) AS distinct_rows
       FROM (SELECT {_load_time('uploaded_at')} AS ts FROM (SELECT DISTINCT * FROM staging_menu))
       WHERE ts IS NOT NULL GROUP BY ts)
SELECT items.uploaded_at, restaurants, items, priced_items, new_items, distinct_rows
FROM items JOIN dr ON items.uploaded_at = dr.uploaded_at"""

MENU_CHANGES_BETWEEN_RUNS_SQL = f"""WITH {ITEM_PRICES_CTE},
rr AS (SELECT DISTINCT restaurant_id, uploaded_at FROM ip),
pairs AS (SELECT restaurant_id, lag(uploaded_at) OVER (PARTITION BY restaurant_id ORDER BY uploaded_at) AS f,
                 uploaded_at AS t FROM rr),
pp AS (SELECT * FROM pairs WHERE f IS NOT NULL),
later AS (SELECT pp.restaurant_id, pp.f, pp.t, ip.menu_item_name, ip.menu_item_desc, ip.menu_item_price
          FROM pp JOIN ip ON ip.restaurant_id = pp.restaurant_id AND ip.uploaded_at = pp.t),
earlier AS (SELECT pp.restaurant_id, pp.f, pp.t, ip.menu_item_name, ip.menu_item_desc, ip.menu_item_price
            FROM pp JOIN ip ON ip.restaurant_id = pp.restaurant_id AND ip.uploaded_at = pp.f),
cmp AS (SELECT coalesce(l.restaurant_id, e.restaurant_id) AS rid, coalesce(l.f, e.f) AS f,
               coalesce(l.t, e.t) AS t, l.menu_item_name AS ln, e.menu_item_name AS en,
               l.menu_item_price AS lp, e.menu_item_price AS ep
        FROM later l FULL JOIN earlier e
          ON l.restaurant_id = e.restaurant_id AND l.t = e.t AND l.menu_item_name = e.menu_item_name
         AND l.menu_item_desc IS NOT DISTINCT FROM e.menu_item_desc)
SELECT rid AS restaurant_id, f AS from_uploaded_at, t AS to_uploaded_at,
       CAST(count(*) FILTER (WHERE en IS NULL) AS BIGINT) AS items_added,
       CAST(count(*) FILTER (WHERE ln IS NULL) AS BIGINT) AS items_removed,
       CAST(count(*) FILTER (WHERE ln IS NOT NULL AND en IS NOT NULL AND lp IS NOT NULL
                             AND ep IS NOT NULL AND lp <> ep) AS BIGINT) AS items_repriced,
       CAST(count(*) FILTER (WHERE ln IS NOT NULL AND en IS NOT NULL AND NOT coalesce(lp <> ep, FALSE))
            AS BIGINT) AS items_unchanged
FROM cmp GROUP BY rid, f, t"""

PRICE_INDEX_BY_RUN_SQL = f"""WITH {ITEM_PRICES_CTE},
runs AS (SELECT uploaded_at, lag(uploaded_at) OVER (ORDER BY uploaded_at) AS prev
         FROM (SELECT DISTINCT uploaded_at FROM ip)),
m AS (SELECT r.uploaded_at, count(*) AS n, sum(a.menu_item_price) AS now_sum,
             sum(b.menu_item_price) AS then_sum
      FROM runs r JOIN ip a ON a.uploaded_at = r.uploaded_at
      JOIN ip b ON b.uploaded_at = r.prev AND a.restaurant_id = b.restaurant_id
       AND a.menu_item_name = b.menu_item_name AND a.menu_item_desc IS NOT DISTINCT FROM b.menu_item_desc
      WHERE a.menu_item_price IS NOT NULL AND b.menu_item_price IS NOT NULL
      GROUP BY r.uploaded_at),
x AS (SELECT r.uploaded_at, CAST(coalesce(m.n, 0) AS BIGINT) AS matched_items,
             CAST(m.now_sum AS DOUBLE) / CAST(m.then_sum AS DOUBLE) AS ratio
      FROM runs r LEFT JOIN m ON r.uploaded_at = m.uploaded_at)
SELECT uploaded_at, matched_items, ratio,
       product(coalesce(ratio, 1.0)) OVER (ORDER BY uploaded_at
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_index
FROM x"""

MENU_ITEM_LIFETIMES_SQL = f"""
SELECT {_ITEM}, min(ts) AS first_seen, max(ts) AS last_seen,
       CAST(count(DISTINCT ts) AS BIGINT) AS observations, min(p) AS min_price, max(p) AS max_price
FROM (SELECT {_ITEM}, {_price('menu_item_price')} AS p, {_load_time('uploaded_at')} AS ts
      FROM staging_menu)
GROUP BY {_ITEM}"""

RESTAURANT_LIFETIMES_SQL = f"""WITH
t AS (SELECT restaurant_id, {_rating('rating')} AS r, {_load_time('uploaded_at')} AS ts
      FROM staging_restaurants),
runs AS (SELECT DISTINCT ts FROM t WHERE ts IS NOT NULL),
l AS (SELECT restaurant_id, min(ts) AS first_seen, max(ts) AS last_seen,
             count(DISTINCT ts) AS runs_seen, min(r) AS min_rating, max(r) AS max_rating
      FROM t GROUP BY restaurant_id)
SELECT restaurant_id, first_seen, last_seen, CAST(runs_seen AS BIGINT) AS runs_seen,
       CASE WHEN first_seen IS NOT NULL THEN
         CAST((SELECT count(*) FROM runs WHERE runs.ts BETWEEN l.first_seen AND l.last_seen) AS BIGINT) END
         AS runs_span, min_rating, max_rating
FROM l"""

# -- data checks ------------------------------------------------------------------

_PARSERS = {
    "staging_restaurants": {"rating": _rating, "reviews": _reviews, "uploaded_at": _load_time},
    "staging_menu": {"menu_item_price": _price, "uploaded_at": _load_time},
}
_COLUMNS = {
    "staging_restaurants": ["restaurant_id", "restaurant_name", "restaurant_area",
                            "restaurant_cuisine", "rating", "reviews", "uploaded_at"],
    "staging_menu": ["restaurant_id", "menu_item_name", "menu_item_desc", "menu_item_price",
                     "uploaded_at"],
}

STAGING_PARSE_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL AND ({parse(c)}) IS NULL GROUP BY {c}"
    for t, cols in _PARSERS.items() for c, parse in cols.items())

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count, "
    f"CAST(count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) "
    f"AS BIGINT) AS padded_count, "
    f"CAST(count(*) FILTER (WHERE length({c}) > 255) AS BIGINT) AS over_255_count, "
    + (f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({_PARSERS[t][c](c)}) IS NULL) AS BIGINT)"
       if c in _PARSERS[t] else "CAST(NULL AS BIGINT)")
    + f" AS unparsed_count FROM {t}"
    for t, cols in _COLUMNS.items() for c in cols)

ORPHAN_MENU_ITEMS_SQL = f"""WITH {MENU_CURRENT_CTE},
o AS (SELECT restaurant_id, min({_load_time('uploaded_at')}) AS first_seen,
             max({_load_time('uploaded_at')}) AS last_seen
      FROM staging_menu
      WHERE restaurant_id NOT IN (SELECT restaurant_id FROM staging_restaurants
                                  WHERE restaurant_id IS NOT NULL)
      GROUP BY restaurant_id)
SELECT o.restaurant_id,
       CAST((SELECT count(*) FROM mc WHERE mc.restaurant_id = o.restaurant_id) AS BIGINT) AS current_items,
       first_seen, last_seen
FROM o"""

RESTAURANTS_WITHOUT_MENU_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}
SELECT restaurant_id, restaurant_name, restaurant_cuisine, uploaded_at FROM rc
WHERE restaurant_id NOT IN (SELECT restaurant_id FROM staging_menu WHERE restaurant_id IS NOT NULL)"""

DEDUPE_STAGING_RESTAURANTS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM staging_restaurants GROUP BY ALL"""

DEDUPE_STAGING_MENU_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM staging_menu GROUP BY ALL"""

# -- reports over the current tables ---------------------------------------------------

PRICE_BANDS_BY_RESTAURANT_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS items, {_band_counts('menu_item_price')}
FROM mc WHERE menu_item_price IS NOT NULL GROUP BY restaurant_id"""

MENU_ITEM_PRICE_BANDS_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT {_ITEM}, menu_item_price,
       CASE WHEN menu_item_price <= 8 THEN 'Low Price' WHEN menu_item_price <= 10 THEN 'Medium Price'
            WHEN menu_item_price <= 13 THEN 'High Price' ELSE 'Very High Price' END AS price_range
FROM mc WHERE menu_item_price IS NOT NULL"""

TOP_PRICE_INCREASES_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY menu_item_price_change DESC, restaurant_id,
              menu_item_name, menu_item_desc) AS BIGINT) AS rank_no,
         {_ITEM}, menu_item_price, menu_item_price_change
  FROM mc WHERE menu_item_price_change > 0)
WHERE rank_no <= 20"""

TOP_RATED_BY_CUISINE_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}
SELECT * FROM (
  SELECT restaurant_cuisine, CAST(row_number() OVER (PARTITION BY restaurant_cuisine
             ORDER BY rating DESC, reviews DESC NULLS LAST, restaurant_id) AS BIGINT) AS rank_no,
         restaurant_id, restaurant_name, rating, reviews
  FROM rc WHERE rating IS NOT NULL)
WHERE rank_no <= 3"""

RATING_DROP_ALERTS_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}
SELECT restaurant_id, restaurant_name, restaurant_area, restaurant_cuisine, rating, prev_rating,
       rating_change
FROM rc WHERE rating_change <= -0.3"""

CUISINE_AREA_ROLLUP_SQL = f"""WITH {OVERVIEW_CTE}
SELECT restaurant_cuisine, restaurant_area, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS restaurants,
       {_mean2('menu_item_price')} AS average_price
FROM ov WHERE menu_item_price IS NOT NULL
GROUP BY ROLLUP (restaurant_cuisine, restaurant_area)"""

PRICE_QUANTILES_BY_CUISINE_SQL = f"""WITH {OVERVIEW_CTE},
p AS (SELECT restaurant_cuisine, menu_item_price AS x,
             row_number() OVER (PARTITION BY restaurant_cuisine ORDER BY menu_item_price) AS pos,
             count(*) OVER (PARTITION BY restaurant_cuisine) AS n
      FROM ov WHERE menu_item_price IS NOT NULL)
SELECT restaurant_cuisine, CAST(max(n) AS BIGINT) AS items,
       max(x) FILTER (WHERE pos = (n + 1) // 2) AS median_price,
       max(x) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_price,
       min(x) AS min_price, max(x) AS max_price
FROM p GROUP BY restaurant_cuisine"""

PRICE_DISPERSION_BY_RESTAURANT_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS items, min(menu_item_price) AS min_price,
       max(menu_item_price) AS max_price, stddev_pop(CAST(menu_item_price AS DOUBLE)) AS price_stddev
FROM mc WHERE menu_item_price IS NOT NULL GROUP BY restaurant_id"""

WEIGHTED_RATINGS_BY_CUISINE_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE},
w AS (SELECT restaurant_cuisine, count(*) AS restaurants, sum(reviews) AS r,
             sum(CAST(rating * 10000 AS HUGEINT) * reviews) AS s
      FROM rc WHERE rating IS NOT NULL AND reviews > 0 GROUP BY restaurant_cuisine)
SELECT restaurant_cuisine, CAST(restaurants AS BIGINT) AS restaurants,
       CAST(r AS BIGINT) AS total_reviews,
       CAST(CAST((2 * s + 100 * r) // (200 * r) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS weighted_rating
FROM w"""

CUISINE_SHARE_BY_AREA_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE},
c AS (SELECT restaurant_area, restaurant_cuisine, count(*) AS n FROM rc GROUP BY ALL)
SELECT restaurant_area, restaurant_cuisine, CAST(n AS BIGINT) AS restaurants,
       n / sum(n) OVER (PARTITION BY restaurant_area) AS share
FROM c"""

UNPRICED_ITEM_SHARE_BY_CUISINE_SQL = f"""WITH {OVERVIEW_CTE}
SELECT restaurant_cuisine, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE menu_item_price IS NULL) AS BIGINT) AS unpriced_items,
       count(*) FILTER (WHERE menu_item_price IS NULL) / count(*) AS unpriced_share
FROM ov WHERE menu_item_name IS NOT NULL GROUP BY restaurant_cuisine"""

PRICE_CHANGE_BY_CUISINE_SQL = f"""WITH {OVERVIEW_CTE}
SELECT restaurant_cuisine, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE menu_item_price_change > 0) AS BIGINT) AS raised,
       CAST(count(*) FILTER (WHERE menu_item_price_change < 0) AS BIGINT) AS lowered,
       CAST(count(*) FILTER (WHERE menu_item_price_change = 0) AS BIGINT) AS unchanged,
       {_mean2('menu_item_price_change')} AS average_change
FROM ov WHERE menu_item_price_change IS NOT NULL GROUP BY restaurant_cuisine"""


def _normalized(c: str) -> str:
    return f"lower(regexp_replace(regexp_replace({c}, '\\s+', ' ', 'g'), '^ | $', '', 'g'))"


DISH_PRICES_ACROSS_RESTAURANTS_SQL = f"""WITH {MENU_CURRENT_CTE}
SELECT {_normalized('menu_item_name')} AS dish_name,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS restaurants, CAST(count(*) AS BIGINT) AS items,
       {_mean2('menu_item_price')} AS average_price, min(menu_item_price) AS min_price,
       max(menu_item_price) AS max_price
FROM mc WHERE menu_item_price IS NOT NULL GROUP BY dish_name"""

FREQUENT_DISH_NAMES_SQL = f"""WITH {MENU_CURRENT_CTE},
d AS (SELECT {_normalized('menu_item_name')} AS dish_name, count(DISTINCT restaurant_id) AS restaurants
      FROM mc GROUP BY dish_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY restaurants DESC, dish_name) AS BIGINT) AS rank_no,
         dish_name, CAST(restaurants AS BIGINT) AS restaurants FROM d)
WHERE rank_no <= 50"""

CHAIN_RESTAURANTS_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}
SELECT {_normalized('restaurant_name')} AS chain_name,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS restaurants,
       CAST(count(DISTINCT restaurant_area) AS BIGINT) AS areas,
       CAST(count(DISTINCT restaurant_cuisine) AS BIGINT) AS cuisines
FROM rc GROUP BY chain_name HAVING count(DISTINCT restaurant_id) >= 2"""


# -- the crawl's pages ----------------------------------------------------------------

PRICE_POSITION_BY_RESTAURANT_SQL = f"""WITH {MENU_CURRENT_CTE},
own AS (SELECT {_normalized('menu_item_name')} AS dish_name, restaurant_id, CAST(avg(menu_item_price) AS DOUBLE) AS price
        FROM mc WHERE menu_item_price > 0 GROUP BY ALL)
SELECT a.restaurant_id, count(*) AS compared_dishes, avg(a.price / a.market) AS relative_price
FROM (SELECT x.restaurant_id, x.dish_name, x.price, avg(y.price) AS market
      FROM own x JOIN own y ON x.dish_name = y.dish_name AND x.restaurant_id <> y.restaurant_id GROUP BY ALL) a
GROUP BY a.restaurant_id"""

BEST_VALUE_BY_AREA_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}, p AS ({PRICE_BY_RESTAURANT_SQL}),
c AS (SELECT restaurant_id, restaurant_name, restaurant_area, rating, average_price
      FROM rc JOIN p USING (restaurant_id) WHERE rating IS NOT NULL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o WHERE o.restaurant_area = c.restaurant_area AND o.average_price <= c.average_price
    AND o.rating >= c.rating AND (o.average_price < c.average_price OR o.rating > c.rating))"""

PRICE_ALERTS_BY_RESTAURANT_SQL = f"""WITH now AS ({PRICE_BY_RESTAURANT_SQL}),
kept AS (SELECT * FROM staging_menu WHERE {_load_time('uploaded_at')} IS DISTINCT FROM
           (SELECT max({_load_time('uploaded_at')}) FROM staging_menu)),
past AS ({PRICE_BY_RESTAURANT_SQL.replace('staging_menu', 'kept')})
SELECT restaurant_id, past.average_price AS previous_average_price, now.average_price,
       now.average_price - past.average_price AS price_change
FROM past JOIN now USING (restaurant_id) WHERE abs(now.average_price - past.average_price) > 0.20"""

ACCEPTED_LISTING_PAGES_SQL = """
WITH ends AS (
  SELECT location, min(page) FILTER (WHERE page > 1 AND status = 200 AND final_url <> url) AS end_page
  FROM listing_pages GROUP BY location)
SELECT fetch_id, p.location, page FROM listing_pages p JOIN ends ON p.location = ends.location
WHERE status = 200 AND (end_page IS NULL OR page < end_page)"""

CUISINE_PRICE_TREND_SQL = f"""WITH {RESTAURANTS_CURRENT_CTE}, {ITEM_PRICES_CTE.lstrip()}
SELECT ip.uploaded_at, rc.restaurant_cuisine, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT ip.restaurant_id) AS BIGINT) AS restaurants,
       {_mean2('ip.menu_item_price')} AS average_price
FROM ip JOIN rc ON ip.restaurant_id = rc.restaurant_id
WHERE ip.menu_item_price IS NOT NULL
GROUP BY ip.uploaded_at, rc.restaurant_cuisine"""

MENU_RUN_COUNTS_SQL = f"""
SELECT ts AS uploaded_at, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS restaurants
FROM (SELECT DISTINCT *, {_load_time('uploaded_at')} AS ts FROM staging_menu)
GROUP BY ts"""

DUPLICATE_LISTING_GROUPS_SQL = f"""WITH RECURSIVE
e AS (SELECT DISTINCT restaurant_id AS id,
             {_normalized('restaurant_name')} || chr(1) || restaurant_area AS link
      FROM staging_restaurants
      WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL AND restaurant_area IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b ON a.link = b.link),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src)
SELECT src AS restaurant_id, min(dst) AS group_id, CAST(count(DISTINCT dst) AS BIGINT) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2"""

RESTAURANT_CHURN_BY_RUN_SQL = f"""WITH
seen AS (SELECT DISTINCT restaurant_id, {_load_time('uploaded_at')} AS ts FROM staging_restaurants),
s AS (SELECT * FROM seen WHERE ts IS NOT NULL),
runs AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev_ts FROM (SELECT DISTINCT ts FROM s)),
firsts AS (SELECT restaurant_id, min(ts) AS f FROM s GROUP BY restaurant_id)
SELECT r.ts AS uploaded_at,
  CAST((SELECT count(*) FROM s WHERE s.ts = r.ts) AS BIGINT) AS listed,
  CAST((SELECT count(*) FROM firsts WHERE firsts.f = r.ts) AS BIGINT) AS new_restaurants,
  CAST((SELECT count(*) FROM s JOIN firsts USING (restaurant_id)
        WHERE s.ts = r.ts AND firsts.f < r.prev_ts
          AND NOT EXISTS (SELECT 1 FROM s p WHERE p.restaurant_id = s.restaurant_id AND p.ts = r.prev_ts))
       AS BIGINT) AS returned,
  CAST((SELECT count(*) FROM s p WHERE p.ts = r.prev_ts
          AND NOT EXISTS (SELECT 1 FROM s c WHERE c.restaurant_id = p.restaurant_id AND c.ts = r.ts))
       AS BIGINT) AS dropped
FROM runs r"""
