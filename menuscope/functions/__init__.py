"""Column expressions: parsing raw text, normalising names, price bands and exact means."""

from .parsing import (id_from_href, parse_load_time, parse_price, parse_rating,
                      parse_reviews)
from .measures import (PRICE_BANDS, exact_mean, price_band, price_band_of_mean,
                       price_band_counts)
from .names import normalize_name

__all__ = ["id_from_href", "parse_load_time", "parse_price", "parse_rating",
           "parse_reviews", "PRICE_BANDS", "exact_mean", "price_band",
           "price_band_of_mean", "price_band_counts", "normalize_name"]
