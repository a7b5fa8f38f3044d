"""Parsing the history's raw text into typed values.

Each parser is a native column expression (it stays inside whole-stage
codegen). A value that does not match its format becomes NULL rather than
failing the job; ``operators.quality`` reports those values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers as the history writes them: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# Load times: 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to 6 digits.
LOAD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Fixed decimal type of ratings, prices and their changes: four places, halves
# rounded away from zero by the cast.
DECIMAL_TYPE = "decimal(18,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_spaces(c: Column) -> Column:
    # trim() removes ASCII spaces only (no regex); a no-break space or a tab
    # keeps the value unparseable.
    return F.trim(c)


def _decimal_or_null(text: Column) -> Column:
    text = _strip_spaces(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(DECIMAL_TYPE))


def parse_rating(c: Column | str) -> Column:
    """'5.5/6' -> 5.5 and '4/6' -> 4 (no rescaling); 'New' or '5,2/6' -> NULL."""
    return _decimal_or_null(F.replace(_col(c), F.lit("/6"), F.lit("")))


def parse_reviews(c: Column | str) -> Column:
    """'20 reviews' -> 20; '1 review' and '1,455 reviews' -> NULL."""
    text = _strip_spaces(F.replace(_col(c), F.lit(" reviews"), F.lit("")))
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """'€7.50' and '7,50 €' -> 7.50, '€1,234' -> 1.234; 'from €8.10' -> NULL."""
    return _decimal_or_null(F.translate(_col(c), ",€", "."))


def parse_load_time(c: Column | str) -> Column:
    """Load-time text to a zoneless timestamp; anything else -> NULL."""
    c = _col(c)
    return F.when(c.rlike(LOAD_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def id_from_href(c: Column | str) -> Column:
    """Text after the last '/': a query string stays, a trailing '/' gives ''."""
    return F.substring_index(_col(c), "/", -1)
