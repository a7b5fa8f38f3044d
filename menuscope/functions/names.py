"""Normalising dish and restaurant names for matching across restaurants."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode).

    White space is Unicode white space (a no-break space counts). Accents stay,
    so 'Crème' and 'Creme' remain two names.
    """
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
