"""Column expressions that parse logged API request paths into routes.

A path is split at ``/`` and every piece percent-decoded (``+`` stays a
plus sign; a piece with a broken escape is kept as written).  A route
matches when the pieces have the route's shape and every variable piece is
non-empty, so a trailing slash matches nothing.  The two fixed count paths
win over the daily page route, whose two pieces could also match them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTES = ("daily_page", "yearly_page", "daily_count", "yearly_count", "daily_lookup", "yearly_lookup")
ANSWERED_METHODS = ("GET", "HEAD")  # HEAD is answered like GET
_INTEGER = r"^-?[0-9]+\z"
_LONG_MAX = 9223372036854775807


def decoded_pieces(path: Column | str) -> Column:
    """The path's pieces, split at ``/`` and percent-decoded."""
    pieces = F.split(F.col(path) if isinstance(path, str) else path, "/", -1)
    return F.transform(
        pieces,
        lambda p: F.coalesce(F.try_url_decode(F.regexp_replace(p, r"\+", "%2B")), p),
    )


def route_of(pieces: Column) -> Column:
    """The route name a decoded piece array matches, or NULL."""
    n = F.size(pieces)

    def at(i: int) -> Column:
        return F.get(pieces, i)

    def filled(*idx: int) -> Column:
        cond = F.lit(True)
        for i in idx:
            cond = cond & (F.length(at(i)) > 0)
        return cond

    prefix = (at(0) == "") & (at(1) == "api") & (at(2) == "weather")
    return (
        F.when(~prefix, F.lit(None).cast("string"))
        .when((n == 5) & (at(3) == "transf") & (at(4) == "count"), "daily_count")
        .when((n == 5) & (at(3) == "agg") & (at(4) == "count"), "yearly_count")
        .when((n == 5) & filled(3, 4), "daily_page")
        .when((n == 6) & (at(3) == "stats") & filled(4, 5), "yearly_page")
        .when((n == 6) & (at(3) == "filter") & filled(4, 5), "daily_lookup")
        .when((n == 7) & (at(3) == "stats") & (at(4) == "filter") & filled(5, 6), "yearly_lookup")
    )


def is_integer(text: Column) -> Column:
    """True when ``text`` is an optional minus sign and digits."""
    return F.coalesce(text.rlike(_INTEGER), F.lit(False))


def integer_bound(text: Column) -> Column:
    """An integer bound as a long; values past the long range are clamped."""
    big = F.when(is_integer(text), text.try_cast("decimal(38,0)"))
    clamped = F.when(big.isNotNull(), F.least(F.greatest(big, F.lit(-_LONG_MAX - 1).cast("decimal(38,0)")),
                                              F.lit(_LONG_MAX).cast("decimal(38,0)")))
    huge = F.when(is_integer(text) & big.isNull(),
                  F.when(text.startswith("-"), F.lit(-_LONG_MAX - 1)).otherwise(F.lit(_LONG_MAX)))
    return F.coalesce(clamped.cast("long"), huge.cast("long"))
