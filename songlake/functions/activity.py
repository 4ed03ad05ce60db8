"""Column functions over activity-log fields: plays, platforms and state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page value of a song play.
PLAY_PAGE = "NextSong"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page: Column | str = "page") -> Column:
    """True when the action is a song play (page exactly 'NextSong', case-sensitive)."""
    return _col(page) == F.lit(PLAY_PAGE)


def is_known_user(user_id: Column | str = "userId") -> Column:
    """True for a logged-in user: the id is neither NULL nor the empty string."""
    c = _col(user_id)
    return c.isNotNull() & (c != F.lit(""))


def platform(user_agent: Column | str = "userAgent") -> Column:
    """Device platform read from the browser string; the first rule that applies wins.

    Rules, in order, with case-sensitive substring tests: NULL gives 'Unknown'; 'iPhone';
    'Windows'; 'Macintosh' gives 'Mac'; 'Linux'; anything else is 'Other'.
    """
    ua = _col(user_agent)
    return (
        F.when(ua.isNull(), F.lit("Unknown"))
        .when(ua.contains("iPhone"), F.lit("iPhone"))
        .when(ua.contains("Windows"), F.lit("Windows"))
        .when(ua.contains("Macintosh"), F.lit("Mac"))
        .when(ua.contains("Linux"), F.lit("Linux"))
        .otherwise(F.lit("Other"))
    )


def state_codes(location: Column | str = "location") -> Column:
    """Distinct state codes of a location ``City, ST`` or ``A-B, ST-ST``: the text after the
    last comma, trimmed of blanks, split on '-'. NULL when there is no comma."""
    loc = _col(location)
    tail = F.trim(F.substring_index(loc, ",", -1))
    return F.when(loc.contains(","), F.array_distinct(F.split(tail, "-")))


def level_rank(level: Column | str = "level") -> Column:
    """Sort rank of a subscription level where 'paid' comes before 'free' (smaller first)."""
    lv = _col(level)
    return F.when(lv == "paid", 0).when(lv == "free", 1).when(lv.isNotNull(), 2).otherwise(3)
