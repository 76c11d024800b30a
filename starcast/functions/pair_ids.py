"""Format and parse user-movie pair ids: ``r512_c17`` is user 512 and movie 17."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

# Up to 18 digits always fit in a 64-bit integer.
PAIR_ID_PATTERN = r"r([0-9]{1,18})_c([0-9]{1,18})"


def format_pair_id(
    user: Column | str = "user_id", movie: Column | str = "movie_id"
) -> Column:
    """Format a pair id, without leading zeros."""
    return concat(lit("r"), user, lit("_c"), movie)


def parse_pair_id(pair_id: Column | str, offset: int = 0) -> dict[str, Column]:
    """Parse a pair id into ``user_id`` and ``movie_id`` expressions for ``withColumns``.

    Both are null if the id is malformed. ``offset=-1`` converts one-based ids to zero-based matrix
    indices.
    """
    # Unlike $, the anchor \z does not accept a trailing line break.
    return {
        name: regexp_extract(pair_id, rf"\A{PAIR_ID_PATTERN}\z", group).try_cast(
            "bigint"
        )
        + offset
        for group, name in enumerate(("user_id", "movie_id"), start=1)
    }
