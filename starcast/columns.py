"""Key columns shared by all rating tables, and the two axes of the rating matrix."""

from __future__ import annotations

from dataclasses import dataclass

PAIR_COLUMNS = ["user_id", "movie_id"]


@dataclass(frozen=True)
class Side:
    """An axis of the rating matrix (users or movies), passed to operators that support either."""

    name: str
    key: str

    @property
    def other(self) -> Side:
        return MOVIES if self == USERS else USERS


USERS = Side("user", "user_id")
MOVIES = Side("movie", "movie_id")
SIDES = (USERS, MOVIES)
