"""User-user and movie-movie similarity computed from co-ratings.

In these modules, *entities* are the side being compared and *links* are the other side: two users
are linked by a movie that both rated, and two movies by a user who rated both.
"""
