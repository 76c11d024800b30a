"""Track rating updates with a native streaming aggregation, without Python UDFs.

A streaming aggregation emits a pair's new value but not its previous one, so it cannot produce a
delta for each update. It can, however, retain the pair's initial rating. That rating is counted
exactly once, and the current rating's offset from it is emitted as a *correction* that supersedes
any earlier one. State is six numbers per pair regardless of how often it is rated, and rows are
partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.columns import PAIR_COLUMNS
from starcast.functions.stars import MAX_STARS
from starcast.sources.tables import filter_valid_ratings

# In a stream this is the micro-batch start time, which is checkpointed and so stable on replay.
_BATCH_TIME_EXPR = "unix_millis(current_timestamp())"
_NUM_STAR_VALUES = MAX_STARS + 1


def track_rating_updates(rating_log: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, is_new, booked, correction)`` for each micro-batch's pairs.

    ``booked`` is the pair's lowest rating in its first batch, the one where ``is_new`` is true.
    ``correction`` is the rating with the highest ``rating_id`` minus ``booked``, or null as long as
    all of the pair's ratings are equal.
    """
    ratings_df = filter_valid_ratings(rating_log).selectExpr(
        *PAIR_COLUMNS, "rating_id", "rating", f"{_BATCH_TIME_EXPR} AS seen_at"
    )
    pair_state_df = ratings_df.groupBy(PAIR_COLUMNS).agg(
        expr(f"min(seen_at * {_NUM_STAR_VALUES} + rating) AS opening"),
        expr("max(seen_at) AS last_seen_at"),
        expr("max_by(rating, rating_id) AS rating"),
        expr("min(rating) < max(rating) AS is_disputed"),
    )
    is_new = f"""CASE WHEN opening div {_NUM_STAR_VALUES} < {_BATCH_TIME_EXPR} THEN false
                      WHEN last_seen_at = {_BATCH_TIME_EXPR} THEN true
                      ELSE raise_error('the clock is behind that of an earlier batch') END"""
    return pair_state_df.selectExpr(
        *PAIR_COLUMNS,
        f"{is_new} AS is_new",
        f"opening % {_NUM_STAR_VALUES} AS booked",
        f"if(is_disputed, rating - opening % {_NUM_STAR_VALUES}, NULL) AS correction",
    )
