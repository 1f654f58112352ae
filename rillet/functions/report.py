"""Report lines of the jobs, built with ``format_string``.

``format_string`` uses Java's formatter, so ``%.2f`` rounds half away from zero from the shortest
decimal form of the double, as Java prints it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three report line layouts.
ENGAGEMENT_LINE = "Number of registered players: %d; Online players: %d; Rate of online users: %s"
OFFLINE_WINDOW_LINE = "Window: [TimeWindow{start=%d, end=%d}]; Number of people without offline event: %d"
WORD_WINDOW_LINE = "Word: %s; Window: %d - %d; count: %d"


def engagement_rate(registrations: Column, online: Column) -> Column:
    """``online / registrations * 100.0`` in doubles; NULL when there are no registrations."""
    return F.when(
        registrations != 0, online.cast("double") / registrations.cast("double") * F.lit(100.0)
    )


def rate_text(registrations: Column, online: Column, rate: Column) -> Column:
    """The rate with two decimals; with no registrations, what the division printed in Java."""
    special = (
        F.when(online == 0, F.lit("NaN"))
        .when(online > 0, F.lit("Infinity"))
        .otherwise(F.lit("-Infinity"))
    )
    return F.when(registrations == 0, special).otherwise(F.format_string("%.2f", rate))


def engagement_line(registrations: Column, online: Column, rate: Column) -> Column:
    return F.format_string(
        ENGAGEMENT_LINE, registrations, online, rate_text(registrations, online, rate)
    )


def offline_window_line(start_ms: Column, end_ms: Column, n: Column) -> Column:
    return F.format_string(OFFLINE_WINDOW_LINE, start_ms, end_ms, n)


def word_window_line(word: Column, start_ms: Column, end_ms: Column, n: Column) -> Column:
    return F.format_string(WORD_WINDOW_LINE, word, start_ms, end_ms, n)
