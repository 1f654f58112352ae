"""Line and word splitting shared by all word counts.

Lines end at LF; one CR right before the LF (or at the end of the last line) is removed, any
other CR stays. Words are the pieces between single U+0020 spaces: leading and inner empty pieces
are words, trailing empty pieces are dropped, and a line of spaces only has no words. Case,
punctuation, tabs, no-break and ideographic spaces, and Unicode forms are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing CR."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_lines(content: Column) -> Column:
    """Array of the lines of a whole file's text, each without its line end.

    A final LF ends the last line and starts no empty one; empty text has no lines.
    """
    pieces = F.split(content, "\n", -1)
    n = F.size(pieces)
    whole = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return F.transform(whole, strip_one_cr)


def split_words(line: Column) -> Column:
    """Array of the words of a line (see the module rules)."""
    trimmed = F.rtrim(line)
    return F.when((line != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
