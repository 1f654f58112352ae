"""Player id validation and normalisation.

A valid id is five hyphen-separated groups of 1-8, 1-4, 1-4, 1-4 and 1-12 hexadecimal digits in
either case and nothing else (short groups are accepted, as the JDK's UUID parser does). The
canonical form pads every group with leading zeros to 8-4-4-4-12 digits and lower-cases it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths of the five groups of a canonical UUID.
GROUP_WIDTHS = (8, 4, 4, 4, 12)

# Anchored with \A and \z: Java's $ would also match before a trailing line break.
VALID_ID_PATTERN = (
    r"\A[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}\z"
)


def is_valid_player_id(raw: Column) -> Column:
    """True for a valid id, False for any other non-null text, NULL for NULL."""
    return raw.rlike(VALID_ID_PATTERN)


def normalize_player_id(raw: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form of a valid id; NULL when the id is not valid."""
    groups = F.split(raw, "-")
    padded = [
        F.lpad(F.try_element_at(groups, F.lit(i + 1)), width, "0") for i, width in enumerate(GROUP_WIDTHS)
    ]
    return F.when(is_valid_player_id(raw), F.lower(F.concat_ws("-", *padded)))
