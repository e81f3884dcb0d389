"""Normalize each provider's match date and season formats to comparable strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.reuse import reusable


@reusable
def kickoff_day() -> Column:
    """Return the date of `kickoff` as yyyy-MM-dd, without any time zone conversion."""
    return F.col("kickoff").cast("date").cast("string")


def appearance_day() -> Column:
    """Extract the date (the first ten characters) from the xG provider's `game` label."""
    return F.substring("game", 1, 10)


def lineup_day() -> Column:
    """Extract the date (the first word) from the lineup provider's `game` label. It may be a placeholder."""
    return F.substring_index("game", " ", 1)


def try_parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def start_year() -> Column:
    """Extract the start year from the event provider's `season_name`, such as '2019/2020' or '2019'."""
    return F.trim(F.substring_index("season_name", "/", 1))
