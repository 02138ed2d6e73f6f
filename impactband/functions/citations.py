"""Target variable: citations in the two calendar years after publication.

A fixed forward window gives every paper the same time to be cited. Lifetime counts would mostly
measure age.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_element_at

from impactband.settings import YEARS


def citations_after(counts_by_year: Column, year: Column, year_offset: int) -> Column:
    """Return the citation count for ``year + year_offset``, or 0 if missing. Duplicate years use the last entry."""
    target_year = year.cast("long") + year_offset
    last_entry = try_element_at(
        F.filter(counts_by_year, lambda entry: entry["year"] == target_year), lit(-1)
    )
    return coalesce(last_entry["cited_by_count"], lit(0))


def two_year_citations(counts_by_year: Column, year: Column) -> Column:
    """Sum the citations in the two years after ``year``."""
    return citations_after(counts_by_year, year, 1) + citations_after(
        counts_by_year, year, 2
    )


def window_complete(year: Column) -> Column:
    """Return whether the two-year citation window has ended; false if ``year`` is null."""
    return coalesce(year <= YEARS[-1], lit(False))
