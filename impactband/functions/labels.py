"""Bucket counts into bands and convert between band indices and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, isnan, lit, nullif, when

from impactband.settings import BAND_EDGES, BAND_LABELS


def value_to_band(value: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the band index of ``value``, using ``edges`` as inclusive upper bounds. Null and NaN map to null."""
    band = when(value.isNull() | isnan(value), lit(None))
    for index, edge in enumerate(edges):
        band = band.when(value <= edge, index)
    return band.otherwise(len(edges))


def band_to_label(band: Column, labels: Sequence[str] = BAND_LABELS) -> Column:
    """Return the label for a band index, or null if the index is out of range."""
    return get(lit(list(labels)), band)


def label_to_band(label: Column, labels: Sequence[str] = BAND_LABELS) -> Column:
    """Return the band index for a label, or null if the label is unknown."""
    return (nullif(array_position(lit(list(labels)), label), lit(0)) - 1).cast("int")


def per_band_column(prefix: str, label: str) -> str:
    """Build the name of a per-band column, such as ``f1_uncited``."""
    return f"{prefix}_{label.lower().replace(' ', '_')}"


def format_band_ranges(edges: Sequence[float] = BAND_EDGES) -> list[str]:
    """Format the integer range of each band, e.g. ``0``, ``1-2``, ``3-7``, ``8+``."""
    highs = [int(edge) for edge in edges]
    lows = [0] + [high + 1 for high in highs]
    return [
        f"{low}" if low == high else f"{low}-{high}" for low, high in zip(lows, highs)
    ] + [f"{lows[-1]}+"]
