"""Feature expressions shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Office, retail, multifamily, lodging, industrial, storage, mixed use, mobile homes, securities.
PROPERTY_TYPES = ("OF", "RT", "MF", "LO", "IN", "SS", "MU", "MH", "SE")


def one_hot_property_type() -> list[Column]:
    """One-hot encode the property type. An unknown type encodes as all zeros."""
    property_type = F.upper("property_type")
    return [property_type.eqNullSafe(code).cast("double") for code in PROPERTY_TYPES]


def normalize_occupancy() -> Column:
    """Normalize occupancy, reported as a fraction or percentage, to [0, 1]; null if out of range."""
    occupancy = F.col("occupancy")
    is_fraction = occupancy.between(0, 1)
    is_percent = occupancy.between(1, 100)
    return F.when(is_fraction, occupancy).when(is_percent, occupancy / 100)
