"""Temperature conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fahrenheit to Celsius: (t - 32) * (5 / 9), with the ratio as a double.
FAHRENHEIT_OFFSET = 32.0
CELSIUS_PER_FAHRENHEIT = 5.0 / 9.0


def to_celsius(fahrenheit: str | Column) -> Column:
    """Convert Fahrenheit to Celsius; null stays null."""
    col = F.col(fahrenheit) if isinstance(fahrenheit, str) else fahrenheit
    return (col - F.lit(FAHRENHEIT_OFFSET)) * F.lit(CELSIUS_PER_FAHRENHEIT)


def to_fahrenheit(celsius: str | Column) -> Column:
    """Inverse of :func:`to_celsius`."""
    col = F.col(celsius) if isinstance(celsius, str) else celsius
    return col * F.lit(9.0 / 5.0) + F.lit(FAHRENHEIT_OFFSET)
