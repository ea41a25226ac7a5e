"""The dashboard's selection: neighborhoods, an inclusive price range, sizes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.schema import (
    DEFAULT_NEIGHBORHOODS,
    DEFAULT_PRICE_HIGH,
    DEFAULT_PRICE_LOW,
    SIZE_LABELS,
)


@dataclass(frozen=True)
class Selection:
    """What a dashboard user picked.

    Neighborhood names match exactly (case and spaces matter); both price
    ends are inclusive.
    """

    neighborhoods: tuple[str, ...] = tuple(DEFAULT_NEIGHBORHOODS)
    price_low: int = DEFAULT_PRICE_LOW
    price_high: int = DEFAULT_PRICE_HIGH
    sizes: tuple[str, ...] = field(default_factory=lambda: tuple(SIZE_LABELS))

    @classmethod
    def of(cls, neighborhoods=None, price_low=None, price_high=None, sizes=None) -> "Selection":
        return cls(
            neighborhoods=tuple(DEFAULT_NEIGHBORHOODS if neighborhoods is None else neighborhoods),
            price_low=DEFAULT_PRICE_LOW if price_low is None else int(price_low),
            price_high=DEFAULT_PRICE_HIGH if price_high is None else int(price_high),
            sizes=tuple(SIZE_LABELS if sizes is None else sizes),
        )


def in_price_range(price: Column, low: int, high: int) -> Column:
    return price.between(F.lit(low), F.lit(high))


def in_neighborhoods(neighborhood: Column, names) -> Column:
    return neighborhood.isin(list(names))


def in_sizes(size: Column, sizes) -> Column:
    return size.isin(list(sizes))


def filter_price_range(df: DataFrame, low: int, high: int) -> DataFrame:
    return df.where(in_price_range(F.col("post_price"), low, high))


def filter_neighborhoods(df: DataFrame, names) -> DataFrame:
    return df.where(in_neighborhoods(F.col("neighborhood"), names))


def filter_sizes(df: DataFrame, sizes) -> DataFrame:
    return df.where(in_sizes(F.col("size"), sizes))


def apply_selection(
    df: DataFrame, sel: Selection, price: bool = True, sizes: bool = True, neighborhoods: bool = True
) -> DataFrame:
    """Keep rows matching the selected parts of ``sel``.

    Neighborhood and price predicates are plain column comparisons, so they
    reach the Parquet scan as pushed filters; the size test runs right after
    the scan on the derived label.
    """
    cond = F.lit(True)
    if neighborhoods:
        cond = cond & in_neighborhoods(F.col("neighborhood"), sel.neighborhoods)
    if price:
        cond = cond & in_price_range(F.col("post_price"), sel.price_low, sel.price_high)
    if sizes:
        cond = cond & in_sizes(F.col("size"), sel.sizes)
    return df.where(cond)
