"""What is new for each searcher: newly found rooms that match the logged selections.

The new rooms are first reduced to a count and the newest few per neighborhood,
size and price. Every neighborhood's selections then meet these rows in one
group, which gives each selection's count and its newest few rooms. Only those
few leave the group, however many rooms a selection matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.enrich import enrich_listings
from rentlens.plans.requests import counts_within, meet_selections, of_sizes, price_counts, price_range, rows_by_sizes

_ROOM = ["id", "neighborhood", "size", "post_price", "post_datetime", "post_link"]
_ROOM_TYPES = "id string, neighborhood string, size string, post_price long, post_datetime timestamp_ntz, post_link string"


def _newest(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """The ``most`` newest rooms per ``keys``, with their ``rank``; Spark limits the groups before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("post_datetime"), F.asc("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _first_within(price: np.ndarray, low: int, high: int, most: int) -> np.ndarray:
    """Places of the first ``most`` prices inside the range; looks no further than it must."""
    end = 256
    while True:
        found = np.flatnonzero((price[:end] >= low) & (price[:end] <= high))
        if len(found) >= most or end >= len(price):
            return found[:most]
        end *= 4


def _newest_matches(asked: pa.Table, rooms: pa.Table, most: int) -> pa.Table:
    """The newest matches of each selection; the first of them has the number of all."""
    rooms = rooms.sort_by([("post_datetime", "descending"), ("id", "ascending")])
    prices = rooms.filter(pc.equal(rooms["rank"], 1)).sort_by("post_price")
    price = rooms["post_price"].to_numpy()
    low, high = price_range(asked)
    selections, matched, matches = [], [], []
    for sizes, rows in rows_by_sizes(asked).items():
        own = np.flatnonzero(of_sizes(rooms, sizes))
        own_price = price[own]
        *_, n = counts_within(prices, sizes, low[rows], high[rows])
        for row, count in zip(rows[n > 0], n[n > 0]):
            found = own[_first_within(own_price, low[row], high[row], most)]
            selections.append(np.full(len(found), row))
            matched.append(found)
            matches += [count] + [0] * (len(found) - 1)
    none = [np.array([], "int64")]
    found = rooms.select(_ROOM).take(pa.array(np.concatenate(matched or none)))
    requests = asked["request_id"].take(pa.array(np.concatenate(selections or none)))
    return found.append_column("request_id", requests).append_column("matches", pa.array(matches, pa.int64()))


def new_rooms_digest(requests: DataFrame, found: DataFrame, most: int = 10) -> DataFrame:
    """For every request, how many of the rooms ``found`` match it and the ``most`` newest of them.

    A room matches if its neighborhood, size and price are in the selection. Of
    equally new rooms, the smaller id comes first. Requests that nothing matches
    have no row.
    """
    rooms = enrich_listings(found)
    price = ["neighborhood", "size", "post_price"]
    newest = _newest(rooms.select(*_ROOM), most, *price).join(price_counts(rooms), price)
    listed = meet_selections(requests, newest, lambda asked, rows: _newest_matches(asked, rows, most), f"{_ROOM_TYPES}, request_id long, matches long")
    counted = listed.withColumn("matches", F.sum("matches").over(Window.partitionBy("request_id")))
    return _newest(counted, most, "request_id").select("request_id", F.col("rank").cast("long").alias("rank"), "matches", *_ROOM)
