"""Synthetic test data for a small rating site, covering a wide range of edge cases."""

from __future__ import annotations

import random
from collections import namedtuple
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.site import SCHEMAS, table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

DAY = 86_400
NEW_YEAR_EPOCH = 1_577_836_800
HOT_USER, HOT_MOVIE = 0, 7
USERS = [HOT_USER, *range(1, 40), -5, 2**63 - 1, -(2**63)]
FILMS = [*range(1, 30), -3, 2**62, 2**63 - 1]

# Zero and negative epochs, the 32-bit limits, and noon and midnight with the second before each.
EDGE_CASE_TIMESTAMPS = [0, -1, -43_201, -(2**31), 2**31 - 1] + [
    NEW_YEAR_EPOCH + offset for offset in (-1, 0, DAY // 2 - 1, DAY // 2)
]

Event = namedtuple(
    "Event", "event_id user_id movie_id rating ts_epoch withdrawn received_at"
)


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def write_rows(path: Path | str, schema: str, rows: list[tuple]) -> None:
    """Write a Parquet file from tuples and a Spark schema string."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_site(site_dir: Path, **tables: list[tuple]) -> str:
    """Write all site tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(table_path(str(site_dir), name), schema, tables.get(name, []))
    return str(site_dir)


def make_edge_case_ratings(n: int, seed: int, strangers: bool = False) -> list[tuple]:
    """Generate ratings with hot user and movie keys, duplicates, nulls and edge-case timestamps."""
    rng = random.Random(seed)
    unseen_ids = [900, 901] if strangers else []
    rows = []
    for i in range(n):
        user = rng.choice([HOT_USER, rng.choice(USERS + unseen_ids), rng.choice(USERS)])
        movie = rng.choice(
            [HOT_MOVIE, rng.choice(FILMS + unseen_ids), rng.choice(FILMS)]
        )
        affinity = 0.8 if user % 2 == movie % 2 else -0.8
        rating = 2.5 + movie % 3 * 0.5 + user % 3 * 0.3 + affinity + rng.gauss(0, 0.4)
        rating = min(
            5.0, max(0.5, round(rating, 2) if i % 9 == 0 else round(rating * 2) / 2)
        )
        ts_epoch = (
            NEW_YEAR_EPOCH
            - rng.randrange(25 + len(unseen_ids)) * 46 * DAY
            + rng.randrange(DAY)
        )
        row = [
            user,
            movie,
            rating,
            rng.choice(EDGE_CASE_TIMESTAMPS) if i % 17 == 0 else ts_epoch,
        ]
        if i % 23 == 0:
            row[i % 2] = 1000 * seed + i
        if i % 29 == 0:
            row[rng.randrange(4)] = None
        rows.append(tuple(row))
    rows += (
        [(3, HOT_MOVIE, 4.0, NEW_YEAR_EPOCH)] * (n // 2)
        + rows[:10]
        + [(1, 2, None, 5), (None,) * 4]
    )
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(n: int, seed: int) -> list[tuple]:
    """Generate events with tied timestamps, late arrivals, duplicates, unmatched withdrawals and nulls."""
    rng = random.Random(seed)
    events = []
    for event_id in range(n):
        ts_epoch = NEW_YEAR_EPOCH + rng.randrange(8) * DAY // 2 + rng.choice([-1, 0, 1])
        delay = rng.choice([0, 3600, 3600.000001, 400 * DAY])
        withdrawn = rng.random() < 0.2
        rating = None if withdrawn and event_id % 3 else rng.randrange(1, 11) / 2
        values = [
            rng.choice([*USERS[:6], 900]),
            rng.choice([HOT_MOVIE, 1, 2, 900]),
            rating,
            ts_epoch,
        ]
        if event_id % 13 == 0:
            values[rng.randrange(4)] = None
        events.append(
            (
                event_id,
                *values,
                withdrawn,
                epoch_to_datetime(ts_epoch) + timedelta(seconds=delay),
            )
        )
    events += rng.sample(events, n // 4)
    rng.shuffle(events)
    return events


def make_growing_feed() -> list[list[tuple]]:
    """Generate four weekly batches: an initial load, then a small, a 10x and another small batch.

    No user appears in more than one batch.
    """
    batches = []
    for week, size in enumerate([300, 20, 3000, 20]):
        ts_epoch, event_ids = NEW_YEAR_EPOCH + 7 * week * DAY, range(
            week * 10**6, week * 10**6 + size
        )
        batches.append(
            [
                (i, i // 5, i % 29, 3.0, ts_epoch, False, epoch_to_datetime(ts_epoch))
                for i in event_ids
            ]
        )
    return batches


def make_edge_case_requests(n: int, seed: int) -> list[tuple]:
    """Generate scoring requests from the keys and timestamps of feed events and historical ratings."""
    ratings = [
        event[1:5] for event in make_edge_case_feed(n // 2, seed)
    ] + make_edge_case_ratings(n // 4, seed, True)
    return [
        (i, user, movie, ts_epoch)
        for i, (user, movie, _, ts_epoch) in enumerate(ratings)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    titles = [
        None,
        "",
        "Twin (1999)",
        "Dr. `Q` \\ (2001) ",
        "Old (1830) Anew (1985)",
        "Café",
    ]
    genres = [None, "", "Drama", "drama| Comedy |DRAMA", "|Horror|", "Science Fiction"]
    values = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -3.5,
        0.0,
        12.25,
        400.0,
        7.0,
    ]
    # The last timestamp falls in a DST gap in some time zones.
    timestamps = [
        None,
        epoch_to_datetime(-43_200.5),
        epoch_to_datetime(43_199.999999),
        datetime(2020, 3, 8, 2, 30),
    ]
    edits = [
        (i, rng.choice([1, 2, 3, 4, 77, 78]), rng.choice(titles), rng.choice(genres))
        + (i % 3 == 0, epoch_to_datetime(NEW_YEAR_EPOCH + rng.randrange(3)))
        for i in range(25)
    ]
    lines = ["", "1::2::3::4", "a:::b", "::::", "tab\there", ' "quoted"::é ', ""]
    rating_lines = [
        (3, "::".join(map(str, row))) for row in make_edge_case_ratings(600, seed=9)
    ] + [(3, "")]
    catalogue = zip(FILMS[2:] * 2, cycle(titles[1:]), cycle([*genres, "2::War|ÉPIC"]))
    return {
        "ratings": make_edge_case_ratings(900, seed=1),
        "probe_ratings": make_edge_case_ratings(200, seed=2, strangers=True),
        "audit_ratings": make_edge_case_ratings(200, seed=3, strangers=True),
        "movies": [
            (m, rng.choice(titles), rng.choice(genres)) for m in [*FILMS[2:], 555]
        ],
        "movie_edits": edits + edits[:5],
        "rating_feed": make_edge_case_feed(160, seed=4),
        "score_requests": make_edge_case_requests(160, seed=5),
        "rating_lines": [(file_id, line) for file_id in (-1, 2**40) for line in lines]
        + rating_lines,
        "movie_lines": [("::".join(map(str, entry)),) for entry in catalogue],
        "events": [
            (i // 2, rng.choice(timestamps), rng.choice([None, -1, 2, 2**40]))
            + (rng.choice([None, "", "view", "View", "view "]), rng.choice(values))
            for i in range(300)
        ],
    }
