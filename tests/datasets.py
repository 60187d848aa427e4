"""A small edge-case dataset with ties, duplicates and extreme values. All data, including malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark import tables
from reelspark.tables import Table

NAN, INF = float("nan"), float("inf")
USER_IDS = [-(2**63), -7, 0, *range(2, 20), 2**32 + 2, 2**63 - 1]
MOVIE_IDS = [-(2**63), -5, *range(40), 2**32 + 1, 2**63 - 1]
GUEST_USER_ID = 1
SCORES = [0.5, 1.0, 2.5, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0] * 2 + [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    3.25,
    10.0,
]
NEW_YEAR_TIMESTAMP = 1_735_689_600
TIMESTAMPS = [-86_401, 0, NEW_YEAR_TIMESTAMP - 86_400 * 400, 2**31 - 1] + [
    NEW_YEAR_TIMESTAMP + s for s in (-1, 0, 1, 1_801, 3_602, 21_600)
] * 3
TAGS = [
    None,
    "",
    "dark",
    "Dark",
    " dark",
    "slow",
    "slow",
    "a|b",
    'say "hi"',
    "café",
    "café",
    "～",
    "\U0001f3ac",
]
GENRE_STRINGS = [
    None,
    "",
    "|",
    "Drama",
    "Drama|Music",
    " Musical |Drama|Drama",
    "drama||War",
    "War\t| War",
    "Music",
]
INVALID_INTEGERS = [
    "",
    "12.0",
    "m3",
    "9223372036854775808",
    "1 2",
    "٣",
    "4\x7f",
    "--1",
    "1e3",
    " 5",
]
INVALID_NUMBERS = ["", "NaN", "Infinity", "1e999", "good", "4d", "0x1p2", ".", "1.2.3"]

# A single user whose latest rating is for movie 1, with similarities simple enough to compute scores by hand.
EXAMPLE_RATINGS = [(7, 1, 5.0, 40), (7, 2, 4.0, 30), (7, 3, 3.0, 20), (7, 4, 1.0, 10)]
EXAMPLE_SIMILARITY_LISTS = [
    (1, [(2, 0.95), (10, 0.9), (12, 0.7), (11, 0.65)]),
    (2, [(1, 0.95), (10, 0.8)]),
    (10, [(1, 0.9), (2, 0.8), (3, 0.75)]),
    (11, [(4, 0.9), (3, 0.8), (1, 0.65)]),
    (12, [(1, 0.7)]),
]


def build_edge_case_tables() -> dict[Table, list[tuple]]:
    """Generate rows for every input table. The guest user has a third of the ratings, and one rating occurs 40 times."""
    rng = random.Random(7)

    def make_rating() -> tuple:
        uid = GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)
        return uid, rng.choice(MOVIE_IDS), rng.choice(SCORES), rng.choice(TIMESTAMPS)

    def make_tagging() -> tuple:
        return (
            rng.choice(USER_IDS + [99]),
            rng.choice(MOVIE_IDS[:30]),
            rng.choice(TAGS),
            rng.choice(TIMESTAMPS),
        )

    def make_movie(mid: int) -> tuple:
        text_fields = [
            rng.choice([None, "", "Harbour", ' "Kite" \\', "日本"]) for _ in range(5)
        ]
        return mid, *text_fields, *(rng.choice(GENRE_STRINGS) for _ in range(4))

    def make_arrival_time() -> datetime:
        return datetime(2024, 12, 29, tzinfo=timezone.utc) + timedelta(
            hours=12 * rng.randrange(6), microseconds=-rng.randrange(2)
        )

    def make_raw_line(values: tuple, separator: str) -> str:
        fields = ["" if value is None else str(value) for value in values]
        field_index = rng.randrange(len(fields))
        fault_type = rng.randrange(14)
        if fault_type == 0:
            fields[field_index] = rng.choice(INVALID_INTEGERS + INVALID_NUMBERS)
        elif fault_type == 1:
            fields = fields[:field_index]
        elif fault_type == 2:
            fields += ["extra", ""]
        elif fault_type == 3:
            fields = [f" \t{field}\x01 " for field in fields]
        elif fault_type == 4:
            fields[field_index] = rng.choice(["+3", "0012", "4.", ".5", "35E-1"])
        return separator.join(fields)

    def make_file_lines(name: str, rows: list[tuple], separator: str) -> list[tuple]:
        file_names = [f"{name}.csv", f"{name} 2+1%.csv"]
        lines = [
            (
                rng.choice(file_names),
                make_raw_line(row, separator) + rng.choice(["", "\r"]),
            )
            for row in rows
        ]
        return lines + lines[:5] + [("0012", ""), ("0012", " ")]

    def make_neighbours(mid: int) -> tuple:
        neighbour_ids = rng.sample(
            [other for other in MOVIE_IDS if other != mid],
            rng.choice([0, 1, 2, 5, 19, 20, 30]),
        )
        return mid, [
            {"mid": other, "score": rng.choice([0.65, 0.7, 0.75, 0.8, 0.9, 1.0])}
            for other in neighbour_ids
        ]

    def make_factors(ids: list[int]) -> list[tuple]:
        centroids = [[rng.randint(-8, 8) / 8 for _ in range(50)] for _ in range(3)]
        vectors = [
            [value + rng.randint(-5, 5) / 8 for value in rng.choice(centroids)]
            for _ in ids
        ]
        return [
            (id_, rng.choice([vec, vec, vec, vec, vectors[0], [0.0] * 50]))
            for id_, vec in zip(ids, vectors)
        ]

    duplicates = [(GUEST_USER_ID, 3, 4.0, NEW_YEAR_TIMESTAMP)] * 40
    ratings = [make_rating() for _ in range(450)] + duplicates
    events = (
        [make_rating() for _ in range(150)]
        + ratings[:5]
        + duplicates[:25]
        + [
            (77, 3, 5.0, NEW_YEAR_TIMESTAMP),
            (78, 500, 4.0, NEW_YEAR_TIMESTAMP),
        ]
    )
    movies = [make_movie(mid) for mid in MOVIE_IDS[2:] + MOVIE_IDS[2:8] + [600]]
    keys = [f"uid:{uid}" for uid in [GUEST_USER_ID, *USER_IDS[:-4]]] + [
        "uid:018",
        "uid:+19",
        "uid: 19",
        "UID:19",
        "uid:19:old",
        "uid:",
    ]
    return {
        tables.MOVIES: movies + movies[:2],
        tables.RATINGS: ratings,
        tables.TAGGINGS: [make_tagging() for _ in range(250)],
        tables.MOVIE_LINES: make_file_lines(
            "movies", movies[:8] + [make_movie(mid) for mid in MOVIE_IDS[:20] * 2], "^"
        ),
        tables.RATING_LINES: make_file_lines(
            "ratings",
            ratings[:40] + [make_rating() for _ in range(150)] + [(2, 3, 4.0, 2**33)],
            ",",
        ),
        tables.TAG_LINES: make_file_lines(
            "tags", [make_tagging() for _ in range(80)] + [(2, 3, "slow, dull", 5)], ","
        ),
        tables.RATING_EVENTS: [
            (-i, *event, make_arrival_time()) for i, event in enumerate(events)
        ],
        tables.RATING_MESSAGES: [
            *[
                (-i, None, make_raw_line(make_rating(), "|"), make_arrival_time())
                for i in range(120)
            ],
            (1, "k", None, make_arrival_time()),
        ],
        tables.RECENT_LISTS: [
            (
                key,
                [
                    make_raw_line(make_rating()[1:3], ":")
                    for _ in range(rng.choice([0, 3, 25]))
                ],
            )
            for key in keys
        ],
        tables.MOVIE_NEIGHBOURS: [make_neighbours(mid) for mid in MOVIE_IDS if mid % 7]
        + [(700, [{"mid": 701, "score": 0.9}])],
        tables.USER_FACTORS: make_factors(
            [GUEST_USER_ID, *USER_IDS[::2], *USER_IDS[1:8:2], 98]
        ),
        tables.MOVIE_FACTORS: make_factors(
            [mid for mid in MOVIE_IDS if mid % 10 != 4] + [800]
        ),
    }


def write_dataset(output_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write each table as a single Parquet file in ``output_dir``."""
    for table, rows in rows_by_table.items():
        write_rows(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    pq.write_table(to_arrow_table(rows, table.schema), path)


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, table_or_schema: Table | str, rows: list[tuple]):
    """Create a DataFrame from ``rows`` using a table's schema or a DDL schema string."""
    schema = (
        table_or_schema if isinstance(table_or_schema, str) else table_or_schema.schema
    )
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
