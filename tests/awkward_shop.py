"""Generators for small test tables that cover edge cases.

All data is synthetic, including the logins, IP addresses and malformed lines. Each log is skewed,
with one hot key holding over a third of the rows. The tables contain nulls, duplicates, ties,
extreme IDs, timestamps on window boundaries and before 1970, and rows that are late by anything
from a microsecond to years.
"""

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from footfall.sources.tables import SCHEMAS

START = datetime(2024, 2, 29, 22, tzinfo=timezone.utc)
CLOCK_RESET_TIMES = [
    datetime(2020, 1, 1, tzinfo=timezone.utc),
    START.replace(year=1968),
]
EDGE_CASE_IDS = [-1, 0, -(2**63), 2**63 - 1, 2**53 + 1, 2**53]
URLS = [
    "/",
    "/a",
    "/A",
    "/a/",
    "/a?x=1,2",
    "/é",
    "/～",
    "/\U0001f600",
    '/"%s"',
    "/" + "x" * 900,
]
EVENT_GAPS_S = [0] * 6 + [1] * 6 + [2, 3, 3, 5, 5, 10, 60, 300]
DELAYS_S = [0] * 40 + [
    1e-6,
    0.5,
    1,
    2,
    3,
    3,
    4,
    5,
    5.5,
    6,
    30,
    61,
    62,
    400,
    700,
    3600,
    9000,
]
FIELD_MUTATIONS = [
    "00{}",
    "+{}",
    " {}",
    "{} ",
    '"{}"',
    "{}.0",
    "\ufeff{}",
    "{}000",
    "{}\r",
    "",
    "٣",
]

# Consumer groups: one that was rewound and then failed to commit, one with offsets out of range
# at both ends, and one that never committed successfully.
COMMITS = [
    (1, "reports", 0, 200),
    (2, "reports", 0, 100),
    (3, "reports", 0, None),
    (4, "reports", 1, 60),
    (5, "reports", 2, 2**32 + 40),
    (6, "Reports", 0, 10**9),
    (7, "Reports", 1, 59),
    (8, "Reports", 2, 2**32 - 3),
    (9, "idle", 7, None),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in the column order of the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(tables, output_dir):
    """Write each table as Parquet with its rows shuffled, and return the directory path."""
    for name, table in tables.items():
        indices = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(pa.array(indices, pa.int64())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_tables(seed, num_events=900):
    """Generate all test tables, each with its rows in arrival order."""
    rng = random.Random(seed)

    def random_user_id():
        return 7 if rng.random() < 0.4 else rng.choice([*EDGE_CASE_IDS, *range(20, 36)])

    def random_ip():
        return f"192.0.2.{int(rng.paretovariate(0.6)) % 200}"

    def make_behavior():
        item_id = (
            5 if rng.random() < 0.35 else rng.choice([*EDGE_CASE_IDS, *range(100, 112)])
        )
        behavior = rng.choice(
            ["pv"] * 9 + ["cart", "cart", "buy", "buy", "fav", "PV", "pv ", ""]
        )
        return [
            random_user_id(),
            item_id,
            rng.choice([1, 1, 2, 3, -4, 2**31 - 1]),
            behavior,
        ]

    def make_request():
        url = (
            "/"
            if rng.random() < 0.35
            else rng.choice([*URLS, *[f"/p{n}" for n in range(25)]])
        )
        return [random_ip(), rng.choice(["GET", "POST", ""]), url]

    def make_click():
        user_id, ad_id = (
            (7, 1)
            if rng.random() < 0.45
            else (random_user_id(), rng.choice([*EDGE_CASE_IDS, 1, 2]))
        )
        return [
            user_id,
            ad_id,
            rng.choice(["north", "north", "North", "south ", ""]),
            "lakeside",
        ]

    def make_login():
        outcome = rng.choice(["fail"] * 10 + ["success"] * 7 + ["FAIL", "timeout", ""])
        return [random_user_id(), random_ip(), outcome]

    behavior, access, clicks, logins = (
        _generate_events(rng, num_events, f)
        for f in (make_behavior, make_request, make_click, make_login)
    )
    amounts = [None, 0, 1, -5, 40, 2**53 + 1, -(2**53)]
    rows_by_table = {
        "user_behavior": _make_records(rng, behavior),
        "access_log": _make_records(rng, access),
        "ad_click_log": _make_records(rng, clicks),
        "login_log": _make_records(rng, logins),
        "keyed_values": [
            (seq, rng.choice([random_user_id()] * 20 + [None]), rng.choice(amounts))
            for seq, *_ in logins
        ],
        "clicker_labels": [
            (
                user_id,
                rng.choice([True, False, False, None]),
                date(2024, 3, rng.randint(4, 8)),
            )
            for user_id in range(40)
        ],
        "behavior_lines": _make_lines(rng, behavior, _format_csv_fields, ","),
        "access_lines": _make_lines(rng, access, _format_access_fields, " "),
        "ad_click_lines": _make_lines(rng, clicks, _format_csv_fields, ","),
        "login_lines": _make_lines(rng, logins, _format_csv_fields, ","),
        "behavior_topic": _make_messages(rng, behavior),
        "consumer_offsets": COMMITS,
        "login_labels": [
            (seq, rng.choice([True, False, None]), date(2024, 3, 4))
            for seq, *_ in logins[::9]
        ],
    }
    return {name: to_arrow_table(name, rows) for name, rows in rows_by_table.items()}


def _generate_events(rng, num_events, make_fields):
    """Generate events as (seq, fields, event time, arrival time) tuples."""
    events, seq, now = [], -50, START
    for _ in range(num_events):
        seq += rng.choice([1, 1, 2, 1000, 2**40])
        now += timedelta(
            seconds=rng.choice(EVENT_GAPS_S) if rng.random() < 0.997 else 1800
        )
        if events and rng.random() < 0.03:
            _, fields, ts, _ = rng.choice(events[-5:])
        elif rng.random() < 0.005:
            fields = make_fields()
            ts = rng.choice(CLOCK_RESET_TIMES)
        else:
            fields = make_fields()
            ts = now - timedelta(seconds=rng.choice(DELAYS_S))
        events.append((seq, fields, ts, now))
    return events


def _make_records(rng, events):
    return [
        (
            seq,
            *[None if rng.random() < 0.02 else value for value in (*fields, ts)],
            received_at,
        )
        for seq, fields, ts, received_at in events
    ]


def _format_csv_fields(fields, ts):
    return [*map(str, fields), str(int(ts.timestamp()))]


def _format_access_fields(fields, ts):
    return [fields[0], "-", "-", f"{ts:%d/%m/%Y:%H:%M:%S}", "+0800", *fields[1:]]


def _make_lines(rng, events, format_fields, separator):
    lines = []
    for seq, fields, ts, _ in events:
        parts = format_fields(fields, ts)
        if rng.random() < 0.08:
            position = rng.randrange(len(parts))
            parts[position] = rng.choice(FIELD_MUTATIONS).format(parts[position])
        if rng.random() < 0.04:
            parts = [*parts, "extra", ""][: rng.randrange(len(parts) + 3)]
        lines.append((seq, separator.join(parts)))
    return lines


def _make_messages(rng, events):
    offsets, messages = [0, 60, 2**32 - 3], []
    for (_, line), (*_, received_at) in zip(
        _make_lines(rng, events, _format_csv_fields, ","), events
    ):
        partition = rng.randrange(len(offsets))
        payload = rng.choice([line.encode()] * 80 + [None, line.encode() + b",\xff"])
        messages.append((partition, offsets[partition], received_at, payload))
        offsets[partition] += rng.choice([1, 1, 1, 3])
    delivered = []
    for message in sorted(messages, key=lambda message: (message[2], *message[:2])):
        delivered.append(message)
        if rng.random() < 0.06:
            delivered.append(rng.choice(rng.choice([delivered, delivered[-3:]])))
    return delivered
