"""Small input tables covering the edge cases and data quality issues that the jobs must handle.

All names, contact details and malformed records are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from subtally.schemas import INPUT_TABLES
from tests.support import write_parquet

HOT_SUBSCRIBER_ID = 7

SERVICES = [
    "FISH_BUY",
    "FISH_HUNTER",
    "FISH_BUY_HUNTER",
    "News",
    "NEWS",
    "news_",
    "day",
    "",
    ' Quiz "2.0", `HD` ',
    "two\nlines",
    "NULL",
    "ＷＩＤＥ",
    "🎣",
    None,
]
CHANNELS = ["APP", "app", "SMS", "SMS ", "ĐẠI_LÝ", "", "CLOSED", "UNLISTED", None]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    "plain",
    "Plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "bare\rreturn",
    "\n",
    "ends\n\n",
    "#hash",
    "tab\there",
    "ゼホ 🎣",
    "\x00",
    "nul\x00inside",
    "\ufeff\x1a\x85\u2028",
    'long ""text, ' * 3000,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-1.50", "1.50", "1.50", "1.50", "200.01", "99999.99"]),
]

# Timestamps at which a period, cutoff or window begins.
PERIOD_BOUNDARIES = [
    datetime(1969, 12, 31, 23, 50),
    datetime(1970, 1, 1),
    datetime(2022, 12, 3),
    datetime(2023, 1, 1),
    datetime(2023, 10, 1),
    datetime(2023, 11, 1),
    datetime(2023, 11, 7),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 8, 1),
    datetime(2024, 10, 1),
    datetime(2024, 10, 7),
    datetime(2024, 10, 15),
    datetime(2024, 11, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 6),
    datetime(2024, 11, 7),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
]
SPANS = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=5),
    timedelta(days=1),
    timedelta(weeks=1),
]
TICK = timedelta(microseconds=1)

MALFORMED_RECORDS = [
    "",
    "901,a,b,c",
    "902,a,b,c,1,extra",
    '903,st"ray,b,c,1',
    '904,"closed"early,b,c,1',
    '905,"never closed,b,c,1',
    '906, "late",b,c,1',
    ",a,b,c,1",
    '"",a,b,c,1',
    "1e3,a,b,c,1",
    ".,a,b,c,1",
    "9.00000000001,a,b,c,1",
    f"{10**28},a,b,c,1",
    '907,a,b,c,""',
    "908,a,b,c,1.0",
    "909,a,b,c,2147483648",
    "910,a,b,c,\t1",
    "911,a,b,c,١",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write all input tables with period boundary timestamps, ties, nulls, duplicates and one hot
    subscriber key."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        write_parquet(folder / f"{name}.parquet", rows, INPUT_TABLES[name])


def write_empty_tables(folder: Path) -> None:
    """Write all input tables without rows."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", [], schema)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        count_types = ["accumulated", "new", "cancelled", "other"]
        statuses = ["0", "0", "1", "1", "2", "00", "0 ", "", None]
        return {
            "subscription_events": self.events(),
            "services": [(name, 0 if name == "FISH_HUNTER" else 1) for name in SERVICES]
            + [("News", 1), ("News", 0), ("OFF", 0), ("UNSET", None), ("IDLE", 1)],
            "channels": [
                (name, 1) for name in CHANNELS if name not in ("CLOSED", "UNLISTED")
            ]
            + [("APP", 1), ("SMS", 0), ("CLOSED", None), ("IDLE", 1)],
            "service_bundles": [("All", name) for name in SERVICES]
            + [
                ("all", "News"),
                ("all", "News"),
                ("Idle", "IDLE"),
                ("Bare", None),
                (None, "News"),
            ],
            "revenue_postings": self.rows(900, self.moment, self.amount, self.quantity),
            "subscriber_counts": self.rows(
                1500,
                self.service,
                self.quantity,
                self.moment,
                lambda: self.choice(count_types),
            ),
            "channel_daily": self.rows(900, self.channel, self.quantity, self.moment),
            "crm_customers": self.rows(
                200,
                self.customer,
                lambda: self.choice(statuses),
                self.text,
                self.contact,
                self.contact,
                lambda: self.choice(["North", "north", "Ünder", "", None]),
                lambda: self.choice(
                    [
                        None,
                        PERIOD_BOUNDARIES[9] + TICK,
                        PERIOD_BOUNDARIES[15],
                        self.moment(),
                    ]
                ),
                self.text,
            )
            + [(None,) * 8],
            "accounts": self.rows(120, self.customer, self.moment),
            "activation_staging": self.rows(50, self.customer),
            "employees": [
                (Decimal(n) / 2, *self.staff()) for n in self.sample(range(-9, 60), 35)
            ],
            "employees_staged": self.with_copies(
                [
                    (self.maybe(Decimal(self.randint(-9, 60)) / 2), *self.staff())
                    for _ in range(70)
                ]
            ),
            "employee_csv": self.deliveries(),
        }

    def events(self) -> list[tuple]:
        actions = [
            *["register", "cancel"] * 4,
            *["charge"] * 9,
            "Charge",
            "cancel ",
            None,
        ]
        rows = []
        for event_id in self.sample(range(-1000, 9000), 5000):
            is_hot_key = self.random() < 1 / 3
            ts = self.moment()
            next_run_ts = (ts or PERIOD_BOUNDARIES[-3]).replace(
                hour=9, minute=0, second=0, microsecond=0
            ) + SPANS[3]
            rows.append(
                (
                    event_id,
                    ts,
                    (
                        HOT_SUBSCRIBER_ID
                        if is_hot_key
                        else self.maybe(self.randint(-2, 45))
                    ),
                    "FISH_BUY" if is_hot_key else self.service(),
                    self.channel(),
                    self.choice(actions),
                    self.amount(),
                    next_run_ts
                    + self.choice([-SPANS[3], -TICK, -TICK, SPANS[0], SPANS[4] * 5]),
                )
            )
        return self.with_copies(rows + [rows[0]] * 200)

    def deliveries(self) -> list[tuple]:
        valid_edge_cases = ["7000.,a,b,c,-2147483648", f".25{'0' * 50},,,,{'0' * 30}7"]
        extras = [
            [],
            valid_edge_cases,
            MALFORMED_RECORDS,
            [],
            ["0500,a,b,c,1", "+500.0,a,b,c,1"],
            [],
        ]
        rows = []
        for delivery, extra_records in enumerate(extras, start=8):
            records = [
                self.record(n / 2) for n in self.sample(range(-9, 90), 60)
            ] + extra_records
            self.shuffle(records)
            for part in (0, 1):
                lines = [
                    'Serial,"Company\nName",Mark,Description,Leave',
                    *records[part::2],
                ]
                rows += [
                    (delivery, f"staff_{part}.csv", n, raw)
                    for n, raw in enumerate(lines, 1)
                ]
        self.shuffle(rows)
        return [(record_id, *row) for record_id, row in enumerate(rows)]

    def record(self, serial: float) -> str:
        def format_csv_field(value: object) -> str:
            text = "" if value is None else str(value)
            needs_quotes = not text or set(text) & set('",\r\n')
            is_unquoted = value is None or (not needs_quotes and self.random() < 0.7)
            return text if is_unquoted else '"' + text.replace('"', '""') + '"'

        key = self.choice(["{:g}", "{:+.3f}", " {:07.1f} "]).format(serial)
        return ",".join(map(format_csv_field, (key, *self.staff())))

    def staff(self) -> tuple:
        empty_values = [None, ""]
        description = self.text() if self.random() < 0.4 else None
        return (
            self.text(),
            self.choice(empty_values),
            description,
            self.choice([None, -3]),
        )

    def rows(self, count: int, *generators) -> list[tuple]:
        return self.with_copies(
            [tuple(generate() for generate in generators) for _ in range(count)]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def moment(self) -> datetime | None:
        if self.random() < 0.5:
            near_boundary_ts = (
                self.choice(PERIOD_BOUNDARIES)
                + self.choice(SPANS)
                + self.randint(-1, 1) * TICK
            )
            return self.maybe(near_boundary_ts)
        return datetime(2022, 11, 1) + timedelta(seconds=self.randrange(760 * 86_400))

    def contact(self) -> str | None:
        email = self.choice(["{}@é.test", " {}@É.TEST", "{}@é.TEST "]).format(
            self.randrange(400)
        )
        return self.choice([None, "", "  ", email, email])

    def customer(self) -> int | None:
        return self.maybe(self.randint(-2, 150))

    def service(self) -> str | None:
        return self.choice([*SERVICES, "OFF", "UNSET", "UNLISTED"])

    def channel(self) -> str | None:
        return self.choice(CHANNELS)

    def amount(self) -> Decimal | None:
        return self.choice(AMOUNTS)

    def quantity(self) -> int | None:
        return self.choice([None, 0, -7, 1, 7, 32, 20_000])

    def text(self) -> str | None:
        return self.choice(TEXTS)
