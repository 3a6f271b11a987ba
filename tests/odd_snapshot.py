"""A small synthetic snapshot of all tables, populated with edge-case rows.

Values are drawn from short lists to produce key collisions, duplicate rows and ties. The malformed
CSV and JSON data is intentional.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trackfeed.feeds.exports import EXPORT_COLUMNS
from trackfeed.queries.sandbox import SNAPSHOT_TABLES

# The last day includes a daylight saving time gap in the test session's time zone.
DAYS = [datetime(2024, 12, 31, 22), datetime(2025, 1, 12, 22), datetime(2025, 3, 9, 0)]
MINUTES = [0, 1, 59, 60, 120, 121, 150, 181, 242, 400, 401]

EDGE_CASE_TEXTS = [
    *("", " ", "\t", " padded ", "N/A", "NaN", "n/a", "N/A ", "null", "\\N", "#hash"),
    *(
        '"',
        '""',
        "'\"both\"'",
        'in"ner',
        'ends"\n',
        "back\\",
        '\\"',
        "a,b",
        "a\tb",
        "a\nb",
    ),
    *("é", "e\u0301", "\uff5e", "🚧", "\x1f", "\u2028", "long " * 8000),
]
BAD_TIMES = [
    *(None, "", "   ", "\t", '""', '" "', "N/A", "NaN", "timedetails", '"TimeDetails"'),
    *("Timestamp", "id int", "x timedetails y", "1/1/2025 9:05", "31/02/2025 10:00"),
    *("01/01/2025 24:00", "01/01/2025 10:60", "01/13/2025 10:00", "01/01/0000 10:00"),
    *(
        "01/01/2025 10:00\n",
        " 01/01/2025 10:00",
        "01/01/2025 10:00:00",
        "٠١/01/2025 10:00",
    ),
]
BOUNDARY_TIMES = ["29/02/2024 23:59", "31/12/1969 23:59", "01/01/2099 00:00"]
LINES = ["Red", "Red", "Red", "Blue", "red", "Red ", '"Red"', "", "N/A", None]
STATUSES = ["Good Service"] * 3 + ["Halted", "Delay", "good service", "", "N/A", None]
STATIONS = [
    "Alder",
    "Birch",
    "Cedar",
    "Élan",
    "ALDER",
    "Fir ",
    "\uff5e",
    "🚧",
    "",
    None,
]

BAD_BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "\u00a0",
        "null",
        "7",
        '"text"',
        "{}",
        '{"id": 1}',
        "<html></html>",
    ),
    *(
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        '[{}, "a"]',
        '["{}"]',
        '[{"timeToStation": "x"}, 1]',
    ),
    *(
        "[{}] x",
        "[{}]]",
        "[{}],1]",
        "[],[]",
        '[{}],"x":2',
        "[{},]",
        '[{"id": "1"',
        "\ufeff[]",
    ),
    *(
        "[{'id': 1}]",
        '[{"n": NaN}]',
        '[{"id": "a\tb"}]',
        '[{"x": "\\q"}]',
        '[{"id": 01}]',
    ),
    *("[]", " [ ] ", "[{}]", '[{"\\u0069d": 1}]', '[{"id": 1, "x": {"a": 1, "a": 2}}]'),
]
JSON_TIMES = [
    *(
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:00:01.5Z",
        "2025-03-09T02:30:00.123456789Z",
        None,
    ),
    *(
        "2025-02-30T10:00:00Z",
        "2025-01-01T10:00:60Z",
        "2025-01-01T24:00:00Z",
        "unknown",
        "",
    ),
    *(
        "2025-01-01T10:00:00",
        "2025-01-01T10:00:00.Z",
        "2025-01-01T10:00:001Z",
        20250101,
    ),
]


def write_snapshot(folder, **tables):
    """Write each table's tuples as Parquet. Omitted tables are written with no rows."""
    for name, schema in SNAPSHOT_TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed=7):
    """Return the generated rows for every table, keyed by table name."""
    return _EdgeCaseRowGenerator(seed).tables()


class _EdgeCaseRowGenerator(random.Random):
    def tables(self):
        db_rows = [self.timed_report() for _ in range(500)]
        feed_rows = [
            (
                self.mostly(self.randrange(900), [None, -5]),
                *self.report(),
                self.landing(),
            )
            for _ in range(900)
        ]
        history_reports = [row[1:7] for row in self.sample(feed_rows, 300)]
        history_reports += [self.report() for _ in range(200)]
        synced_rows = [
            (time and f"{time:%d/%m/%Y %H:%M}", *rest) for time, *rest in db_rows[:200]
        ]
        return {
            "status_feed": self.with_repeats(feed_rows),
            "status_history": self.with_repeats(
                [
                    (self.record_id(), *report, self.choice(DAYS))
                    for report in history_reports
                ]
            ),
            "sync_feed": self.with_repeats(
                synced_rows + [self.report() for _ in range(300)]
            ),
            "db_status": self.with_repeats(db_rows),
            "mirror_status": self.with_repeats(
                db_rows[100:300] + [self.timed_report() for _ in range(200)]
            ),
            "csv_exports": self.exports(),
            "arrival_polls": self.polls(),
            "arrivals": self.with_repeats(
                [self.arrival() for _ in range(900)] + [(None,) * 13]
            ),
            "arrival_topic": self.with_repeats(self.messages()),
            "line_lookup": [
                (line, "007", "tram", self.choice(["a,b", "", None]), "North")
                for line in ["Red", "Red", "Blue", '"Red"', "Retired", "", None]
            ],
            "station_offsets": [
                ("Alder", 30),
                ("Birch", -400),
                ("", 1),
                ("Cedar", 2**63 - 1),
            ],
            "junk_literals": [("timedetails",), ("id int",), ("01/01/2025 10:00\n",)],
        }

    def mostly(self, default, edge_cases, share=0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def minute(self):
        return self.choice(DAYS) + timedelta(minutes=self.choice(MINUTES))

    def instant(self):
        return self.minute() + timedelta(
            microseconds=self.choice([0, 0, -1, 1, 30_500_000])
        )

    def landing(self):
        return self.instant() + timedelta(hours=self.choice([0, 0, 1, 24]))

    def record_id(self):
        base = self.choice([-(2**62), -40, 65_500, 2**32 - 30, 2**48 - 30, 2**62])
        return base + self.randrange(80)

    def quoted(self, text):
        prefix, suffix = self.mostly(("", ""), [('"', '"'), ("'\"", ""), ("", "''")])
        return text and prefix + text + suffix

    def details(self):
        return (
            self.choice(LINES),
            self.choice(STATUSES),
            self.mostly(None, EDGE_CASE_TEXTS, 0.3),
            self.mostly(
                "5", ["007", "999999999", "1234567890", "-3", "5 min", "5\n", "", None]
            ),
            self.mostly("R1", ["R2", "R1 ", "", "''", "NaN", None], 0.4),
        )

    def report(self):
        time = self.mostly(
            f"{self.minute():%d/%m/%Y %H:%M}", BAD_TIMES + BOUNDARY_TIMES * 3, 0.2
        )
        line, *other_fields = self.details()
        return self.quoted(time), line, *map(self.quoted, other_fields)

    def timed_report(self):
        return self.mostly(self.minute(), [None, self.instant()]), *self.details()

    def arrival(self):
        def generate_text():
            return self.mostly("text", [*EDGE_CASE_TEXTS, "a\r\nb", None], 0.3)

        return (
            self.mostly(str(self.randrange(120)), ["", "07", None]),
            self.choice(STATIONS),
            self.choice(LINES),
            generate_text(),
            self.mostly(self.instant(), [None]),
            self.mostly("001", ["000", None]),
            self.mostly("1", ["2", "", None]),
            generate_text(),
            generate_text(),
            self.mostly(
                self.minute(),
                [None, self.instant(), datetime(1969, 12, 31, 23, 59, 30)],
            ),
            self.mostly(self.randrange(600), [None, -1, 2**63 - 2, -(2**63)]),
            generate_text(),
            self.mostly(self.instant(), [None]),
        )

    def export(self):
        header = self.choice(
            [
                *[EXPORT_COLUMNS] * 3,
                EXPORT_COLUMNS[::-1],
                EXPORT_COLUMNS[:5],
                ("Desk, main", *EXPORT_COLUMNS, "", " Line"),
                ("record_id", *EXPORT_COLUMNS[1:]),
                ("Record_id",),
            ]
        )
        line_ending = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(
            self.mostly("", ["\ufeff", line_ending, "\ufeff" + line_ending], 0.4)
        )
        writer.writerow(header)
        for _ in range(self.choice([0, 1, 5, 20])):
            num_fields = self.mostly(
                len(header), [0, 1, len(header) - 1, len(header) + 2], 0.3
            )
            fields = [
                self.mostly(str(self.randrange(9)), EDGE_CASE_TEXTS, 0.4)
                for _ in range(num_fields)
            ]
            writer.writerow(self.mostly(fields, [header, [""] * len(header)]))
        return self.mostly(
            buffer.getvalue(), [buffer.getvalue().removesuffix(line_ending)], 0.3
        )

    def exports(self):
        texts = self.with_repeats(
            [self.export() for _ in range(40)] + ["", "", "\n", "\ufeff"]
        )
        return [
            (n, "same name.csv", self.choice(DAYS), text)
            for n, text in enumerate(texts, -3)
        ]

    def prediction(self):
        fields = {
            "id": self.choice([1, "1", 2, "02", "3", -4, 10**25, "", None]),
            "stationName": self.mostly(
                "Alder", [*EDGE_CASE_TEXTS, "a\r\nb/\x7f", 12, None], 0.5
            ),
            "expectedArrival": self.mostly(JSON_TIMES[0], JSON_TIMES, 0.6),
            "timestamp": self.choice(JSON_TIMES),
            "timeToStation": self.choice(
                [5, -(2**63), 2**63, 5.0, 1e22, "5", "", True, [1], None]
            ),
            "Id": self.choice([1, 2.0, None]),
            "mixed": self.choice([1, "1", True]),
            "huge": 10**40,
            "nested": {"id": 9},
            "list": [],
            "flag": False,
            "always null": None,
            "": "{}",
        }
        return dict(self.sample(sorted(fields.items()), self.randint(8, len(fields))))

    def dump(self, value):
        return json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def polls(self):
        snapshots = [
            [self.prediction() for _ in range(self.randrange(6))] for _ in range(60)
        ]
        bodies = self.with_repeats([*map(self.dump, snapshots), *BAD_BODIES])
        return [
            (
                n,
                self.randrange(3),
                "Red",
                self.instant() + timedelta(seconds=30 * (n % 2)),
                body,
            )
            for n, body in enumerate(bodies)
        ]

    def messages(self):
        values = [self.dump(self.prediction()) for _ in range(25)]
        values += [
            None,
            "",
            "{}",
            " {} ",
            "{} x",
            "{}}",
            "{},{}",
            "[{}]",
            "null",
            '{"id": "1"',
        ]
        return [
            (
                base_offset + 97 * step,
                partition,
                self.instant(),
                self.choice(["a", "a", "b", "A", "", None]),
                self.mostly(self.choice([values[0], None]), values, 0.5),
            )
            for partition, base_offset in [(0, 16_000), (5, 2**40), (-1, 0)]
            for step in self.sample(range(400), 120)
        ]
