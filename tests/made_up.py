"""Small synthetic test tables that cover the edge cases their schemas allow.

They contain nulls, extreme values, duplicate rows, and deliberately corrupted text and files. Each large table
is skewed, with one hot key accounting for about a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from seatloom import schema
from seatloom.sources.workbooks import HEADER_NAMES

SPREADSHEET_NAMESPACE = "urn:schemas-microsoft-com:office:spreadsheet"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXT = [
    *(None, "", " ", "NA", "null", "-", "1:a", "\\N", "# note", " padded ", "x" * 300),
    *('"', '""', 'say "hi", go', "back\\", '\\"', "a,b, ,c", ",", "it's; <b>&"),
    *(
        "two\nlines",
        "cr\rlf\r\nend",
        "\n",
        "tab\t",
        "\u00a0",
        "\u2028",
        "\u00e9",
        "e\u0301",
        "\U0001f3e0" * 60,
    ),
]
EDGE_CASE_CODES = [None, "", "aaa", " AA", "AA", "\U0001f3e0", "\uff21AA", "AA\n"]
EDGE_CASE_CLASSES = [None, "", "Economy", "FIRST", " first", "business ", "biz"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "2.0",
    "2.5",
    "two",
    " 2",
    "+3",
    "-1",
    "0",
    "007",
    "2\n",
    "999999999",
    "9999999999",
    "\u0663",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "0000-00-00",
    "1582-10-10",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "24:00:00",
    "8:15:00",
    "08:15",
    "08:15:60",
    "08:15:00\n",
    "0 days 08:15:00",
]
CLASSES = ["economy", "business", "first"]
CODES = ["AAA", "BBB", "CCC", "DDD"]
DAYS = [date(2024, 1, 5) + timedelta(45 * step) for step in range(7)]
# DST transition: clocks in New York skip from 02:00 to 03:00 on this date.
START_TIME = datetime(2024, 3, 10, 1, 0, 0, 250)


def workbook(
    sheets: list[list[list[str | None]]],
    prefix: str = "",
    namespace: str = SPREADSHEET_NAMESPACE,
) -> str:
    """Build a SpreadsheetML document from cell values. None produces a cell with no Data element."""
    tag_prefix = f"{prefix}:" if prefix else ""

    def render_element(name: str, content: str) -> str:
        return f"<{tag_prefix}{name}>{content}</{tag_prefix}{name}>"

    def render_row(cells: list[str | None]) -> str:
        data = (
            (
                ""
                if text is None
                else render_element("Data", escape(text, {"\r": "&#13;"}))
            )
            for text in cells
        )
        return render_element(
            "Row", "".join(render_element("Cell", content) for content in data)
        )

    body = "".join(
        render_element(
            "Worksheet", render_element("Table", "\n".join(map(render_row, sheet)))
        )
        for sheet in sheets
    )
    declaration = f"xmlns:{prefix}" if prefix else "xmlns"
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{tag_prefix}Workbook {declaration}="{namespace}">{body}</{tag_prefix}Workbook>'


def write_table(output_dir: Path, spec: schema.TableSpec, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in spec.fields]
    )
    table = pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], arrow_schema
    )
    pq.write_table(table, output_dir / f"{spec.name}.parquet")


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all input tables to `output_dir` and return its path. If `empty` is set, write only the schemas."""
    generator = _TableGenerator(seed)
    for spec, rows in generator.tables().items():
        generator.shuffle(rows)
        write_table(output_dir, spec, [] if empty else rows)
    return str(output_dir)


class _TableGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, values: list):
        """Return the first value with probability 1/3 to simulate skew; otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def ids(self, n: int) -> list[int]:
        return self.sample(range(-n, 3 * n), n - 1) + [2**40]

    def reference(self, parent_rows: list[tuple]) -> int | None:
        return self.mostly(self.hot(parent_rows)[0], [None, 10**12])

    def moment(self) -> datetime:
        days = 5 * self.randrange(4)
        minutes = 30 * self.randrange(5)
        return START_TIME + timedelta(
            days=days, minutes=minutes, microseconds=self.randrange(2)
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + [self.hot(rows) for _ in range(len(rows) // 5)]

    def route(self) -> tuple:
        source, dest, day = self.hot(
            [
                (source, dest, day)
                for source, dest in zip(CODES, CODES[1:])
                for day in DAYS
            ]
        )
        return (
            self.mostly(source, EDGE_CASE_CODES, 0.02),
            self.mostly(dest, [*EDGE_CASE_CODES, *CODES], 0.02),
            self.mostly(day, [None], 0.02),
        )

    def booking(self) -> tuple:
        cardinalities = {"Ann": 30, "Lee": 30, "Elm, ": 50}
        text_fields = (
            self.mostly(f"{prefix}{self.randrange(n)}", EDGE_CASE_TEXT)
            for prefix, n in cardinalities.items()
        )
        return (
            *text_fields,
            self.mostly(self.randrange(30, 33), [None, -1, 999]),
            *self.route(),
            self.mostly(self.choice(CLASSES), EDGE_CASE_CLASSES),
            self.mostly(self.randrange(40) * 2_000, [None, -5, 90_000]),
            self.mostly(
                self.randrange(1, 5),
                [None, -1, 0, 7, 9, 15, 30, 49, 51, 120] * 3 + [999, 2**31 - 1],
            ),
        )

    def record(self) -> tuple:
        *text_fields, age, source, dest, day, seat_class, secs, npass = self.booking()
        booking_time = (datetime.min + timedelta(seconds=abs(secs or 0))).strftime(
            "%H:%M:%S"
        )
        fields = (
            *text_fields,
            self.mostly(str(age), EDGE_CASE_NUMBERS),
            self.mostly(source, ["AAAA"], 0.02),
            dest,
            self.mostly(str(day), EDGE_CASE_DATES),
            self.mostly(seat_class, ["economy class"], 0.02),
            self.mostly(booking_time, EDGE_CASE_TIMES),
            self.mostly(str(npass), EDGE_CASE_NUMBERS),
        )
        return self.mostly(fields, [(None, "") * 5], 0.01)

    def place(self, flights: list[tuple]) -> tuple:
        seat_label = self.mostly(
            f"{self.randrange(1, 12)}{self.choice('ABC')}",
            [None, "", "01A", "1a", "100A", "1A\n"],
        )
        return (
            self.reference(flights),
            self.mostly(self.choice(CLASSES), EDGE_CASE_CLASSES),
            seat_label,
        )

    def checkin(
        self, reservation_id: int, passenger_id: int | None, flight_id: int | None
    ) -> tuple:
        flight_id = self.mostly(flight_id or 0, [1])
        checked_in = self.random() < 0.5
        return (
            reservation_id,
            passenger_id or 0,
            flight_id,
            checked_in,
            self.mostly(self.choice(DAYS), [None]),
        )

    def workbook(self) -> str:
        column_order = self.mostly(range(10), [self.sample(range(10), 10)], 0.3)
        header = [
            self.mostly(HEADER_NAMES[i], ["Age", None, "source"], 0.01)
            for i in column_order
        ] + ["npass"]
        records = (
            [self.record()[i] for i in column_order]
            for _ in range(self.hot([150, 0, 5, 9, 14]))
        )
        rows = [
            self.mostly(
                row, [[], row[:9], [*row, "surplus"], [None] * 10 + ["surplus"]]
            )
            for row in records
        ]
        text = workbook(
            [[header, *rows[3:]], [header, *rows[:3]]], self.choice(["", "ss", "s"])
        )
        return self.mostly(
            text,
            [
                "",
                text[:-9],
                text.replace(SPREADSHEET_NAMESPACE, "urn:example:other"),
                workbook([]),
            ],
            0.3,
        )

    def wide_rows(self) -> list[tuple]:
        flights = [(flight_id, *self.route()) for flight_id in self.ids(8)]
        passengers = [
            (key, *booking[:4], *booking[8:], booking[7])
            for key in self.ids(60)
            for booking in [self.booking()]
        ]
        rows = []
        for seat_index, seat_id in enumerate(self.ids(250)):
            seat = (
                seat_id,
                *self.hot(flights),
                *self.place(flights)[1:],
                self.mostly(True, [False, None]),
            )
            for sale_index in range(self.mostly(1, [2], 0.03)):
                passenger = self.hot(passengers)
                with_new_address = (
                    *passenger[:3],
                    self.choice(EDGE_CASE_TEXT[:3]),
                    *passenger[4:],
                )
                reservation = (
                    2 * seat_index + sale_index,
                    *self.mostly(
                        passenger, [with_new_address, with_new_address, (None,) * 8]
                    ),
                )
                rows.append(seat + self.mostly(reservation, [(None,) * 9], 0.3))
        return self.with_copies(rows)

    def csv_file(self, export_rows: list[tuple]) -> tuple[str, str]:
        spec = self.choice(schema.NORMALIZED_TABLES)
        formatters = {
            "bigint": lambda value: self.mostly(
                f"{value}{self.choice(['', '.0'])}", [*EDGE_CASE_NUMBERS, "9" * 19]
            ),
            "int": lambda value: self.mostly(
                str(value), [*EDGE_CASE_NUMBERS, *EDGE_CASE_TIMES, "23:59:59"], 0.4
            ),
            "date": lambda value: self.mostly(str(value), EDGE_CASE_DATES, 0.3),
            "boolean": lambda value: self.mostly(
                str(int(bool(value))), ["true", "1.0", ""]
            ),
            "string": lambda value: self.mostly(value, EDGE_CASE_TEXT),
        }
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_endings = self.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
        records = [[self.mostly(name, EDGE_CASE_TEXT[1:]) for name in spec.columns]]
        for row in self.sample(export_rows, self.hot([40, 0, 3, 12])):
            values = dict(zip(schema.SEAT_EXPORT.columns, row))
            fields = [
                formatters[field.type](values[field.name]) for field in spec.fields
            ]
            malformed_rows = [
                [],
                [" "],
                fields[:-1],
                [*fields, "surplus"],
                [""] * len(fields),
            ]
            records.append(self.mostly(fields, malformed_rows, 0.15))
        for fields in records:
            line = io.StringIO()
            csv.writer(line, quoting=quoting).writerow(fields)
            buffer.write(
                line.getvalue().removesuffix("\r\n") + self.choice(line_endings)
            )
        text = buffer.getvalue()
        target_table = self.mostly(spec.name, ["../elsewhere", "SEATS"])
        return target_table, self.mostly(
            text, ["", "\n", "\r\n" + text, text.rstrip("\r\n")], 0.2
        )

    def tables(self) -> dict[schema.TableSpec, list[tuple]]:
        bookings = self.with_copies([self.booking() for _ in range(1_300)])
        passengers = [
            (key, *booking) for key, booking in zip(self.ids(len(bookings)), bookings)
        ]
        edge_case_capacities = [None, -3, 0, 7, 20, 2**31 - 1]
        flights = [
            (
                key,
                *self.route(),
                *(self.mostly(n, edge_case_capacities, 0.3) for n in (50, 100, 150)),
            )
            for key in self.ids(24)
        ]
        flights.sort(key=lambda flight: -flight[0])
        reservations = [
            (key, self.reference(passengers), *self.place(flights))
            for key in self.ids(400)
        ]
        checkins = [
            self.checkin(*reservation[:3])
            for reservation in self.sample(reservations, 350)
        ]
        changed_passengers = passengers[:80] + [(10**9 + i,) for i in range(20)]
        operations = ["insert", "update", "delete"] * 3 + [
            "INSERT",
            "Delete",
            "merge",
            " update",
        ]
        changes = [
            (
                key,
                self.moment(),
                self.choice(operations),
                self.hot(changed_passengers)[0],
                *self.booking(),
            )
            for key in self.ids(300)
        ]
        documents = self.with_copies([self.workbook() for _ in range(20)])
        export_rows = self.wide_rows()
        airport_lines = [
            "AAA",
            " BBB\r",
            "\tBBB",
            "CCC\u00a0",
            "\u3000aa\u2028",
            "",
            " ",
            "# codes",
            "A A",
            "A\rB",
        ]
        return {
            schema.PASSENGERS: passengers,
            schema.FLIGHTS: flights,
            schema.SEATS: [
                (key, *self.place(flights), self.mostly(False, [True, True, None], 0.3))
                for key in self.ids(1_200)
            ],
            schema.RESERVATIONS: reservations,
            schema.CHECKINS: checkins,
            schema.PASSENGER_CHANGES: self.with_copies(changes),
            schema.BOOKING_FEED: self.with_copies(
                [(key, self.moment(), *self.record()) for key in self.ids(900)]
            ),
            schema.BOOKING_WORKBOOKS: [
                (key, "desk.xml", self.moment(), text)
                for key, text in zip(self.ids(len(documents)), documents)
            ],
            schema.SEAT_EXPORT: export_rows,
            schema.CSV_FILES: [
                (key, *self.csv_file(export_rows)) for key in self.ids(40)
            ],
            schema.AIRPORT_LINES: list(enumerate(airport_lines)),
        }
