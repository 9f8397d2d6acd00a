"""Naive reference implementations of jobs that cannot be expressed in SQL, used to verify results on small tables."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.made_up import SPREADSHEET_NAMESPACE

CABINS = {"economy": (25, "ABCDEF"), "business": (20, "ABCDE"), "first": (10, "ABCDE")}
HEADER = "firstname lastname address age source dest travelDate class bookingTime npass".split()


def flight_key(booking: dict) -> tuple:
    return booking["source"], booking["dest"], booking["travel_date"]


def queue(bookings: list[dict]) -> list[dict]:
    """Return the valid bookings in processing order."""
    valid_bookings = [
        booking
        for booking in bookings
        if None not in flight_key(booking)
        and (booking["npass"] or 0) > 0
        and (booking["requested_class"] or "").lower() in CABINS
    ]
    return sorted(
        valid_bookings,
        key=lambda b: (
            b["booking_secs"] is not None,
            b["booking_secs"],
            b["passenger_id"],
        ),
    )


def allocate(
    bookings: list[dict], capacity: dict[tuple, dict[str, int]] | None = None
) -> dict[int, Counter]:
    """Return seat counts per class for each booking allocated at least one seat, in processing order."""
    remaining = defaultdict(
        lambda: {
            cabin: n_rows * len(letters) for cabin, (n_rows, letters) in CABINS.items()
        }
    )
    remaining.update(
        {flight: dict(seats) for flight, seats in (capacity or {}).items()}
    )
    allocations = {}
    for booking in queue(bookings):
        available, party_size, allocated = (
            remaining[flight_key(booking)],
            booking["npass"],
            Counter(),
        )
        eligible_cabins = [
            cabin
            for cabin in (booking["requested_class"].lower(), *reversed(CABINS))
            if available[cabin] >= party_size
        ]
        for cabin in eligible_cabins[:1] or CABINS:
            allocated[cabin] = min(available[cabin], party_size - allocated.total())
            available[cabin] -= allocated[cabin]
        if allocated.total():
            allocations[booking["passenger_id"]] = +allocated
    return allocations


def reservations(bookings: list[dict]) -> list[tuple]:
    """Return (source, dest, date, class, seat label, booking ID) for each allocated seat."""
    bookings_by_id = {booking["passenger_id"]: booking for booking in bookings}
    sold_counts = Counter()
    seats = []
    for booking_id, allocated in allocate(bookings).items():
        for cabin in allocated.elements():
            cabin_key = (*flight_key(bookings_by_id[booking_id]), cabin)
            letters = CABINS[cabin][1]
            row_idx, letter_idx = divmod(sold_counts[cabin_key], len(letters))
            seats.append(
                (*cabin_key, f"{row_idx + 1}{letters[letter_idx]}", booking_id)
            )
            sold_counts[cabin_key] += 1
    return seats


def rebook(bookings: list[dict], capacity: int = 300) -> list[tuple]:
    """Return (ID, original date, new date, hop count) for each booking with no seat on its original flight."""
    remaining, waitlist, rebooked = {}, [], {}
    for booking in queue(bookings):
        available = remaining.setdefault(flight_key(booking), capacity)
        remaining[flight_key(booking)] = max(available - booking["npass"], 0)
        if not available:
            waitlist.append(booking)
    later_flights = {
        flight: sorted(
            other for other in remaining if other[:2] == flight[:2] and other > flight
        )
        for flight in remaining
    }
    for hop in range(max(map(len, later_flights.values()), default=0)):
        for booking in waitlist:
            for flight in later_flights[flight_key(booking)][hop : hop + 1]:
                if (
                    booking["passenger_id"] not in rebooked
                    and booking["npass"] <= remaining[flight]
                ):
                    remaining[flight] -= booking["npass"]
                    rebooked[booking["passenger_id"]] = (flight[2], hop + 1)
    return [
        (
            b["passenger_id"],
            b["travel_date"],
            *rebooked.get(b["passenger_id"], (None, None)),
        )
        for b in waitlist
    ]


def groups(keys_by_node: dict[int, set]) -> list[set[int]]:
    """Return the connected components of nodes linked by shared keys."""
    components: list[tuple[set, set]] = []
    for node, keys in keys_by_node.items():
        overlapping = [component for component in components if component[1] & keys]
        components = [component for component in components if not component[1] & keys]
        components.append(
            (
                {node}.union(*(c[0] for c in overlapping)),
                keys.union(*(c[1] for c in overlapping)),
            )
        )
    return [nodes for nodes, _ in components]


def households(bookings: list[dict]) -> list[tuple]:
    def get_match_keys(booking: dict) -> set:
        first_name, last_name, address = (
            (booking[name] or "").strip(" ").encode().lower() or None
            for name in ("firstname", "lastname", "address")
        )
        return {
            key
            for key in [(last_name, address), (first_name, last_name, booking["age"])]
            if None not in key
        }

    components = groups(
        {booking["passenger_id"]: get_match_keys(booking) for booking in bookings}
    )
    return [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]


def n_distinct(rows: list[tuple], columns) -> int:
    return len({tuple(row[i] for i in columns) for row in rows})


def minimal_sets(n_columns: int, max_size: int, predicate) -> list[tuple[int, ...]]:
    """Return the minimal non-empty sets of column indices that satisfy `predicate`."""
    column_sets = []
    for size in range(1, max_size + 1):
        for columns in combinations(range(n_columns), size):
            if not any(map(set(columns).issuperset, column_sets)) and predicate(
                columns
            ):
                column_sets.append(columns)
    return column_sets


def candidate_keys(rows: list[tuple], n_columns: int) -> list[tuple[int, ...]]:
    """Return the minimal column sets that uniquely identify each distinct row."""
    pairs = combinations(set(rows), 2)
    difference_sets = sorted(
        {frozenset(i for i in range(n_columns) if a[i] != b[i]) for a, b in pairs},
        key=len,
    )
    return minimal_sets(
        n_columns,
        n_columns,
        lambda key: not any(d.isdisjoint(key) for d in difference_sets),
    )


def dependencies(
    rows: list[tuple], n_columns: int, max_lhs: int
) -> list[tuple[tuple[int, ...], int]]:
    distinct_counts = {
        frozenset(columns): n_distinct(rows, columns)
        for size in range(1, max_lhs + 2)
        for columns in combinations(range(n_columns), size)
    }

    def find_determinants(rhs: int) -> list[tuple[int, ...]]:
        def is_determinant(lhs: tuple[int, ...]) -> bool:
            return (
                rhs not in lhs
                and distinct_counts[frozenset(lhs)]
                == distinct_counts[frozenset((*lhs, rhs))]
            )

        return minimal_sets(n_columns, max_lhs, is_determinant)

    return [(lhs, rhs) for rhs in range(n_columns) for lhs in find_determinants(rhs)]


def workbook_rows(content: str) -> list[list[str | None]] | None:
    """Parse a workbook into rows of cell text, or return None if the XML is malformed."""
    try:
        document = minidom.parseString(content.encode())
    except ExpatError:
        return None

    def find_children(node, name: str) -> list:
        return [
            child
            for child in node.childNodes
            if (child.namespaceURI, child.localName) == (SPREADSHEET_NAMESPACE, name)
        ]

    def get_cell_text(cell) -> str | None:
        text = ""
        for data in find_children(cell, "Data")[:1]:
            for node in data.childNodes:
                if node.nodeType == node.ELEMENT_NODE:
                    break
                if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
                    text += node.data
        return text or None

    return [
        list(map(get_cell_text, find_children(row, "Cell")))
        for row in document.getElementsByTagNameNS(SPREADSHEET_NAMESPACE, "Row")
    ]


def staged_records(files: list[dict]) -> list[tuple]:
    records = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        header, *rows = workbook_rows(file["content"]) or [[]]
        for row_no, cells in enumerate(rows, 2):
            if len(cells) >= 10 and any(cells[:10]):
                fields = (
                    cells[header.index(name)] if name in header[:10] else None
                    for name in HEADER
                )
                records.append((file["file_id"], row_no, *fields))
    return records


def positional_records(rows: list[list[str | None]]) -> list[tuple]:
    numbered_rows = enumerate(rows[1:], 2)
    return [
        (row_no, len(cells), *cells[:10])
        for row_no, cells in numbered_rows
        if len(cells) >= 10 and any(cells[:10])
    ]


def build_ledger(files: list[dict]) -> list[tuple]:
    seen, entries = set(), []
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        rows = workbook_rows(file["content"])
        if rows and file["content"] not in seen:
            row_counts = Counter(
                "short" if len(row) < 10 else "booking" if any(row[:10]) else "blank"
                for row in rows[1:]
            )
            entries.append(
                (
                    file["file_id"],
                    "staged",
                    row_counts["short"],
                    row_counts["blank"],
                    row_counts["booking"],
                )
            )
        else:
            entries.append(
                (
                    file["file_id"],
                    "malformed" if rows is None else "resent" if rows else "no_rows",
                    0,
                    0,
                    0,
                )
            )
        seen.add(file["content"])
    return entries


def number(text: str | None, bits: int = 32, digits: str = "+") -> int | None:
    match = re.fullmatch(rf"(-?[0-9]{digits})(\.0)?", text or "")
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


def day(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def parse_seconds(text: str | None) -> int | None:
    if not re.fullmatch("[0-9]{2}:[0-9]{2}:[0-9]{2}", text or ""):
        return None
    hours, minutes, seconds = map(int, text.split(":"))
    return (
        hours * 3600 + minutes * 60 + seconds
        if hours < 24 and minutes < 60 and seconds < 60
        else None
    )


def cut(text: str | None, max_length: int) -> str | None:
    return (text or "")[:max_length] or None


def workbook_bookings(files: list[dict]) -> list[dict]:
    records = (dict(zip(HEADER, record[2:])) for record in staged_records(files))
    return [
        {
            "passenger_id": passenger_id,
            "lastname": cut(record["lastname"], 50),
            "address": cut(record["address"], 255),
            "source": cut(record["source"], 3),
            "dest": cut(record["dest"], 3),
            "travel_date": day(record["travelDate"]),
            "requested_class": record["class"],
            "booking_secs": parse_seconds(record["bookingTime"]),
            "npass": number(record["npass"], digits="{1,9}"),
        }
        for passenger_id, record in enumerate(records, 1)
    ]


def csv_records(content: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(content, newline="")) if fields]


def parse_csv_records(content: str) -> list[tuple[int, int, list[str]]]:
    """Return (zero-based index, starting line, fields) per record. A bare carriage return is not a line terminator."""
    reader = csv.reader(io.StringIO(re.sub("\r(?!\n)", "\ue000", content), newline=""))
    records, line_no = [], 1
    for fields in reader:
        if fields:
            records.append(
                (
                    len(records),
                    line_no,
                    [field.replace("\ue000", "\r") for field in fields],
                )
            )
        line_no = reader.line_num + 1
    return records


def expected_csv_ledger(content: str) -> list[tuple]:
    entries, seen = [], set()
    for record_no, line_no, fields in parse_csv_records(content)[1:]:
        key = number(fields[0], bits=64)
        status = "bad_key" if key is None else "repeated" if key in seen else "loaded"
        entries.append(
            (record_no, line_no, len(fields), sum(map(len, fields)), key, status)
        )
        seen.add(key)
    return entries


def expected_csv_columns(files: list[dict]) -> list[tuple]:
    columns = []
    for file in files:
        header, *records = csv_records(file["content"]) or [[]]
        for i, name in enumerate(header):
            non_empty_values = [
                fields[i] for fields in records if i < len(fields) and fields[i]
            ]
            patterns = {
                "empty": "",
                "integer": "-?[0-9]+",
                "decimal": r"-?[0-9]+(\.[0-9]+)?",
                "text": "(?s).*",
            }
            inferred_type = next(
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, v) for v in non_empty_values)
            )
            columns.append(
                (
                    file["file_id"],
                    i + 1,
                    name,
                    len(records),
                    len(records) - len(non_empty_values),
                    inferred_type,
                )
            )
    return columns


def expected_loaded_rows(files: list[dict], spec) -> dict[int, dict]:
    """Return the first record per key from the files that target the table defined by `spec`."""

    def parse_value(field, text: str):
        if field.name == "booking_secs":
            return parse_seconds(text.removeprefix("0 days "))
        if field.type == "string":
            return cut(text, field.length)
        if field.type == "boolean":
            return {"0": False, "1": True}.get(text)
        return (
            day(text)
            if field.type == "date"
            else number(text, 64 if field.type == "bigint" else 32)
        )

    rows_by_key = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        for fields in (
            csv_records(file["content"])[1:] if file["target"] == spec.name else []
        ):
            row = {
                field.name: parse_value(field, text)
                for field, text in zip(spec.fields, fields + [""] * len(spec.fields))
            }
            if row[spec.key] is not None:
                rows_by_key.setdefault(row[spec.key], row)
    return rows_by_key
