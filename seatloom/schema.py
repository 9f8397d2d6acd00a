"""Schemas of the airline's tables: column order, types, string lengths and defaults."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `length` is the maximum string length in code points; `default` fills omitted values."""

    name: str
    type: str = "string"
    length: int | None = None
    default: int | bool | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. The first column is its key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def project(self, name: str, *columns: str) -> "TableSpec":
        """Return the spec of a table with a subset of this table's columns."""
        fields_by_name = {field.name: field for field in self.fields}
        return TableSpec(name, tuple(fields_by_name[column] for column in columns))


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build fields from column names and SQL types, with no length limit or default."""
    return tuple(Field(name, sql_type) for name, sql_type in column_types.items())


BOOKING_FIELDS = (
    Field("firstname", length=50),
    Field("lastname", length=50),
    Field("address", length=255),
    Field("age", "int"),
    Field("source", length=3),
    Field("dest", length=3),
    Field("travel_date", "date"),
    Field("requested_class", length=10),
    Field("booking_secs", "int"),
    Field("npass", "int"),
)

BOOKING_COLUMNS = [field.name for field in BOOKING_FIELDS]
# A staged record is a booking as raw strings. Its time is still a time of day, not seconds since midnight.
RECORD_COLUMNS = [
    name.replace("booking_secs", "booking_time") for name in BOOKING_COLUMNS
]

# A flight's natural key, as named in bookings and in the flights table.
BOOKED_FLIGHT_KEY = ["source", "dest", "travel_date"]
STORED_FLIGHT_KEY = ["origin", "destination", "travel_date"]
# Seat numbers restart at 1A in every class, so the class is part of the key.
SEAT_KEY = ["flight_id", "seat_class", "seat_number"]

AIRPORTS = TableSpec("airports", (Field("iata_code"),))
PASSENGERS = TableSpec("passengers", (Field("passenger_id", "bigint"), *BOOKING_FIELDS))
FLIGHTS = TableSpec(
    "flights",
    (
        Field("flight_id", "bigint"),
        Field("origin", length=3),
        Field("destination", length=3),
        Field("travel_date", "date"),
        Field("first_class_seats", "int", default=50),
        Field("business_class_seats", "int", default=100),
        Field("economy_class_seats", "int", default=150),
    ),
)
SEATS = TableSpec(
    "seats",
    (
        Field("seat_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("seat_class", length=10),
        Field("seat_number", length=5),
        Field("is_reserved", "boolean", default=False),
    ),
)
RESERVATIONS = TableSpec(
    "reservations",
    (
        Field("reservation_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("seat_class", length=10),
        Field("seat_number", length=5),
    ),
)
CHECKINS = TableSpec(
    "checkins",
    (
        Field("reservation_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("check_in", "boolean", default=False),
        Field("check_in_date", "date"),
    ),
)
OPERATIONAL_TABLES = (AIRPORTS, PASSENGERS, FLIGHTS, SEATS, RESERVATIONS, CHECKINS)

# (child, parent): the child's foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (SEATS, FLIGHTS),
    (RESERVATIONS, PASSENGERS),
    (RESERVATIONS, FLIGHTS),
    (CHECKINS, PASSENGERS),
    (CHECKINS, FLIGHTS),
)

SEAT_EXPORT = TableSpec(
    "seat_export",
    (
        Field("seat_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("origin", length=3),
        Field("destination", length=3),
        Field("travel_date", "date"),
        Field("seat_class", length=20),
        Field("seat_number", length=5),
        Field("is_reserved", "boolean"),
        Field("reservation_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("firstname", length=50),
        Field("lastname", length=50),
        Field("address", length=255),
        Field("age", "int"),
        Field("booking_secs", "int"),
        Field("npass", "int"),
        Field("requested_class", length=20),
    ),
)
# Columns of the denormalized export that describe a seat's booking.
PERSON_COLUMNS = [
    "firstname",
    "lastname",
    "address",
    "age",
    "booking_secs",
    "npass",
    "requested_class",
]

FLIGHTS_NORM = SEAT_EXPORT.project("flights_norm", "flight_id", *STORED_FLIGHT_KEY)
PASSENGERS_NORM = SEAT_EXPORT.project(
    "passengers_norm", "passenger_id", *PERSON_COLUMNS
)
RESERVATIONS_NORM = SEAT_EXPORT.project(
    "reservations_norm", "reservation_id", "passenger_id"
)
SEATS_NORM = SEAT_EXPORT.project("seats_norm", "seat_id", *SEAT_KEY, "is_reserved")
NORMALIZED_TABLES = (FLIGHTS_NORM, PASSENGERS_NORM, RESERVATIONS_NORM, SEATS_NORM)

RECORD_FIELDS = tuple(map(Field, RECORD_COLUMNS))
BOOKING_FEED = TableSpec(
    "booking_feed", fields(record_id="bigint", sent_at="timestamp_ntz") + RECORD_FIELDS
)
STAGED_RECORDS = TableSpec(
    "staged_records", fields(file_id="bigint", row_no="bigint") + RECORD_FIELDS
)
POSITIONAL_RECORDS = TableSpec(
    "positional_records",
    fields(file_id="bigint", row_no="bigint", n_cells="int")
    + tuple(
        Field(f"field_{position}") for position in range(1, len(RECORD_FIELDS) + 1)
    ),
)
PASSENGER_CHANGES = TableSpec(
    "passenger_changes",
    fields(change_id="bigint", changed_at="timestamp_ntz", change_kind="string")
    + PASSENGERS.fields,
)

# Archives of received files, with one file or one line per row.
BOOKING_WORKBOOKS = TableSpec(
    "booking_workbooks",
    fields(
        file_id="bigint",
        file_name="string",
        received_at="timestamp_ntz",
        content="string",
    ),
)
CSV_FILES = TableSpec(
    "csv_files", fields(file_id="bigint", target="string", content="string")
)
AIRPORT_LINES = TableSpec("airport_lines", fields(line_no="bigint", line="string"))
