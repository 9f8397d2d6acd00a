"""First-come-first-served allocation of cabin seats to bookings.

Each flight's bookings are processed in booking time order. A party is seated together in its requested class if
it fits, otherwise in the highest class with enough room. Failing that, it is split across the remaining seats,
lowest class first, even if only part of the party can be seated.

Each decision depends on all earlier ones, so allocation is a sequential fold per flight. Every booking takes at
least one seat until the flight is full, so the fold's input is bounded by capacity, however oversold the flight is.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.cabins import STANDARD_LAYOUT, Layout
from seatloom.functions.columns import sum_columns, all_of, all_not_null
from seatloom.operators.ordering import take_within_capacity, add_running_totals
from seatloom.operators.relational import lookup, union_all
from seatloom.schema import BOOKED_FLIGHT_KEY
from seatloom.scratch import materialize

# Processing order within a flight. Bookings with a null time sort first.
QUEUE_ORDER = ["booking_secs", "passenger_id"]
# Maximum number of free seats for a flight to be allocated in a single fold.
FOLD_LIMIT = 2_000
# Spark copies a fold's state history at every step, so track it per block of parties, then within each block.
BLOCK_SIZE = 16


def is_servable(layout: Layout = STANDARD_LAYOUT) -> Column:
    """Check that a booking has a non-null flight key, a known class (case-insensitive) and a positive party size."""
    return (
        all_not_null(BOOKED_FLIGHT_KEY)
        & (F.col("npass") > 0)
        & F.lower("requested_class").isin(layout.classes)
    )


def build_seat_requests(
    bookings: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Select the servable bookings and the columns needed for allocation, lowercasing the requested class."""
    return bookings.filter(is_servable(layout)).select(
        *BOOKED_FLIGHT_KEY,
        *QUEUE_ORDER,
        "npass",
        F.lower("requested_class").alias("requested_class"),
    )


def allocated_seat_columns(layout: Layout = STANDARD_LAYOUT) -> list[str]:
    """Return the names of the columns holding a party's seat count per class, lowest class first."""
    return [f"take_{name}" for name in layout.classes]


def total_allocated_seats(layout: Layout = STANDARD_LAYOUT) -> Column:
    """Sum a party's allocated seats across all classes."""
    return sum_columns(map(F.col, allocated_seat_columns(layout)))


def allocate(
    bookings: DataFrame, layout: Layout = STANDARD_LAYOUT, rescan: bool = True
) -> DataFrame:
    """Allocate seats starting from empty cabins and return the bookings that get at least one.

    Each row has the columns of `build_seat_requests` plus, per class, `take_<class>` (seats allocated to the party)
    and `left_<class>` (seats free just before its allocation). Disable `rescan` if `bookings` is expensive
    to compute; see `take_within_capacity`.
    """
    capacities = {
        f"left_{cabin.name}": F.lit(cabin.seats).cast("bigint")
        for cabin in layout.cabins
    }
    return _allocate_per_flight(
        build_seat_requests(bookings, layout).withColumns(capacities), layout, rescan
    )


def allocate_free_seats(
    bookings: DataFrame,
    vacancies: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Allocate seats like `allocate`, starting from each flight's own free seat counts.

    `vacancies` has one row per source, dest and travel_date, with a non-negative bigint `left_<class>` for
    each class. Its other columns are passed through. Bookings for flights not in `vacancies` get no seats.
    """
    queue = lookup(build_seat_requests(bookings, layout), vacancies, BOOKED_FLIGHT_KEY)
    exceeds_limit = _total_free_seats(layout) > fold_limit
    if vacancies.filter(exceeds_limit).isEmpty():
        return _allocate_per_flight(queue, layout)
    allocations, foldable_queues = [], []
    while not queue.filter(exceeds_limit).isEmpty():
        foldable_queues.append(queue.filter(~exceeds_limit))
        allocated, queue = _allocate_until_conflict(queue.filter(exceeds_limit), layout)
        allocations.append(allocated)
    return union_all(
        [
            _allocate_per_flight(union_all([*foldable_queues, queue]), layout),
            *allocations,
        ]
    )


def compute_booking_outcomes(
    bookings: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Run `allocate` and return the outcome and seats per class for every booking with a non-null flight key.

    The outcome is requested, upgraded or downgraded for a party seated together, split for one spread across
    classes, partial if only part of it is seated, cancelled if it gets no seats, and invalid if its size is
    null or its class is unknown.
    """
    seat_cols = allocated_seat_columns(layout)
    allocated = allocate(bookings, layout).select("passenger_id", *seat_cols)
    joined = (
        bookings.filter(all_not_null(BOOKED_FLIGHT_KEY))
        .join(allocated, "passenger_id", "left")
        .fillna(0, seat_cols)
    )
    requested_level = F.array_position(
        F.lit(layout.classes), F.lower("requested_class")
    )
    allocated_level = F.array_position(F.array(*seat_cols), F.col("npass"))
    outcome = (
        F.when(
            F.isnull("npass") | (F.coalesce(requested_level, F.lit(0)) == 0), "invalid"
        )
        .when(total_allocated_seats(layout) == 0, "cancelled")
        .when(total_allocated_seats(layout) < F.col("npass"), "partial")
        .when(allocated_level == 0, "split")
        .when(allocated_level > requested_level, "upgraded")
        .when(allocated_level < requested_level, "downgraded")
        .otherwise("requested")
    )
    return joined.select(
        "passenger_id", *BOOKED_FLIGHT_KEY, outcome.alias("outcome"), *seat_cols
    )


def explode_by_cabin(
    allocation: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Explode an allocation into one row per party and class in which it has seats.

    Adds `seat_class`, `n_seats`, `n_left` (free seats in the cabin before the party's allocation) and `n_below`
    (the party's seats in lower classes).
    """
    seat_cols = [F.col(name) for name in allocated_seat_columns(layout)]
    cabin_structs = [
        F.struct(
            F.lit(name).alias("seat_class"),
            seat_cols[level].alias("n_seats"),
            F.col(f"left_{name}").alias("n_left"),
            sum_columns(seat_cols[:level]).alias("n_below"),
        )
        for level, name in enumerate(layout.classes)
    ]
    return allocation.select("*", F.inline(F.array(*cabin_structs))).filter(
        "n_seats > 0"
    )


def compute_granted_seats(
    bookings: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each servable booking with `demand_ahead` on its flight and `n_granted`, its allocated seat count.

    A party that fits in no single class is split, so the seat count, unlike the class, can be computed without a fold.
    """
    requests = build_seat_requests(bookings, layout)
    queue = add_running_totals(
        requests, {"demand_ahead": F.col("npass")}, QUEUE_ORDER, BOOKED_FLIGHT_KEY
    )
    remaining = F.greatest(layout.seats - F.col("demand_ahead"), F.lit(0))
    return queue.withColumn("n_granted", F.least("npass", remaining).cast("int"))


def _total_free_seats(layout: Layout) -> Column:
    return sum_columns(F.col(f"left_{name}") for name in layout.classes)


def _allocate_party(free_seats: Column, party: Column, layout: Layout) -> Column:
    """Apply the allocation rule to `party` and return the updated array of free seats per class."""
    npass = party["npass"]
    requested_class = party["requested_class"]
    seats = [free_seats[level] for level in range(len(layout.classes))]
    single_class_options = [
        F.when(
            available >= npass,
            F.array(*seats[:level], available - npass, *seats[level + 1 :]),
        )
        for level, available in enumerate(seats)
    ]
    free_after_split = [
        F.least(
            available, F.greatest(sum_columns(seats[: level + 1]) - npass, F.lit(0))
        )
        for level, available in enumerate(seats)
    ]
    preferred = [
        F.when(requested_class == name, option)
        for name, option in zip(layout.classes, single_class_options)
    ]
    return F.coalesce(
        *preferred, *reversed(single_class_options), F.array(*free_after_split)
    )


def _with_allocated_seats(queue: DataFrame, layout: Layout) -> DataFrame:
    """Add each party's `take_<class>` columns, based on the free seats in its `left_<class>` columns."""
    free_cols = [F.col(f"left_{name}") for name in layout.classes]
    df = queue.withColumn(
        "_after",
        _allocate_party(
            F.array(*free_cols), F.struct("npass", "requested_class"), layout
        ),
    )
    seat_counts = [
        (before - F.col("_after")[level]).cast("int")
        for level, before in enumerate(free_cols)
    ]
    return df.withColumns(dict(zip(allocated_seat_columns(layout), seat_counts))).drop(
        "_after"
    )


def _explode_with_state(
    items: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold `step` over an array and emit one row per `item`, with the state before that item as `free`."""

    def append_next_state(states: Column, item: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), item))

    states = F.aggregate(items, F.array(initial_state), append_next_state)
    return F.inline(F.arrays_zip(items, F.slice(states, 1, F.size(items)))).alias(
        "item", "free"
    )


def _allocate_per_flight(
    queue: DataFrame, layout: Layout, rescan: bool = False
) -> DataFrame:
    """Collect each flight's bookings into one row, at most one booking per free seat, and allocate them."""
    free_cols = [f"left_{name}" for name in layout.classes]
    other_cols = [
        name
        for name in queue.columns
        if name not in (*BOOKED_FLIGHT_KEY, *QUEUE_ORDER, *free_cols)
    ]
    flights = (
        take_within_capacity(
            queue,
            F.col("npass"),
            _total_free_seats(layout),
            QUEUE_ORDER,
            BOOKED_FLIGHT_KEY,
            rescan,
        )
        .groupBy(*BOOKED_FLIGHT_KEY, *free_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(*QUEUE_ORDER, *other_cols))).alias(
                "parties"
            )
        )
    )
    return allocate_in_order(flights, layout)


def allocate_in_order(queues: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Allocate each row's `left_<class>` seats to its `parties` array, returning one row per party like `allocate`.

    Each party must have `npass` and `requested_class` fields. The row's other columns are passed through.
    """
    free_cols = [f"left_{name}" for name in layout.classes]
    other_cols = [
        name for name in queues.columns if name not in (*free_cols, "parties")
    ]

    def seat_party(free_seats: Column, party: Column) -> Column:
        return _allocate_party(free_seats, party, layout)

    def seat_block(free_seats: Column, block: Column) -> Column:
        return F.aggregate(block, free_seats, seat_party)

    starts = F.sequence(F.lit(1), F.size("parties"), F.lit(BLOCK_SIZE))
    blocks = F.transform(starts, lambda start: F.slice("parties", start, BLOCK_SIZE))
    party_states = (
        queues.select(
            *other_cols, _explode_with_state(blocks, F.array(*free_cols), seat_block)
        )
        .select(
            *other_cols, _explode_with_state(F.col("item"), F.col("free"), seat_party)
        )
        .select(
            *other_cols,
            "item.*",
            *(F.col("free")[level].alias(name) for level, name in enumerate(free_cols)),
        )
    )
    return _with_allocated_seats(party_states, layout)


def _allocate_until_conflict(
    queue: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Allocate a prefix of each very long queue in parallel and return the allocated rows and the remaining queue.

    Every party is allocated speculatively, as if it were next. Free seats only decrease, so these allocations match
    the sequential result until one exceeds a cabin's capacity. The next pass starts at that party.
    """
    free = {name: F.col(f"left_{name}") for name in layout.classes}
    taken = {name: F.col(f"take_{name}") for name in layout.classes}
    tentative = _with_allocated_seats(queue, layout)
    totals = add_running_totals(
        tentative,
        {f"ahead_{name}": taken[name] for name in taken},
        QUEUE_ORDER,
        BOOKED_FLIGHT_KEY,
    )
    within_capacity = all_of(
        F.col(f"ahead_{name}") + taken[name] <= free[name] for name in taken
    )
    flagged = materialize(
        totals.select(*tentative.columns, within_capacity.alias("stands"))
    )

    allocated = flagged.filter("stands").drop("stands")
    sold = allocated.groupBy(*BOOKED_FLIGHT_KEY).agg(
        *(F.sum(taken[name]).alias(f"sold_{name}") for name in taken)
    )
    remaining = lookup(
        flagged.filter("NOT stands"), sold, BOOKED_FLIGHT_KEY
    ).withColumns({f"left_{name}": free[name] - F.col(f"sold_{name}") for name in free})
    return allocated, remaining.select(*queue.columns)
