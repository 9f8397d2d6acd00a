"""Tests for household linking, traveller entity resolution and routing. All names and addresses are synthetic."""

from collections import defaultdict

from pyspark.sql import functions as F

from seatloom.operators.graphs import connected_components, find_shortest_trips
from seatloom.operators.identity import match_travellers
from seatloom.queries import travellers
from seatloom.schema import PASSENGERS
from seatloom.session import create_small_dataframe
from tests import by_hand
from tests.support import (
    assert_rows_equal,
    booking,
    create_table_df,
    records,
    collect_tuples,
)

# Each list holds the bookings of one person: first name, last name, address and age.
PEOPLE = [
    [
        ("Ren\u00e9e", "O'Marlow", "1 Elm Way, Tarby", 40),
        (" REN\u00c9E", "OMarlow", "1 Elm Way,\nTarby", 40),
        ("Renee", "O'Marlow", "9 Oak Road, Wick", 40),
        ("Renee", "O'Malrow", "9 Oak Road, Wick", 40),
        ("Renee", "O'Marlow", "9 Oak Road, Wick", 41),
        ("NA", "O'Marlow", "9 Oak Road, Wick", 41),
        ("Renee", "O'Marlow", "1 Elm Way, Tarby", 999),
    ],
    [("Renee", "O'Marlow", "5 Ash Lane, Dale", 72)],
    [
        ("Tobias", "Quill", "1 Elm Way, Tarby", 9),
        ("Tobais", "Quill", "1 Elm Way, Tarby", 9),
        ("Tobias", "Quill", None, None),
    ],
    [("John", "Ode", "3 Yew Row", 50), ("Jhon", "Ode", "3 Yew Row", 50)],
    [("Joan", "Ode", "3 Yew Row", 50)],
    [
        ("Ilsa", "ab" * 51, "3 Yew Row", 20),
        ("Ilsa", "ab" * 25 + "xb" + "ab" * 25, "3 Yew Row", 20),
    ],
    [("Marta", "Quill", "1 Elm Way, Tarby", 9)],
    [(None, "Quill", "1 Elm Way, Tarby", 9)],
    [("Jorin", "Vask", "c/o Sun Travel, 2 Fir Court", 30)],
    [("Jorun", "Vask", "c/o Sun Travel, 2 Fir Court", 30)],
    [(None, "", "unknown", 30)],
    [(None, "", "unknown", 30)],
]


def test_households_match_reference(spark, data_dir):
    assert_rows_equal(
        travellers.link_households(spark, data_dir),
        by_hand.households(records(data_dir, PASSENGERS)),
    )


def test_connected_components_handles_long_chains_and_hot_keys(spark):
    chain_df = spark.range(2_000).select(
        F.col("id").alias("node"),
        F.explode(F.array("id", F.col("id") + 1)).alias("key"),
    )
    hot_key_df = spark.range(5_000, 25_000).select("id", F.lit(-1))
    isolated_df = spark.range(-1, 0).select("id", F.lit(-2))
    components_df = (
        connected_components(chain_df.union(hot_key_df).union(isolated_df))
        .groupBy("group")
        .agg(F.min("node"), F.count("*"))
    )
    assert_rows_equal(components_df.drop("group"), [(0, 2_000), (5_000, 20_000)])


def test_match_travellers_links_variants_without_false_matches(spark):
    bookings, expected = [], []
    for variants in PEOPLE:
        first_id = len(bookings)
        for passenger_id, (first, last, address, age) in enumerate(variants, first_id):
            bookings.append(
                booking(
                    passenger_id,
                    firstname=first,
                    lastname=last,
                    address=address,
                    age=age,
                )
            )
            expected.append((passenger_id, first_id, len(variants)))
    assert_rows_equal(
        match_travellers(create_table_df(spark, PASSENGERS, bookings)), expected
    )


def test_each_booking_has_one_traveller_id_shared_by_exact_matches(spark, data_dir):
    matched = collect_tuples(travellers.match_travellers(spark, data_dir))
    bookings = records(data_dir, PASSENGERS)
    assert sorted(passenger_id for passenger_id, *_ in matched) == sorted(
        row["passenger_id"] for row in bookings
    )
    traveller_by_passenger = {
        passenger_id: traveller_id for passenger_id, traveller_id, _ in matched
    }
    clusters = defaultdict(list)
    ids_by_person = defaultdict(set)
    for row in bookings:
        clusters[traveller_by_passenger[row["passenger_id"]]].append(
            row["passenger_id"]
        )
        ids_by_person[row["firstname"], row["lastname"], row["age"]].add(
            traveller_by_passenger[row["passenger_id"]]
        )
    assert {row[1:] for row in matched} == {
        (min(cluster), len(cluster)) for cluster in clusters.values()
    }
    for (first, last, age), traveller_ids in ids_by_person.items():
        if (
            all(name and name.isalnum() and name.istitle() for name in (first, last))
            and 0 < (age or 0) <= 120
        ):
            assert len(traveller_ids) == 1


def test_finds_shortest_trips_in_long_cycle(spark):
    size = 60
    edges = [(str(i), str((i + 1) % size)) for i in range(size)]
    legs_df = create_small_dataframe(spark, edges, "origin string, destination string")
    expected = [
        (str(i), str((i + n) % size), n, str((i + 1) % size))
        for i in range(size)
        for n in range(1, size)
    ]
    assert_rows_equal(find_shortest_trips(legs_df), expected)
