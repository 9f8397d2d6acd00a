from datetime import date

import pytest
from pyspark.sql import functions as F

from seatloom.functions.parsing import (
    parse_date,
    parse_flag,
    parse_time_of_day,
    parse_whole_number,
)
from seatloom.functions.text import ascii_lower, list_items, strip_white_space
from seatloom.session import create_small_dataframe
from tests.support import collect_tuples

CASES = {
    parse_whole_number: {
        "3": 3,
        "-07.0": -7,
        **dict.fromkeys(["2147483648", "2.5", "+3", " 2", "2\n", "\u0663", ""]),
    },
    parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "0000-01-01", "2024"]),
    },
    parse_time_of_day: {
        "00:00:00": 0,
        "23:59:59": 86_399,
        **dict.fromkeys(["24:00:00", "8:15:00", "08:15:00\n"]),
    },
    parse_flag: {"0": False, "1": True, "true": None},
    strip_white_space: {" \tA B\r ": "A B", " ": "", "\u200bA": "\u200bA"},
    ascii_lower: {"\u00c9MILE": "\u00c9mile"},
    list_items: {' a, ,"b,c",\td ,a': ["a", '"b', 'c"', "\td", "a"], "": []},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_text_conversions(spark, settings, function, ansi):
    expected = CASES[function] | {None: None}
    input_df = create_small_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(collect_tuples(input_df.select("text", function(F.col("text")))))
            == expected
        )
