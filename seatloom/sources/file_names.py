"""Build and parse the names of received files: `<file id>.<ext>` or `<file id>@<received timestamp>.<ext>`.

Path columns hold URIs in the format of `_metadata.file_path`.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.text import empty_to_null
from seatloom.sources.folders import Folder

_FILE_NAME_PATTERN = r"(-?[0-9]+)(?:@([0-9]{8}T[0-9]{6}\.[0-9]{6}))?\.[a-z]+"
_SCHEME_AND_HOST = r"\A[^:]+:(//[^/]*)?"
_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def compose_name(
    file_id: Column, extension: str, received_at: Column | None = None
) -> Column:
    """Build a file name from which `file_id` and `extract_received_at` can recover these values."""
    if received_at is None:
        return F.concat(file_id, F.lit(f".{extension}"))
    # `date_format` would convert through the session time zone, which can skip an hour for daylight saving time.
    timestamp_str = F.to_csv(
        F.struct(received_at), {"timestampNTZFormat": _TIME_FORMAT}
    )
    return F.concat(file_id, F.lit("@"), timestamp_str, F.lit(f".{extension}"))


def file_id(spark: SparkSession, root: str, path_col: str = "path") -> Column:
    """Extract the id from the name of a file directly under `root`, or else hash its path relative to `root`.

    Files with the same name in different subdirectories get different ids, and ids are stable if the root moves.
    """
    rel_path = F.coalesce(
        empty_to_null(F.regexp_replace(path_col, _root_pattern(spark, root), "")),
        _file_name(path_col),
    )
    return F.coalesce(
        _name_part(rel_path, 1).try_cast("bigint"), F.xxhash64(rel_path)
    ).alias("file_id")


def require_distinct_ids(spark: SparkSession, root: str, paths: Iterable[str]) -> None:
    """Raise ValueError if two file names under `root` parse to the same `file_id`, such as `1.xml` and `01.xml`."""
    root_pattern = re.compile(_root_pattern(spark, root))
    paths_by_id = {}
    for path in paths:
        name_match = re.fullmatch(_FILE_NAME_PATTERN, root_pattern.sub("", path))
        if (
            name_match
            and (first_path := paths_by_id.setdefault(int(name_match[1]), path)) != path
        ):
            raise ValueError(f"{first_path} and {path} state the same file id")


def extract_received_at(
    path_col: str = "path", modified_col: str = "modified"
) -> Column:
    """Extract the received timestamp from a file's name, falling back to its modification time."""
    parsed_timestamp = F.to_timestamp_ntz(
        _name_part(_file_name(path_col), 2), F.lit(_TIME_FORMAT)
    )
    return F.coalesce(
        parsed_timestamp, F.col(modified_col).cast("timestamp_ntz")
    ).alias("received_at")


def decode_path(path_col: str = "path") -> Column:
    """Decode a percent-encoded path."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B"))).alias("path")


def _root_pattern(spark: SparkSession, root: str) -> str:
    literal_prefix = re.sub(
        r"/[^/]*[*?\[{].*", "", re.sub(_SCHEME_AND_HOST, "", Folder(spark, root).uri)
    )
    return f"{_SCHEME_AND_HOST}(/[^/]+){{{literal_prefix.rstrip('/').count('/')}}}/?"


def _file_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1)


def _name_part(file_name: Column, group: int) -> Column:
    return empty_to_null(
        F.regexp_extract(file_name, rf"\A{_FILE_NAME_PATTERN}\z", group)
    )
