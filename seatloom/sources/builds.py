"""Track the input versions of each job stage, so that a rerun can detect stale tables."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from seatloom.sources.folders import Folder

type Inputs = Mapping[str, str | None]

_STARTED, _SUCCEEDED = ".started", ".succeeded"


class BuildLog:
    """A directory of marker files: one when a build starts, and one with its input versions when it succeeds."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> str | None:
        """Return the name of the latest marker file, if any. The name is unique to its build."""
        return max(self._folder.names("[0-9]*"), default=None)

    def is_current(self, inputs: Inputs) -> bool:
        """Return whether the latest build succeeded with `inputs`. With no builds, only unversioned inputs match."""
        latest_marker = self.latest()
        if latest_marker is None:
            return not any(inputs.values())
        return latest_marker.endswith(_SUCCEEDED) and self._folder.read_text(
            latest_marker
        ) == _serialize_inputs(inputs)

    @contextmanager
    def building(self, inputs: Inputs) -> Iterator[None]:
        """Record the build run in the `with` block. If it fails, the table stays stale until a build succeeds."""
        build_id = f"{int((self.latest() or '0').partition('-')[0]) + 1:09d}-{uuid.uuid4().hex}"
        self._folder.write_text(build_id + _STARTED, "")
        yield
        self._folder.write_text(build_id + _SUCCEEDED, _serialize_inputs(inputs))


def _serialize_inputs(inputs: Inputs) -> str:
    return json.dumps(
        {name: version for name, version in inputs.items() if version}, sort_keys=True
    )
