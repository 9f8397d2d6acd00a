"""Base class for starting and resuming streaming jobs and reading their results."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatloom.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A job that keeps warehouse tables up to date. It checkpoints to the same warehouse, so a new run resumes."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries in the background. `trigger` is passed to `DataStreamWriter.trigger`."""
        queries = []
        for name, writer in self.writers(stream).items():
            writer = writer.option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}"
            )
            queries.append((writer.trigger(**trigger) if trigger else writer).start())
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
