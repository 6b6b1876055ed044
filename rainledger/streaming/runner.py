"""Start and await streaming queries, storing their checkpoints alongside their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rainledger.sources import storage
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.outputs import Outputs

POLL_SECONDS = 1


class StreamGroup:
    """A job's streaming queries. Exiting the ``with`` block awaits them; if one fails, all stop."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        trigger_interval: str | None = None,
    ):
        self.spark = spark
        self.outputs = Outputs(spark, output_dir)
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        running = [] if exc_type else list(self._queries)
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def append(self, name: str, df: DataFrame, divided_by: Sequence[str] = ()) -> None:
        """Append a stream to a Parquet table. Spark's file sink commits each batch exactly once."""
        writer = df.writeStream.format("parquet").option(
            "path", self.outputs.path(name)
        )
        self._start(name, writer.partitionBy(*divided_by))

    def appended(self, name: str, df: DataFrame) -> DataFrame:
        """Read all committed rows of a stream written with :meth:`append`."""
        path = self.outputs.path(name)
        if not storage.exists(self.spark, path):
            return create_local_dataframe(self.spark, df.schema.toDDL())
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def each_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch (an aggregation's updated rows) and its id.

        An interrupted batch is replayed, so ``batch_fn`` must be idempotent. Its intermediate
        tables are deleted after each batch so they do not accumulate while the stream runs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch(self.spark):
                batch_fn(batch_df, batch_id)

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", self.outputs.path(f"checkpoints/{name}")
        )
        self._queries.append(writer.trigger(**self._trigger).start())
