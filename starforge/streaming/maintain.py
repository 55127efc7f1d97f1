"""Keep the music star current as log files arrive, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import ensure_utc
from starforge.streaming.ingest import log_file_stream
from starforge.streaming.star_state import StarState


def maintain_star_stream(spark: SparkSession, source_root: str, catalog: DataFrame, root: str, checkpoint: str,
                         max_files_per_trigger: int = 1) -> StarState:
    """Join each micro-batch of log files to the static catalog tables and apply it to the star.

    The micro-batch id is the commit id, so a batch replayed after a restart is
    recognised as committed and skipped.  Runs until the files present are done.
    """
    ensure_utc(spark)
    state = StarState(spark, root)
    if not state.commits():
        state.load_catalog(catalog)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)

    query = (log_file_stream(spark, source_root, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state
