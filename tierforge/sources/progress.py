"""Job progress checkpoints, each stored as a single-row table."""

from dataclasses import dataclass

from tierforge.operators.incremental import Watermark, watermark_literal
from tierforge.sources.tables import Table


@dataclass(frozen=True)
class ProgressCheckpoint:
    """A watermark that a job advances after publishing its output.

    A job that fails between the two reruns its last step, so that step must be idempotent.
    """

    table: Table

    def get(self) -> Watermark | None:
        """Return the watermark, or None before the first run."""
        return self.table.read().first().mark if self.table.exists() else None

    def set(self, watermark: Watermark) -> None:
        """Update the stored watermark."""
        watermark_df = self.table.spark.range(1, numPartitions=1).select(
            watermark_literal(watermark).alias("mark")
        )
        self.table.replace(watermark_df)

    def clear(self) -> None:
        """Delete the watermark to reset the job's progress."""
        self.table.drop()
