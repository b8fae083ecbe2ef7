"""An event log for recomputing stored results when events arrive late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators.joins import skew_join
from revspine.sinks.tables import AppendTable


class EventLog(AppendTable):
    """An append-only log of events as delivered, for results computed per ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def record(self, events: DataFrame, label: str) -> DataFrame:
        """Append a batch and return it, flagged ``is_new``, along with prior events for the same keys.

        Idempotent per label: a retry appends nothing and returns the same rows. Redelivered events
        are not deduplicated.
        """
        self.append(events, label)
        batch = self.appended(label)
        prior_events = skew_join(
            self.before(label),
            batch.select(self.key).distinct(),
            [self.key],
            "left_semi",
        )
        return batch.withColumn("is_new", F.lit(True)).unionByName(
            prior_events.withColumn("is_new", F.lit(False))
        )
