"""Quarantine storage for rejected lines and visit messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarry import schemas
from tarry.operators.lookups import anti_join_history
from tarry.operators.messages import is_ok
from tarry.sources.table import Table

REJECTED_LINES = schemas.schema(schemas.LINES, reason=schemas.STRING)
REJECTED_MESSAGES = schemas.schema(schemas.VISIT_MESSAGES, reason=schemas.STRING)


class MessageQuarantine(Table):
    """A job's ``refused_messages`` table, which stores each rejected message with its body and ``reason``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, f"{output_dir}/refused_messages", REJECTED_MESSAGES)

    def take_refused(self, messages: DataFrame, label: str | None = None) -> DataFrame:
        """Quarantine the ``messages`` whose validation status is not ``ok`` and return the valid ones.

        Retries and redeliveries are deduplicated by ``label`` or by message id.
        """
        rejected = messages.where(~is_ok()).withColumn("reason", col("status"))
        if not rejected.isEmpty():
            self.append(
                anti_join_history(
                    rejected, self.read().dropna(subset="message_id"), ["message_id"]
                ),
                label,
            )
            self.compact()
        return messages.where(is_ok())
