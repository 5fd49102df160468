"""Size thresholds at which operators switch from a small-input plan to a general-purpose one.

Each is a Spark setting that a session may override. Both plans always give the same result.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    """A threshold's Spark config key and default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a derived table is broadcast instead of shuffled.
BROADCAST_BYTES = ConfigLimit("spark.fjordtally.broadcastBytes", 64 << 20)

# Maximum number of allowed labels to inline as literals in the plan instead of joining.
INLINE_LABELS = ConfigLimit("spark.fjordtally.inlineLabels", 5000)

# Maximum row count at which a whole group may be processed by a single task.
GROUP_ROWS = ConfigLimit("spark.fjordtally.groupRows", 10_000)
