"""Keys, window specs and partitioning for panel data (time series in long format)."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec


def task_count(spark: SparkSession) -> int:
    """``spark.sql.shuffle.partitions`` where that is set, and otherwise one per core."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def distribute(df: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` into :func:`task_count` partitions for CPU-heavy work on small data.

    Adaptive query execution coalesces partitions by size and would fit every model on one core.
    Callers that know their workload can request more partitions with ``min_tasks``.
    """
    return df.repartition(max(task_count(df.sparkSession), min_tasks), *keys)


@dataclass(frozen=True)
class Panel:
    """The key columns that identify a series and the date column that orders it.

    Series operators expect one row per series and date; deduplicate raw feeds first with
    ``operators.dedupe``. Series length is then bounded by the date range, however many duplicates
    the feed had, so it is safe to window over a series or collect it into an array.
    """

    keys: tuple[str, ...]
    time: str

    def __post_init__(self) -> None:
        if not self.keys or isinstance(self.keys, str):
            raise ValueError("A panel needs a tuple of at least one key column")

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @cached_property
    def whole(self) -> WindowSpec:
        """Unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @cached_property
    def ordered(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by date."""
        return self.whole.orderBy(self.time)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Expanding window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def all_rows(self) -> WindowSpec:
        """Unbounded window like ``whole``, evaluated in the same pass as other ordered windows."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def split_by(self, *keys: str) -> "Panel":
        """Return a new panel with ``keys`` appended to the series keys."""
        return Panel((*self.keys, *keys), self.time)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the series keys using :func:`distribute`."""
        return distribute(df, *self.keys)
