"""Schemas and reader for the raw tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources import files
from tidemark.sources.schemas import Table, require_columns

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by=("doc_id",),
)
PAGES = Table(
    "pages", "page_id bigint, url string, html string", spread_by=("page_id",)
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")

# Spark's minimum split size. A table with fewer bytes than this per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the declared columns of ``<name>.parquet``, repartitioning small tables across cores."""
    path = files.join_path(data_dir, f"{table.name}.parquet")
    raw_df = spark.read.parquet(path)
    schema = StructType.fromDDL(table.schema)
    require_columns(raw_df.columns, schema.names, path)
    df = raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in schema))
    parallelism = spark.sparkContext.defaultParallelism
    if (
        table.spread_by
        and files.total_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, *table.spread_by)
    return df
