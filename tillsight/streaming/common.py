"""Reading sales extract files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.tables import TRANSACTIONS


def sales_file_stream(spark: SparkSession, source_dir: str,
                      glob: str = "transactions_*.parquet",
                      files_per_batch: int = 1) -> DataFrame:
    """Extract files arriving in ``source_dir`` as a stream of raw sales lines.

    The declared schema binds columns by name, so files with different
    column orders mix freely. Files are taken oldest first, a few per batch.
    """
    return (spark.readStream.schema(TRANSACTIONS)
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
