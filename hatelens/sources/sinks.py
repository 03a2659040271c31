"""Writing job outputs and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hatelens.session import work_dir


def output_path(spark: SparkSession, job: str, table: str, out_dir: str | None = None) -> str:
    """Where ``job`` writes ``table``: under ``out_dir`` or a fresh run folder."""
    base = out_dir or work_dir(spark, job)
    return f"{base.rstrip('/')}/{table}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``path`` must not exist yet: nothing is ever overwritten. The read uses the
    written schema, so partition columns keep their types instead of being
    inferred from folder names.
    """
    schema = df.schema
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(schema).parquet(path)
    return back.select(*[c.name for c in schema.fields])
