"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    The file stream source needs a directory or a glob; wrapping the last
    character in a character class matches a single-file table as well as a
    folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace a table in full. ``target`` is a path for file formats or a
    table name for connectors (for example a warehouse), whose settings go in
    ``options``."""
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if fmt in ("parquet", "orc", "json", "csv", "text"):
        writer.save(target)
    else:
        writer.option("table", target).save()
