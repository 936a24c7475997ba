"""Managed tables: create, list, describe, load, insert, scan, export and drop.

Tables are Parquet data-source tables in a database of the session catalog. Names are
checked as plain identifiers and quoted, never spliced into statements as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.delimited import parse_line, render_line, render_text, unwritable
from quarry.workspace import quote

USER_SAMPLE_SCHEMA = StructType([
    StructField("user_num", LongType()),
    StructField("user_name", StringType()),
    StructField("user_gender", StringType()),
    StructField("user_age", IntegerType()),
])


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def create_table(spark: SparkSession, database: str, table: str, schema: StructType) -> bool:
    """Create a typed Parquet table unless it exists; returns whether it was created."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        return False
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({columns}) USING parquet")
    return True


def describe(spark: SparkSession, database: str, table: str) -> DataFrame:
    """``position, col_name, data_type`` of a table, in declaration order."""
    schema = spark.table(qualified(database, table)).schema
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Lower-case names of the database's tables, without temporary views."""
    return (
        spark.sql(f"SHOW TABLES IN {quote(database)}")
        .where(~F.col("isTemporary"))
        .select(F.lower("tableName").alias("table_name"))
    )


def drop_table(spark: SparkSession, database: str, table: str) -> bool:
    """Drop a table and its data; returns whether it existed."""
    existed = spark.catalog.tableExists(f"{database}.{table}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    return existed


def save_table(df: DataFrame, database: str, table: str) -> None:
    """Store a DataFrame as a new managed Parquet table."""
    df.write.format("parquet").saveAsTable(qualified(database, table))


def append(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Append rows, matching the table's columns by name (one commit)."""
    target = spark.table(qualified(database, table))
    df.select(*[F.col(c) for c in target.columns]).write.insertInto(qualified(database, table))


def parse_delimited(lines: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Typed rows from delimited text lines, one per line (blank lines included)."""
    return lines.select(*(keep or []), *parse_line(F.col("line"), schema))


def load_delimited(spark: SparkSession, lines: DataFrame, database: str, table: str,
                   schema: StructType) -> None:
    """Create the table if absent and append the parsed lines."""
    create_table(spark, database, table, schema)
    append(spark, parse_delimited(lines, schema), database, table)


def insert_copies(spark: SparkSession, database: str, table: str, row: dict, copies: int) -> None:
    """Append ``copies`` identical rows in one INSERT statement (all or nothing)."""
    target = spark.table(qualified(database, table))
    types = {f.name: f.dataType for f in target.schema.fields}
    names = list(row)
    select = ", ".join(f"CAST(? AS {types[n].simpleString()}) AS {quote(n)}" for n in names)
    column_list = ", ".join(quote(n) for n in names)
    spark.sql(
        f"INSERT INTO {qualified(database, table)} ({column_list}) "
        f"SELECT {select} FROM range({int(copies)})",
        args=[row[n] for n in names],
    )


def render_rows(df: DataFrame) -> DataFrame:
    """Each row as one space-separated text line: ``row_text``."""
    return df.select(render_text([F.col(c) for c in df.columns]).alias("row_text"))


def export_lines(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, refused): rows rendered in the text format, and rows it cannot hold."""
    cols = [F.col(c) for c in df.columns]
    marked = df.withColumn("_refused", unwritable(cols))
    lines = marked.where(~F.col("_refused")).select(render_line(cols).alias("line"))
    refused = marked.where(F.col("_refused")).drop("_refused")
    return lines, refused


def row_count(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(qualified(database, table)).agg(F.count(F.lit(1)).alias("rows"))
