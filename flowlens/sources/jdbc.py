"""Relational tables over JDBC: partitioned scans, appends and keyed upserts.

* :func:`read_partitioned` scans a table in parallel by ranges of a numeric
  key: the bounds come from one ``min``/``max`` query pushed to the
  database, and each of ``num_partitions`` tasks reads one range, so every
  row is read exactly once.
* :func:`append_jdbc` inserts rows with one connection and batched
  statements per task; a database error fails the job.
* :func:`upsert_jdbc` writes a batch to a staging table and merges it into
  the target by key in one statement (``MERGE`` or MySQL's ``INSERT ... ON
  DUPLICATE KEY UPDATE``), so a replayed micro-batch leaves the table as it
  was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def partitioned_read_options(url: str, table: str, column: str, lower: int, upper: int,
                             num_partitions: int, fetch_size: int = 10_000) -> dict[str, str]:
    return {
        "url": url, "dbtable": table, "partitionColumn": column,
        "lowerBound": str(lower), "upperBound": str(upper),
        "numPartitions": str(num_partitions), "fetchsize": str(fetch_size),
    }


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` ranges of ``column``."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}")
              .load().collect()[0])
    if bounds.lo is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    opts = partitioned_read_options(url, table, column, int(bounds.lo), int(bounds.hi) + 1, num_partitions)
    return spark.read.format("jdbc").options(**opts, **props).load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Insert every row; the first database error fails the job."""
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size), **(properties or {}))
       .mode("append").save())


def upsert_statement(dialect: str, table: str, stage: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """The SQL that merges ``stage`` into ``table`` by ``keys``."""
    all_cols = [*keys, *columns]
    col_list = ", ".join(all_cols)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in columns)
        return f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {stage} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    values = ", ".join(f"s.{c}" for c in all_cols)
    return (f"MERGE INTO {table} t USING {stage} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({values})")


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict[str, str] | None = None,
                dialect: str = "ansi", stage: str | None = None) -> None:
    """Replace or insert rows of ``table`` by ``keys`` (one statement per call).

    The batch must hold one row per key.  Connection or SQL errors raise.
    """
    props = dict(properties or {})
    stage = stage or f"{table}_stage"
    df.write.format("jdbc").options(url=url, dbtable=stage, truncate="true", **props).mode("overwrite").save()
    columns = [c for c in df.columns if c not in keys]
    sql = upsert_statement(dialect, table, stage, keys, columns)
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()
