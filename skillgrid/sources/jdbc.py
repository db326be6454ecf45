"""Relational database input and output through Spark's JDBC source.

* :func:`query_scan` - rows of a SQL query (one connection).
* :func:`table_scan` - a table read in parallel ranges of a numeric or date
  column, with filters pushed into each range query.
* :func:`keyed_read` - rows whose key equals some key row of a DataFrame: one
  partitioned scan bounded by the keys' range, then a join in Spark.  The key
  list itself never leaves the cluster; only its min and max do.
* :func:`append_rows` - batched inserts over parallel connections into an
  existing table; with ``staging_table`` the rows land in a staging table first
  and are published to the target in one database transaction, so a retried
  write task can never leave duplicate rows in the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None,
            fetchsize: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def query_scan(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Rows of ``query`` (the database evaluates it; one connection)."""
    return _reader(spark, url, properties, fetchsize).option("query", query).load()


def table_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: object = None, upper: object = None, num_partitions: int = 8,
               properties: dict[str, str] | None = None, fetchsize: int = 10_000) -> DataFrame:
    """A table, read in ``num_partitions`` parallel ranges of ``partition_column``.

    Filters applied to the result are pushed into every range query.
    """
    reader = _reader(spark, url, properties, fetchsize).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def keyed_read(spark: SparkSession, keys: DataFrame, url: str, table: str, on: list[str],
               range_column: str, num_partitions: int = 8,
               properties: dict[str, str] | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Database rows whose ``on`` columns equal those of some key row.

    Every key row returns all its matching rows (a repeated key repeats them,
    NULL matches nothing).  The scan is split on ``range_column`` between the
    keys' smallest and largest value, which also prunes rows outside it.
    """
    bounds = keys.agg(F.min(range_column).alias("lo"), F.max(range_column).alias("hi")).first()
    if bounds.lo is None:
        return table_scan(spark, url, table, properties=properties).limit(0)
    rows = table_scan(spark, url, table, range_column, bounds.lo, bounds.hi, num_partitions,
                      properties, fetchsize)
    rows = rows.where(F.col(range_column).between(F.lit(bounds.lo), F.lit(bounds.hi)))
    return rows.join(keys.select(*on), on, "inner")


def append_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 5_000, num_partitions: int | None = None,
                staging_table: str | None = None) -> None:
    """Insert every row into the existing ``table`` (no upsert, table kept).

    Without ``staging_table`` each write task commits its own inserts, so a task
    retried after committing could insert its rows twice.  With it, rows are
    first written to ``staging_table`` (replaced by this call) and then copied
    to ``table`` by one ``INSERT ... SELECT DISTINCT`` in a single transaction.
    Rows must carry a unique id: a retried task leaves exact repeats in the
    staging table, which are copied once.
    """
    out = rows.repartition(num_partitions) if num_partitions else rows
    writer = out.write.format("jdbc").option("url", url).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if staging_table is None:
        writer.option("dbtable", table).mode("append").save()
        return
    writer.option("dbtable", staging_table).option("truncate", "true").mode("overwrite").save()
    columns = ", ".join(f'"{c}"' for c in rows.columns)
    publish_sql = f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}"
    run_in_transaction(rows.sparkSession, url, properties or {}, [publish_sql])


def run_in_transaction(spark: SparkSession, url: str, properties: dict[str, str],
                       statements: list[str]) -> None:
    """Run statements in one database transaction from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
