"""Loading warehouse tables into an external relational database over JDBC.

Rows are written in parallel by the executors into a staging table, then
one statement on the database merges the staging rows into the target by
primary key, and the stored count is checked.  The database must be
reachable from every executor, with its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.errors import LoadVerificationError


def postgres_upsert_sql(table: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """INSERT … ON CONFLICT statement merging ``staging`` into ``table`` by ``keys``."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in keys)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) {action}")


def _execute(df: DataFrame, url: str, properties: dict, statement: str) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def write_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict,
               partitions: int = 16, upsert_sql=postgres_upsert_sql) -> int:
    """Upsert ``df`` into ``table`` by ``keys``; return the table's stored row count.

    ``df`` must hold one row per key.  The staging table is replaced on every
    call, so a retried load starts clean.
    """
    staging = f"{table}_staging"
    (df.repartition(partitions).write.mode("overwrite")
       .option("truncate", "true").jdbc(url, staging, properties=properties))
    _execute(df, url, properties, upsert_sql(table, staging, df.columns, keys))
    counted = (df.sparkSession.read
               .jdbc(url, f"(SELECT count(*) AS n FROM {table}) counted", properties=properties)
               .first()[0])
    expected = df.count()
    if counted < expected:
        raise LoadVerificationError(
            f"{table!r} holds {counted} rows after loading {expected} distinct keys")
    return int(counted)
