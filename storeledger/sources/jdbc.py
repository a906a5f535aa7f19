"""Tables of the operational database, read over JDBC in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_tables(spark: SparkSession, url: str, properties: dict) -> list[str]:
    """Table names the connection can see (one metadata call from the driver)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, "%", ["TABLE", "VIEW"])
        names = []
        while rs.next():
            names.append(rs.getString("TABLE_NAME"))
        return names
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, num_partitions: int = 8,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table by name, in ``num_partitions`` parallel ranges of ``partition_column``.

    An unknown name fails with the list of tables that exist. Without explicit
    ``bounds`` the range comes from one ``min``/``max`` query on the column. Credentials
    travel in ``properties`` and are never put into messages.
    """
    names = list_tables(spark, url, properties)
    if table not in names and table.lower() not in [n.lower() for n in names]:
        raise NameError(f"table {table!r} not in the database; tables are {sorted(names)}")
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if bounds is None:
        row = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=properties).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = (int(row["lo"]), int(row["hi"]) + 1)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1], numPartitions=num_partitions, properties=properties)
