"""The SQL warehouse that gold tables are copied to."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from txwatch.session import is_single_process
from txwatch.workspace import generate_unique_path

URL_CONF_KEY = "spark.txwatch.warehouse.url"


@dataclass(frozen=True)
class JdbcWarehouse:
    """A database table loaded over JDBC, using at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, self.table, mode="overwrite", properties=options)

    def read(self) -> DataFrame:
        """Read the table without predicate pushdown, because database comparisons may ignore case or padding."""
        options = {"fetchsize": "10000", "pushDownPredicate": "false", **self.options}
        return self.spark.read.jdbc(self.url, self.table, properties=options)


@dataclass(frozen=True)
class CatalogWarehouse:
    """An external table in the Spark catalog, with its data files under ``folder``."""

    spark: SparkSession
    folder: str
    table: str

    def load(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory, then set it as the table location."""
        path = f"{self.folder}/load-{uuid.uuid4().hex}"
        df.write.parquet(path)
        if self.spark.catalog.tableExists(self.table):
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_path}'",
                args={"name": self.table},
            )
        else:
            self.spark.catalog.createTable(
                self.table, path=path, source="parquet", schema=df.schema
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)


Warehouse = JdbcWarehouse | CatalogWarehouse


def default_warehouse(spark: SparkSession, table: str) -> Warehouse:
    """Return the warehouse at ``spark.txwatch.warehouse.url``, falling back to a table private to this run.

    In single-process mode the fallback is an in-memory Derby database, which opens no port. Cluster
    executors cannot access such a database, so on a cluster the fallback is the Spark catalog.
    """
    url = spark.conf.get(URL_CONF_KEY, None)
    if url:
        return JdbcWarehouse(spark, url, table)
    run_id = uuid.uuid4().hex
    if not is_single_process(spark):
        return CatalogWarehouse(
            spark, generate_unique_path(spark, "warehouse"), f"{table}_{run_id}"
        )
    # Suppress the log file that Derby writes to the working directory by default.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcWarehouse(
        spark, f"jdbc:derby:memory:warehouse_{run_id};create=true", table
    )
