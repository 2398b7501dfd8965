"""Read and write curated tables over JDBC, using warehouse table and column names.

Timestamp columns store UTC wall-clock time. JDBC would convert them using each JVM's default time
zone, so they are written as strings and read as separate date and time components.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from skyledger.datasets import Dataset, Field
from skyledger.functions.times import ingestion_text
from skyledger.operators.dedup import filter_new_rows
from skyledger.scratch import saved
from skyledger.session import is_local

SETTING_PREFIX = "spark.skyledger.jdbc."
ENVIRONMENT_PREFIX = "SKYLEDGER_JDBC_"

_JDBC_BATCH_SIZE = 5_000
_MAX_WRITE_ATTEMPTS = 3
_SQLSTATE_DATABASE_DROPPED = "08006"
_TIMESTAMP_FIELDS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")


@dataclass(frozen=True)
class Database:
    """A database that Spark reads and writes over at most ``connections`` connections per job."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_suffix: str = ""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the configured database, or None if no URL is set.

        ``url``, ``user``, ``password``, ``driver`` and ``connections`` are read from the Spark
        config ``spark.skyledger.jdbc.<name>``, falling back to the environment variable
        ``SKYLEDGER_JDBC_<NAME>``.
        """

        def get_setting(name: str) -> str | None:
            fallback = os.environ.get(ENVIRONMENT_PREFIX + name.upper())
            return spark.conf.get(SETTING_PREFIX + name, fallback)

        url = get_setting("url")
        if not url:
            return None
        properties = {
            name: value
            for name in ("user", "password", "driver")
            if (value := get_setting(name))
        }
        return cls(
            spark, url, properties, int(get_setting("connections") or cls.connections)
        )

    def table_name(self, dataset: Dataset) -> str:
        return dataset.warehouse_name + self.table_suffix

    def has_table(self, dataset: Dataset) -> bool:
        with closing(self.connect()) as connection:
            metadata = connection.getMetaData()
            name = self.table_name(dataset)
            stored_name = (
                name.lower() if metadata.storesLowerCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def ensure_table(self, dataset: Dataset) -> None:
        """Create the table with its NOT NULL and UNIQUE constraints if it does not exist."""
        if not self.has_table(dataset):
            self._execute(build_create_table_sql(dataset, self.url, self.table_suffix))

    @contextmanager
    def trial_tables(self, *datasets: Dataset) -> Iterator["Database"]:
        """Yield a ``Database`` that targets empty, uniquely named tables, dropped on exit."""
        temp_db = replace(self, table_suffix=f"_{uuid.uuid4().hex[:12].upper()}")
        with ExitStack() as stack:
            for dataset in datasets:
                temp_db._execute(
                    build_create_table_sql(dataset, self.url, temp_db.table_suffix)
                )
                stack.callback(
                    temp_db._execute, f"DROP TABLE {temp_db.table_name(dataset)}"
                )
            yield temp_db

    def id_range(self, dataset: Dataset) -> tuple[int, int] | None:
        """Return the minimum and maximum row ID, or None if the table is empty."""
        with closing(self.connect()) as connection:
            result_set = connection.createStatement().executeQuery(
                f'SELECT MIN("ID"), MAX("ID") FROM {self.table_name(dataset)}'
            )
            result_set.next()
            min_id = result_set.getLong(1)
            max_id = result_set.getLong(2)
            return None if result_set.wasNull() else (min_id, max_id)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the table in parallel, partitioned by row ID, with the library's column names.

        Row IDs are dense, so partitions stay balanced even when the data is skewed by date.
        """
        min_id, max_id = self.id_range(dataset) or (0, 0)
        select_list = ", ".join(
            _build_select_expr(column, _get_dialect(self.url))
            for column in dataset.fields
        )
        df = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE).jdbc(
            self.url,
            f'(SELECT "ID", {select_list} FROM {self.table_name(dataset)}) curated',
            column="ID",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
            properties=self.properties,
        )
        return df.select(
            *(_from_jdbc_column(column).alias(column.name) for column in dataset.fields)
        )

    def insert_unseen(self, df: DataFrame, dataset: Dataset) -> int:
        """Insert rows whose key is not yet in the table and return their count.

        The input must conform to the table schema and be deduplicated by key.

        Each task commits independently. If an executor is lost just after committing, the retried
        task violates the unique constraint; the keys are then re-read and the remaining rows written.
        """
        time_column = dataset.key[-1]
        min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
        if min_time is None:
            return 0

        def exclude_existing(candidates: DataFrame) -> DataFrame:
            existing_df = self.read(dataset).filter(
                F.col(time_column).between(min_time, max_time)
            )
            return filter_new_rows(candidates, existing_df, dataset.key)

        with saved(exclude_existing(df)) as new_df:
            for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
                try:
                    self._append(
                        new_df if attempt == 1 else exclude_existing(new_df), dataset
                    )
                    break
                except Py4JJavaError as error:
                    if (
                        attempt == _MAX_WRITE_ATTEMPTS
                        or "BatchUpdateException" not in str(error)
                    ):
                        raise
            return new_df.count()

    def connect(self) -> JavaObject:
        """Open a JDBC connection on the driver for statements that Spark cannot issue."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _execute(self, statement: str) -> None:
        with closing(self.connect()) as connection:
            connection.createStatement().executeUpdate(statement)

    def _append(self, df: DataFrame, dataset: Dataset) -> None:
        dialect = _get_dialect(self.url)
        if dialect == "oracle" and not _is_jvm_timezone_utc(self.spark):
            raise ValueError(
                "Oracle takes no timestamps as plain text; run Spark's JVMs in UTC"
            )
        # PostgreSQL casts a string to a timestamp only if the parameter type is unspecified.
        properties = {"stringtype": "unspecified"} if dialect == "postgresql" else {}
        partitioned_df = df.repartition(self.connections, *dataset.key)
        writer = partitioned_df.select(
            *(_to_jdbc_column(column, dialect) for column in dataset.fields)
        ).write
        writer.option("batchsize", _JDBC_BATCH_SIZE).jdbc(
            self.url, self.table_name(dataset), "append", properties | self.properties
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for testing jobs in local mode.

    It opens no port and is visible only to the driver process, so cluster executors cannot use it.
    """
    if not is_local(spark):
        raise ValueError(
            f"Executors cannot see an embedded database; set {SETTING_PREFIX}url"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Disable the lock timeout, since parallel inserts may block on another insert's table lock.
    system.setProperty("derby.locks.waitTimeout", "-1")
    # Preallocate row IDs to avoid contention on the identity sequence.
    system.setProperty("derby.language.sequence.preallocator", "1000000")
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").connect().close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            Database(spark, f"{url};drop=true").connect()
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise


def build_create_table_sql(dataset: Dataset, url: str, table_suffix: str = "") -> str:
    """Build the ``CREATE TABLE`` statement for the JDBC URL's SQL dialect."""
    dialect = _get_dialect(url)
    column_defs = [
        f'"ID" {_integer_type(dialect)} GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
    ]
    key_cols = []
    for column in dataset.fields:
        name = f'"{column.warehouse_name}"'
        sql_type = _column_type(column, dialect)
        if dialect == "derby" and _is_timestamp(column):
            # Derby applies the JVM time zone even to strings, unless date and time are parsed separately.
            text_col = f'"{column.warehouse_name}_TEXT"'
            column_defs.append(f"{text_col} VARCHAR(26)")
            sql_type += (
                f" GENERATED ALWAYS AS (CASE WHEN LENGTH({text_col}) > 19 THEN TIMESTAMP({text_col})"
                f" ELSE TIMESTAMP(DATE(SUBSTR({text_col}, 1, 10)), TIME(SUBSTR({text_col}, 12, 8))) END)"
            )
        column_defs.append(f"{name} {sql_type}{' NOT NULL' * column.required}")
        if column.name in dataset.key:
            key_cols.append(name)
            if dialect == "derby" and isinstance(column.stored_type, StringType):
                # Derby ignores trailing spaces in comparisons, so add the length to the unique key.
                key_cols.append(f'"{column.warehouse_name}_LENGTH"')
                column_defs.append(
                    f"{key_cols[-1]} INT GENERATED ALWAYS AS (LENGTH({name})) NOT NULL"
                )
    definition = ", ".join([*column_defs, f"UNIQUE ({', '.join(key_cols)})"])
    return f"CREATE TABLE {dataset.warehouse_name}{table_suffix} ({definition})"


def _get_dialect(url: str) -> str:
    return url.split(":")[1]


def _is_jvm_timezone_utc(spark: SparkSession) -> bool:
    timezone_cls = spark._jvm.java.util.TimeZone
    return timezone_cls.getDefault().hasSameRules(timezone_cls.getTimeZone("UTC"))


def _is_timestamp(column: Field) -> bool:
    return isinstance(column.stored_type, TimestampType)


def _to_jdbc_column(column: Field, dialect: str) -> Column:
    value = F.col(column.name)
    name = column.warehouse_name
    if not _is_timestamp(column) or dialect == "oracle":
        return value.alias(name)
    timestamp_text = F.translate(ingestion_text(value), "T", " ")
    return timestamp_text.alias(f"{name}_TEXT" if dialect == "derby" else name)


def _build_select_expr(column: Field, dialect: str) -> str:
    """Build a column's SQL select expressions; :func:`_from_jdbc_column` decodes the result."""
    name = column.warehouse_name
    if not _is_timestamp(column):
        return f'"{name}"'
    template = '{}("{}")' if dialect == "derby" else 'EXTRACT({} FROM "{}")'
    return ", ".join(
        f'{template.format(part, name)} AS "{name}_{part}"'
        for part in _TIMESTAMP_FIELDS
    )


def _from_jdbc_column(column: Field) -> Column:
    name = column.warehouse_name
    if not _is_timestamp(column):
        return F.col(name).cast(column.stored_type)
    *integer_parts, seconds = (F.col(f"{name}_{part}") for part in _TIMESTAMP_FIELDS)
    timestamp_parts = [
        *(part.cast("int") for part in integer_parts),
        seconds.cast("decimal(8,6)"),
    ]
    return F.make_timestamp(*timestamp_parts, F.lit("UTC"))


def _integer_type(dialect: str) -> str:
    return "NUMBER(20)" if dialect == "oracle" else "BIGINT"


def _column_type(column: Field, dialect: str) -> str:
    if isinstance(column.stored_type, LongType):
        return _integer_type(dialect)
    if not isinstance(column.stored_type, StringType):
        return column.stored_type.simpleString().upper()
    if dialect == "oracle":
        return f"VARCHAR2({column.limit} CHAR)"
    if dialect == "derby":
        # Derby counts UTF-16 code units (up to two per character) and accepts Spark's nulls only as CLOB.
        return f"VARCHAR({2 * column.limit})" if column.required else "CLOB"
    return f"VARCHAR({column.limit})"
