"""Tests for JDBC loading, using an embedded database and dummy credentials."""

import pytest

from skyledger.datasets import POSITIONS
from skyledger.sources.database import (
    Database,
    build_create_table_sql,
    embedded_database,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def new_york_jvm(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_reads_settings_from_session_conf_or_environment(spark, monkeypatch):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    session.conf.set("spark.skyledger.jdbc.url", "jdbc:example://db.invalid/x")
    session.conf.set("spark.skyledger.jdbc.user", "loader")
    monkeypatch.setenv("SKYLEDGER_JDBC_USER", "overridden")
    monkeypatch.setenv("SKYLEDGER_JDBC_PASSWORD", "made-up-password")
    db = Database.from_settings(session)
    assert db.properties == {"user": "loader", "password": "made-up-password"}
    assert "made-up-password" not in repr(db)


def test_column_types_match_sql_dialect():
    oracle_ddl = build_create_table_sql(POSITIONS, "jdbc:oracle:thin:@db.invalid")
    assert '"MESSAGE" VARCHAR2(50 CHAR)' in oracle_ddl
    postgres_ddl = build_create_table_sql(POSITIONS, "jdbc:postgresql://db.invalid/x")
    assert '"LATITUDE" DECIMAL(10,6) NOT NULL' in postgres_ddl
    assert postgres_ddl.endswith('"SOURCE" VARCHAR(50), UNIQUE ("TIMESTAMP_UNIX"))')
