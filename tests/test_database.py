"""Tests for JDBC-specific behaviour, using an embedded database. All rows are synthetic."""

from __future__ import annotations

import re

import duckdb
import pytest

from tablegate import Database
from tablegate.shop.tables import TABLES, USERS


@pytest.fixture
def database(spark) -> Database:
    db = Database.embedded(spark, connections=4, batch_size=10)
    db.create_tables(TABLES)
    return db


def test_reads_jdbc_url_and_user_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(Exception, match="USERS' does not exist"):
        Database.from_settings(session).read("users")
    session.conf.set(
        "spark.tablegate.jdbc.url", "jdbc:derby:memory:from_settings;create=true"
    )
    session.conf.set("spark.tablegate.jdbc.user", "loader")
    Database.from_settings(session).create_tables(TABLES)
    assert Database.from_settings(session).read("loader.users").columns == USERS.columns
