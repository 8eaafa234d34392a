import logging
import os
from pathlib import Path

import pytest

from tagtide.session import build_session
from tagtide.sinks import console


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tagtide tests", cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the recorded datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shown(caplog):
    """Provide a function that returns the lines logged to the console so far."""
    caplog.set_level(logging.INFO, console.log.name)
    return lambda: [
        message for name, _, message in caplog.record_tuples if name == console.log.name
    ]
