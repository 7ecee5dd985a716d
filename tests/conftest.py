from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    work = tempfile.mkdtemp(prefix="capscope-tests-")
    s = (SparkSession.builder.master("local[*]")
         .appName("capscope-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", work)
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir
    return data_dir("odd")


@pytest.fixture(scope="session")
def con001(sf001):
    from oracle import duck
    return duck(sf001)


@pytest.fixture(scope="session")
def con_odd(odd):
    from oracle import duck
    return duck(odd)
