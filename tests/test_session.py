"""Tests that the caller's Spark settings take precedence over library defaults."""

import pytest

from labscreen.session import build_session, temporary_settings

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_defaults_do_not_override_existing_settings(spark):
    assert spark.conf.get(OPEN_COST_KEY) == "512k"
    with temporary_settings(spark, {OPEN_COST_KEY: "7m"}):
        assert build_session().conf.get(OPEN_COST_KEY) == "7m"


def test_temporary_settings_are_reverted_after_exception(spark):
    original_value = spark.conf.get(OPEN_COST_KEY)
    with pytest.raises(KeyError), temporary_settings(spark, {OPEN_COST_KEY: "7m"}):
        raise KeyError
    assert spark.conf.get(OPEN_COST_KEY) == original_value
