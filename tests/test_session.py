"""Test checkpoint directories for intermediate results and Spark session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from railgauge.session import materialize, session_setting, get_checkpoint_dir


def mock_session_without_checkpoint_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": None})


def test_materialize_uses_configured_checkpoint_dir(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    existing_checkpoints = list_checkpoints()
    assert materialize(spark.range(3)).count() == 3
    assert len(list_checkpoints() - existing_checkpoints) == 1


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_session_setting_is_restored_after_exception(spark):
    with pytest.raises(OSError), session_setting(
        spark, "spark.sql.shuffle.partitions", 3
    ):
        raise OSError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_caller_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Australia/Adelaide"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )
