"""Test storage of intermediate results and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from feedledger.session import materialize, session_settings, get_shared_dir
from feedledger.sinks.locations import write_parquet


def make_mock_session(master, settings):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(sparkContext=context, conf=settings)


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    df = materialize(spark.range(5))
    assert set(shared_dir.iterdir()) - paths_before and df.count() == 5


def test_parquet_corruption_is_detected_without_crc_files(spark, tmp_path):
    stored_df = write_parquet(
        spark.range(5000, numPartitions=1).selectExpr("xxhash64(id) AS id"),
        f"{tmp_path}/table",
    )
    assert len(stored_df.collect()) == 5000 and not list(tmp_path.rglob("*.crc"))

    # Simulate corruption by flipping one bit in the middle of the column data.
    (parquet_file,) = tmp_path.rglob("*.parquet")
    content = bytearray(parquet_file.read_bytes())
    content[len(content) // 2] ^= 1
    parquet_file.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="CRC checksum"):
        stored_df.collect()


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, {}))


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 99,
        "spark.sql.files.openCostInBytes": 1,
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == original_values
