"""Tests that sinks write ZSTD-compressed output."""

from partyloom.storage import sinks
from tests.support import get_compression_codecs


def test_replace_table_uses_zstd_compression(spark, tmp_path):
    assert get_compression_codecs(
        sinks.replace_table(spark.range(3), str(tmp_path))
    ) == {"ZSTD"}


def test_overwrite_partitions_uses_zstd_compression(spark, tmp_path):
    (table,) = sinks.overwrite_partitions(
        spark.range(3).selectExpr("id", "'a' AS part"), str(tmp_path), "part", ["a"]
    )
    assert get_compression_codecs(table) == {"ZSTD"}
