"""Versioned folders with a pointer, and object-store connection settings."""

import pytest

from quayside.sinks import fs, versioned
from quayside.sinks.parquet import UnknownCodecError
from quayside.sources.object_store import (AMBIENT_PROVIDER, DEFAULT_REGION, KEYS_PROVIDER, is_object_store,
                                           normalise_path, s3a_settings)


def test_pointer_moves_only_after_the_new_version_is_complete(spark, ws):
    root = ws.path("bucket/t")
    first = versioned.write_version(spark.createDataFrame([(1,)], "id int"), root)
    assert [r.id for r in versioned.read_version(spark, root).collect()] == [1]
    second = versioned.write_version(spark.createDataFrame([(2,), (3,)], "id int"), root)
    assert second != first and versioned.current_version(spark, root) == second
    assert sorted(r.id for r in versioned.read_version(spark, root).collect()) == [2, 3]
    # A reader still holding the old version keeps a complete copy.
    assert spark.read.parquet(f"{root}/{first}").count() == 1
    assert not fs.has_data_files(spark, root)


def test_versioned_write_checks_the_codec_first(spark, ws):
    with pytest.raises(UnknownCodecError):
        versioned.write_version(spark.range(1), ws.path("b"), "lz4")
    assert versioned.current_version(spark, ws.path("b")) is None


def test_s3a_settings():
    # Made-up keys for the test.
    keyed = s3a_settings(access_key="AKIAEXAMPLE", secret_key="not-a-real-secret")
    assert keyed["fs.s3a.aws.credentials.provider"] == KEYS_PROVIDER
    assert keyed["fs.s3a.endpoint.region"] == DEFAULT_REGION == "us-east-1"
    ambient = s3a_settings(region="eu-west-1")
    assert ambient["fs.s3a.aws.credentials.provider"] == AMBIENT_PROVIDER
    assert ambient["fs.s3a.endpoint.region"] == "eu-west-1" and "fs.s3a.access.key" not in ambient
    assert normalise_path("s3://b/k") == "s3a://b/k" and is_object_store("s3://b/k") and not is_object_store("/tmp/x")
