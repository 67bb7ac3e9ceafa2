"""Object-store access (S3 through Hadoop's ``s3a`` connector).

Credentials come from configured keys when both are given, otherwise from the
ambient role of the machine (instance profile or environment chain).  The
region defaults to ``us-east-1``.  ``s3://`` paths are read as ``s3a://``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_REGION = "us-east-1"
AMBIENT_PROVIDER = "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"
KEYS_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"


def s3a_settings(region: str | None = None, access_key: str | None = None, secret_key: str | None = None,
                 session_token: str | None = None, endpoint: str | None = None) -> dict[str, str]:
    """Hadoop settings for the s3a connector."""
    conf = {"fs.s3a.endpoint.region": region or DEFAULT_REGION}
    if access_key and secret_key:
        conf["fs.s3a.access.key"] = access_key
        conf["fs.s3a.secret.key"] = secret_key
        if session_token:
            conf["fs.s3a.session.token"] = session_token
            conf["fs.s3a.aws.credentials.provider"] = "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
        else:
            conf["fs.s3a.aws.credentials.provider"] = KEYS_PROVIDER
    else:
        conf["fs.s3a.aws.credentials.provider"] = AMBIENT_PROVIDER
    if endpoint:
        conf["fs.s3a.endpoint"] = endpoint
    return conf


def configure(spark: SparkSession, **kwargs) -> dict[str, str]:
    """Apply ``s3a_settings`` to the session's Hadoop configuration."""
    conf = s3a_settings(**kwargs)
    hadoop = spark._jsc.hadoopConfiguration()
    for key, value in conf.items():
        hadoop.set(key, value)
    return conf


def normalise_path(path: str) -> str:
    return "s3a://" + path[len("s3://"):] if path.startswith("s3://") else path


def is_object_store(path: str) -> bool:
    return path.startswith(("s3://", "s3a://", "gs://", "abfs://", "abfss://", "wasbs://"))
