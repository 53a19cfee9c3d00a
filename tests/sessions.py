"""Spark sessions that exercise large-scale code paths with small inputs."""

from pyspark.sql import SparkSession

from tallyhouse.operators.skew import HOT_GROUP_ROWS


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled and a skew threshold of 12 rows per group.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session
