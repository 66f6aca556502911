"""Temporary Spark session config overrides for tests."""

from contextlib import contextmanager

from leadmill.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES

# Force large-scale code paths on small inputs: disable auto-broadcast and split hot keys.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS: "10",
    SMALL_INPUT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, settings):
    """Apply session config overrides and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
