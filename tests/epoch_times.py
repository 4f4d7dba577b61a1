"""Epoch seconds to timestamps and back, for small test inputs."""

import datetime as dt


def ts(seconds):
    """Epoch seconds as a naive UTC datetime, for building small inputs."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def secs(value):
    """A timestamp read back from Spark as epoch seconds (float)."""
    return (value - dt.datetime(1970, 1, 1)).total_seconds()
