"""Fault injection helpers that fail a job after it writes its data but before it commits."""

from contextlib import contextmanager
from unittest import mock

from leadmill.sources import files


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_at_commit(path_part):
    """Patch JSON writes and renames to raise `Stopped` when their path contains `path_part`."""

    def inject_failure(operation):
        def wrapper(spark, location, content_or_target):
            if path_part in location:
                raise Stopped(location)
            operation(spark, location, content_or_target)

        return wrapper

    patches = {
        name: inject_failure(getattr(files, name)) for name in ("create_json", "move")
    }
    return mock.patch.multiple(files, **patches)


def fail_after_batch():
    """Patch the scratch scope to raise `Stopped` after a micro-batch writes all its output."""

    @contextmanager
    def failing_scope():
        yield
        raise Stopped("after the batch")

    return mock.patch.object(files, "scratch_scope", failing_scope)
