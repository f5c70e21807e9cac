"""Fault injection helpers that crash a job just before or just after a batch commit."""

from unittest.mock import patch

from footfall.sources import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash_before_commit():
    """Simulate a crash after a batch is written but before it is committed."""
    return patch.object(filesystem, "publish_text", side_effect=SimulatedCrash)


def crash_after_commit():
    """Simulate a crash after a batch is committed but before the commit is acknowledged."""
    original_publish = filesystem.publish_text

    def publish_and_crash(*args):
        original_publish(*args)
        raise SimulatedCrash

    return patch.object(filesystem, "publish_text", publish_and_crash)
