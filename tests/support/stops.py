"""Fault injection helpers for interrupting a job at a chosen step."""


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


def stop(*_args, **_kwargs):
    raise Stopped
