"""Helpers for simulating a mid-job crash and reopening the warehouse afterwards."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from playmart import Warehouse


class SimulatedCrash(BaseException):
    """Simulates process termination. Extends `BaseException` so `except Exception` handlers cannot clean up."""


@contextmanager
def stopping(
    monkeypatch,
    owner: object,
    method: str,
    when: Callable[..., bool] = lambda *_, **__: True,
) -> Iterator:
    """Inject a crash before the first call to `method` whose arguments satisfy `when`, and assert that it occurs."""
    original = getattr(owner, method)

    def crash_or_delegate(self, *args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, crash_or_delegate)
        yield


def warehouse_path(warehouse: Warehouse) -> Path:
    return Path(warehouse.location.removeprefix("file:"))


def in_new_session(warehouse: Warehouse) -> Warehouse:
    """Simulate a new session by moving the warehouse to a path the catalog has no metadata for and reopening it."""
    return Warehouse(
        warehouse.spark,
        str(
            warehouse_path(warehouse).rename(
                warehouse_path(warehouse).with_name(uuid.uuid4().hex)
            )
        ),
    )
