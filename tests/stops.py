"""Fault injection to simulate a machine failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_before(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise when called, and assert that the block fails with that error."""
    with patch.object(owner, method, side_effect=RuntimeError("stopped by the test")):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
