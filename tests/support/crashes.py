"""Fault injection for simulating a job crash at a specific step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def crash_before(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch the method to raise if its positional arguments satisfy ``when``, and assert that the block fails there."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("made-up crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
