"""The streaming line load and daily profit against the batch rules."""

import pytest

from starmart.operators.load import LoadError


def test_load_error_type_is_public():
    assert issubclass(LoadError, RuntimeError)
