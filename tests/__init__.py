"""Test suite for leadmill."""

import pytest

pytest.register_assert_rewrite("tests.support")
