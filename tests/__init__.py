"""Test suite for tilewright."""

import pytest

pytest.register_assert_rewrite("tests.expected", "tests.support")
