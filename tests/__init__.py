"""Library tests. Set the TEST_DATA_DIR environment variable to the sample data directory."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
