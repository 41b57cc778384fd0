"""Tests for the corpus operators. All texts, pages and URLs are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")
