"""Test suite for playcounts. Requires ``TEST_DATA_DIR``; see the README."""
