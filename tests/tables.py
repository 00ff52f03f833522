"""Location of the test tables: ``TEST_DATA_DIR`` holds sf0.001, sf0.01 and sf0.1 (no default)."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf(scale: str) -> str:
    return os.path.join(DATA_DIR, f"sf{scale}")
