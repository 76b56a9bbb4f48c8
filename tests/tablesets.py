"""Where the test table sets live: the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os
from pathlib import Path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    return str(DATA_ROOT / name)
