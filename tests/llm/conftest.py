"""The corpus pipeline lies beside the library; tokenizer files are in the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
