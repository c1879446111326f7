"""Locate tokenizer files, which are read on the driver and shipped to the executors."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Whitespace edge cases, used to check that a tokenizer is compatible with pre-tokenization.
PROBE_TEXT = (
    " It's  a\ntest.\n\n  Of 12 «gaps» \u00a0and\ttabs, \r\n ﬁne▁ naïve 中 文 end.  "
)


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory) / name
