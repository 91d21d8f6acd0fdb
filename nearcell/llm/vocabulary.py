"""Utilities for `tokenizers` library files. Tokenizers are loaded on the driver and broadcast to executors."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

_MAX_TOKENIZER_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, rejecting files too large to broadcast.

    Broadcast the result so it is built once per worker process. Building one per task would leak its cache each time.
    """
    if os.path.getsize(path) > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts as token ids without special tokens. Uses one core by default to avoid contention between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
