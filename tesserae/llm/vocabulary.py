"""Token ids from the installed tokenizer library, for operators that only consume ids.

The ids equal those of :mod:`tesserae.llm.byte_bpe` and of the same vocabulary
in the ``tokenizers`` library; this encoder is the fastest of the three.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken

from tesserae.llm.byte_bpe import SPLIT_PATTERN, read_ranks


@functools.lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}
    )


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """Ids of a whole text as unsigned 32-bit integers; null counts as empty."""
    return _encoding(ranks_path).encode_to_numpy(text or "", disallowed_special=())
