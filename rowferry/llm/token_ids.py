"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library.

``tokenizers`` spends most of its time tracking token offsets, so the file's merges are applied with ``tiktoken``,
which produces the same ids. Encoding falls back to ``tokenizers`` only for texts on which the two could differ.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The regex that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary maps printable bytes to the same code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)
# Matches recent Unicode characters that the libraries may classify differently, and whitespace runs that could
# exceed the backtracking limit of ``tiktoken``.
_UNUSUAL_TEXT_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]|[\t-\r\x{85}\pZ]{200}"


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` file, validate that ``TextEncoder`` supports it, and return its JSON definition."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("BPE", "ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(f"the ids in {path} are not in the order of its merges")
    return definition


class TextEncoder:
    """Encoder that produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config["added_tokens"]]
        base_vocab = (
            (token, rank)
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        )
        ranks = {
            token.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): rank
            for token, rank in base_vocab
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        return list(
            map(
                self._ids,
                texts.to_pylist(),
                pc.match_substring_regex(texts, _UNUSUAL_TEXT_PATTERN).to_pylist(),
            )
        )

    def _ids(self, text: str, needs_fallback: bool) -> np.ndarray:
        if needs_fallback or any(token in text for token in self._added):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            )
        return self._merger.encode_to_numpy(text, disallowed_special=()).astype(
            "<u4", copy=False
        )
