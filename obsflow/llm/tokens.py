"""Encode text to the token ids defined by a ``tokenizers`` file, using the fastest compatible backend."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary files store without remapping.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken's regex engine overflows its stack on a run of about a million characters of the same class.
_MAX_SAFE_CHARACTERS = 250_000


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order. Otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or definition.get("normalizer")
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *codepoint_to_byte]), *merged]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so that executors do not need access to the file."""

    definition: bytes
    largest_id: int
    special: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file."""
        definition = Path(path).read_bytes()
        parsed = json.loads(definition)
        special_tokens = {
            token["content"]: token["id"] for token in parsed.get("added_tokens", ())
        }
        vocab = parsed["model"]["vocab"]
        largest_id = max(
            [
                *(vocab.values() if isinstance(vocab, dict) else range(len(vocab))),
                *special_tokens.values(),
            ]
        )
        return cls(definition, largest_id, tuple(special_tokens), _merge_ranks(parsed))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that computes the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids in a fifth of the time.
        """
        fast_encoder = self.ranks and tiktoken.Encoding(
            "merges",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        @cache
        def get_fallback_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_buffer(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> np.ndarray:
            if (
                fast_encoder
                and len(text) <= _MAX_SAFE_CHARACTERS
                and not any(token in text for token in self.special)
            ):
                return np.array(fast_encoder.encode_ordinary(text), np.uint32)
            return np.array(
                get_fallback_tokenizer()
                .encode_batch_fast([text], add_special_tokens=False)[0]
                .ids,
                np.uint32,
            )

        return encode
