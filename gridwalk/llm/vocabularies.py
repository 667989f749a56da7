"""Two tokenizers side by side: a byte-level BPE (A) and a piece BPE (B)."""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

import numpy as np
import sentencepiece
import tiktoken

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as:
    printable Latin-1 characters stand for themselves, the others for those from
    U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Encoders of both tokenizers, the bytes of their tokens, and for each A id
    the B id with the same bytes (-1 if there is none)."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    first_bytes: list[bytes]
    second_bytes: list[bytes]
    same: np.ndarray

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The text's tokens after a space that B adds by itself; None if either
        tokenizer changes the bytes."""
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = b" " + text.encode("utf-8", "surrogatepass")
        if (b"".join(map(self.first_bytes.__getitem__, a)) != whole
                or b"".join(map(self.second_bytes.__getitem__, b)) != whole):
            return None
        return a, b


@functools.lru_cache(maxsize=2)
def load_vocabularies(first_json: bytes, second_model: bytes) -> Vocabularies:
    """Build both tokenizers from the contents of their files.

    A's merges must be numbered in the order in which they apply, as is usual for
    byte-level vocabularies. Special tokens are never produced from a text."""
    stored = json.loads(first_json)
    letters, special = byte_letters(), {t["content"] for t in stored["added_tokens"] if t["special"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in stored["model"]["vocab"].items() if token not in special}
    merged = [stored["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
    first_bytes = [b""] * (max(stored["model"]["vocab"].values()) + 1)
    for token, k in ranks.items():
        first_bytes[k] = token
    second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
    second_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()
                    for k, p in enumerate(map(second.id_to_piece, range(second.vocab_size())))]
    # A whole piece is preferred to a byte's stand-in of the same bytes.
    ids = {token: k for k, token in reversed(list(enumerate(second_bytes))) if second.is_byte(k)}
    ids |= {token: k for k, token in reversed(list(enumerate(second_bytes)))
            if not (second.is_byte(k) or second.is_control(k) or second.is_unknown(k) or second.is_unused(k))}
    same = np.array([ids.get(token, -1) if token else -1 for token in first_bytes], np.int64)
    return Vocabularies(tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}),
                        second, first_bytes, second_bytes, same)
