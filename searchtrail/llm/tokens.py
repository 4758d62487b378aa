"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary is a ``tokenizers`` JSON file; its path is a parameter, and without
one the file is looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Callable[[str], list[int]]:
    """A function from a text to its ids, one per worker. Added tokens of the vocabulary,
    such as ``<|endoftext|>``, get their own id where a text spells them out; none are
    put around it.

    Where ids follow the order of merges, as in most byte-level vocabularies, the
    ids are also ranks, which ``tiktoken`` encodes several times faster; otherwise, and
    for texts with runs of white space too long for it, ``tokenizers`` does the work.
    Both give the same ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, before = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    first = min((vocab[a + b] for a, b in pairs), default=0)
    if (spec["normalizer"] is None and before.get("type") == "ByteLevel" and not before["add_prefix_space"]
            and before.get("use_regex", True) and not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
            and all(vocab[a + b] == first + i for i, (a, b) in enumerate(pairs))):
        letters, added = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in vocab.items() if token not in added}
        fast = tiktoken.Encoding("text", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:  # its search for pieces ran out of stack
                return _whole(path)(text)

        return encode
    return _whole(path)


@functools.lru_cache(maxsize=2)
def _whole(path: str) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others,
    in order, as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
