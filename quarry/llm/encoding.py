"""Whole texts to token ids with a byte-level BPE tokenizer file.

The tokenizer's split pattern always begins a new piece at a space that is
followed by something other than white space. Long texts are cut there, which
gives the ids of encoding them in one go and keeps memory bounded. The same
vocabulary is run by ``tiktoken`` where possible, which is several times faster.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to token ids, as bytes of little-endian unsigned 32-bit numbers.

    ``definition`` is the content of a byte-level BPE file of the ``tokenizers``
    library; control strings inside a text are ordinary text.
    """

    #: Characters encoded at once.
    PART = 1 << 16

    def __init__(self, definition: str):
        model = json.loads(definition)
        special = {x["content"] for x in model["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in piece): i for piece, i in model["model"]["vocab"].items()
                 if piece not in special}
        self.fast = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_str(definition)
        self.full.encode_special_tokens = True
        #: Bytes of text that each token id stands for.
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for piece, i in ranks.items():
            self.sizes[i] = len(piece)
        self.cut = re.compile(r" (?=\S)")
        # For other scripts the two libraries may follow different Unicode versions.
        self.common = re.compile(r"[\x00-\x7f\xa0-\u024f]*")

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts that give the same tokens as the whole."""
        low = 0
        while len(text) - low > self.PART and (found := self.cut.search(text, low + self.PART)):
            yield text[low:found.start()]
            low = found.start()
        yield text[low:]

    def encode(self, text: str | None) -> bytes:
        """All token ids of the text; a null text has none."""
        return b"".join(
            array("I", self.fast.encode_ordinary(part) if self.common.fullmatch(part)
                  else self.full.encode(part, add_special_tokens=False).ids).tobytes()
            for part in self.parts(text or ""))


def read_definition(path: str | None = None) -> str:
    """Content of a tokenizer file, read by the driver and sent to the tasks.

    The default is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
