"""Turning texts into token ids with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermart.llm.splitting import (
    SegmentCache,
    flatten_bytes,
    prefix_sums,
    split_segments,
)

# Token ids travel between operators as binary values of this type.
ID_TYPE = np.dtype("<u4")

# The first bytes of all white space characters in UTF-8.
_SPACE_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(_SPACE_BYTES))
# Short segments that begin a word, or else begin with an ASCII non-letter and end in a letter.
_JOINABLE_PATTERN = re.compile(
    rb"(?P<word> [^%s].{0,62})|[^A-Za-z\x80-\xff].{0,62}[A-Za-z]" % _SPACE_BYTES,
    re.DOTALL,
)
_SEGMENTS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """The ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives, never truncated.

    A plain byte-level BPE never merges across the start of a word or the end of a run of
    letters. Its texts are cut there and each distinct segment is encoded only once, which is
    several times faster. Any other tokenizer gets whole texts.

    The file is read where the encoder is made. Broadcast the encoder, and each Python worker
    keeps its memory of segments from task to task.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        settings = json.loads(self._definition)
        added = settings["added_tokens"]
        self._added_tokens = [token["content"] for token in added]
        self._cuttable = _is_plain_byte_level(settings)
        self.id_limit = max(
            [len(settings["model"]["vocab"]), *(t["id"] + 1 for t in added)]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each followed by ``end_id``, and the bounds between texts."""
        whole = np.full(len(texts), not self._cuttable)
        for token in self._added_tokens:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        cuttable = np.repeat(~whole, pc.binary_length(texts).to_numpy())
        parts = split_segments(texts, lambda data: _safe_cuts(data) & cuttable)
        coded = parts.values.dictionary_encode()
        distinct = pa.array(self._memo(coded.dictionary), pa.large_binary())
        data, offsets = flatten_bytes(distinct.take(coded.indices))
        bounds = offsets[parts.bounds] // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    @cached_property
    def _memo(self) -> SegmentCache[bytes]:
        return SegmentCache(self._encode_segments)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each token; a byte-level vocabulary spells a byte as one character."""
        return np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(self.id_limit)]
        )

    def _encode_segments(self, wanted: list[bytes]) -> list[bytes]:
        """Segments are strung together, many per call, where each joint is a safe cut again."""
        words, others, encoded = [], [], {}
        for segment in wanted if self._cuttable else ():
            if joinable := _JOINABLE_PATTERN.fullmatch(segment):
                (words if joinable["word"] else others).append(segment)
        for alike in (words, others):
            for first in range(0, len(alike), _SEGMENTS_PER_CALL):
                some = alike[first : first + _SEGMENTS_PER_CALL]
                joined = b"".join(some)
                if not any(token.encode() in joined for token in self._added_tokens):
                    encoded.update(zip(some, self._told_apart(self._ids(joined), some)))
        return [
            encoded.get(segment) or self._ids(segment).tobytes() for segment in wanted
        ]

    def _told_apart(self, ids: np.ndarray, joined: list[bytes]) -> list[bytes]:
        ends = prefix_sums(np.fromiter(map(len, joined), np.int64))
        cuts = (
            np.searchsorted(prefix_sums(self._token_bytes[ids]), ends)
            * ID_TYPE.itemsize
        )
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise(cuts.tolist())]

    def _ids(self, text: bytes) -> np.ndarray:
        (found,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(found.ids, ID_TYPE)


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, extras))
        and settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks each space that begins a word, and each ASCII non-letter after an ASCII letter."""
    letter = (data | 0x20) - ord("a") < 26
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = (data[:-1] == ord(" ")) & ~_MAY_BEGIN_SPACE.take(data[1:])
    cuts[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    return cuts
