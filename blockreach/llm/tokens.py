"""Token ids of texts, tokenizing each distinct word once per task."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa

from blockreach.llm.tables import row_words

_PLAIN = re.compile(r"([^\W\d_]+)([.,!?;:%$#&*|]+)")


class WordTokenizer:
    """Ids of a public word-based BPE vocabulary (a ``tokenizers`` JSON file), none added around a text.

    Such a vocabulary never joins text across white space, so a text's ids are
    those of its space-separated chunks end to end. Chunks repeat a lot; each is
    tokenized when first seen. The store is emptied when it holds ``most``
    chunks, which bounds a task's memory. Control strings such as ``<|endoftext|>``
    in a text get their own ids, as the library does by default, or with
    ``plain_controls`` those of ordinary text.
    """

    def __init__(self, spec: str, most: int = 400_000, plain_controls: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(spec)
        self._whole.encode_special_tokens = plain_controls
        # Letters and plain punctuation, the bulk, skip the general text pipeline.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self._bytes = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        pipeline = json.loads(spec)
        steps = [x["type"] for x in (pipeline["normalizer"] or {}).get("normalizers", [])]
        self._short = steps == ["NFC", "Replace", "Lowercase"] and pipeline["model"].get("end_of_word_suffix") == "</w>"
        self._most = most
        self._clear()

    def _clear(self) -> None:
        self._runs: dict[str, list[int]] = {}
        self._chunks: dict[str, int] = _Numbered(self._add)
        self._starts, self._ids = array("q", [0]), array("I")

    def _run(self, run: str) -> list[int]:
        if (ids := self._runs.get(run)) is None:
            mapped = run if run.isascii() else run.encode().decode("latin-1").translate(self._bytes)
            ids = self._runs[run] = [t.id for t in self._whole.model.tokenize(mapped)]
        return ids

    def _add(self, chunk: str) -> int:
        plain = "" if not self._short else chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        if plain.isalpha():
            self._ids.extend(self._run(plain))
        elif (match := _PLAIN.fullmatch(plain)) and match[1].isalpha():
            self._ids.extend(self._run(match[1]))
            self._ids.extend(self._run(match[2]))
        else:
            self._ids.extend(self._whole.encode(chunk, add_special_tokens=False).ids)
        self._starts.append(len(self._ids))
        return len(self._starts) - 2

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, as unsigned 32-bit numbers, and where each text's ids start (n + 1 offsets).

        A null text has no ids.
        """
        if len(self._chunks) > self._most:
            self._clear()
        words, places, cuts = row_words(texts)
        at = np.fromiter(map(self._chunks.__getitem__, words.to_numpy(zero_copy_only=False)), np.int64, len(words))[places]
        starts = np.frombuffer(self._starts, np.int64)
        first, sizes = starts[at], starts[at + 1] - starts[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.frombuffer(self._ids, np.uint32) if ends[-1] else np.zeros(0, np.uint32)
        return ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])], ends[cuts]


class _Numbered(dict):
    def __init__(self, add) -> None:
        self._add = add

    def __missing__(self, key: str) -> int:
        value = self[key] = self._add(key)
        return value


def vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text, read once where the job starts; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
