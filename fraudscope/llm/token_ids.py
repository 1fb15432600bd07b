"""Token ids of whole texts, for tokenizers that split at white space and drop it."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fraudscope.llm.text_batches import kept_by_worker, split_words

#: Words whose ids a Python worker remembers, and the longest such word.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 800_000, 40
#: Bytes of text to encode at a time: the more, the fewer words come up anew.
ENCODE_BYTES = 12 << 20
#: Words encoded in one line, and what stands between them: a control character with an id of its own.
LINE_WORDS, BETWEEN = 256, "\x01"
#: Words whose letters and closing punctuation get their ids apart, and whose case makes no difference.
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ASCII_SPACE = re.compile(r"[ \t-\r]+")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    A tokenizer that drops white space gives a text the ids of its words, one after the other, so
    each distinct word of a batch is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        (self.between,) = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words are encoded in long lines, which costs less than one by one."""
        ids = []
        for k in range(0, len(words), LINE_WORDS):
            line = words[k : k + LINE_WORDS]
            encoded = self.tokenizer.encode_batch_fast([f" {BETWEEN} ".join(line)], add_special_tokens=False)[0].ids
            flat = np.array(encoded, "<u4")
            cuts = (np.flatnonzero(flat == self.between) * 4).tolist()
            if len(cuts) != len(line) - 1:  # a word holds the separator itself
                alone = self.tokenizer.encode_batch_fast(line, add_special_tokens=False)
                ids += [np.array(e.ids, "<u4").tobytes() for e in alone]
                continue
            data = flat.tobytes()
            ids += [data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(data)])]
        return ids

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        known = self.known
        ids = list(map(known.get, words))
        missing = [k for k, own in enumerate(ids) if own is None]
        parts = [(m[1].lower(), m[2]) if (m := LETTERS_THEN_MARKS.fullmatch(words[k])) else (words[k], "") for k in missing]
        unseen = [p for p in set().union(*parts) if p not in known] if parts else []
        fresh = dict(zip(unseen, self._encode_words(unseen)))
        for k, (letters, marks) in zip(missing, parts):
            own = fresh[letters] if letters in fresh else known[letters]
            if marks:
                own += fresh[marks] if marks in fresh else known[marks]
            ids[k] = own
        if len(known) < REMEMBERED_WORDS:
            known.update((w, own) for w, own in fresh.items() if len(w) <= LONGEST_REMEMBERED)
            known.update((words[k], ids[k]) for k in missing if len(words[k]) <= LONGEST_REMEMBERED)
        return ids

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and each text's bounds in them; ``end_id`` closes each text."""
        codes, bounds, vocabulary = split_words(texts)
        ids = self._ids_of_words(vocabulary.to_pylist())
        flat = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        per_word = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(per_word)))
        out = flat[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], per_word)]
        bounds = ends[bounds]
        if end_id is not None:
            out = np.insert(out, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return out.astype("<u4", copy=False), bounds

    def word_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and each text's bounds in the words."""
        codes, bounds, vocabulary = split_words(texts)
        ids = self._ids_of_words(vocabulary.to_pylist())
        return (np.fromiter(map(len, ids), np.int64, len(ids)) // 4)[codes], bounds

    def count(self, text: str) -> int:
        """The number of ids of a short text."""
        return sum(map(len, self._ids_of_words(ASCII_SPACE.split(text)))) // 4


def word_encoder(path: str) -> WordEncoder:
    """The Python worker's encoder, shared by the tasks it runs one after the other."""
    return kept_by_worker(WordEncoder, path)
