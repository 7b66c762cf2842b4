"""Token counts of whole texts, without producing token ids.

The pieces of each distinct pre-token (a run of visible characters) are
counted once by the tokenizer. Documents keep only how often each pre-token
occurs in them, and a document's count is the sum of frequency times pieces.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from adpulse.llm.word_blocks import answer_words


def count_tokens(df: DataFrame, text: str, tokenizer_path: str, name: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by ``name``, its number of tokens.

    The tokenizer (a ``.json`` file) must drop white space between pre-tokens,
    so that no token spans two of them; others raise ``ValueError``. No begin,
    end or other tokens are added, nothing is truncated, and special tokens
    written in a text count as the tokenizer counts them. Null and empty texts
    count 0; repeated rows stay repeated; a column already named ``name`` is
    replaced.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    splitter = Tokenizer.from_str(definition).pre_tokenizer
    if splitter is None or [p for p, _ in splitter.pre_tokenize_str("a b")] != ["a", "b"]:
        raise ValueError("the tokenizer keeps white space, so its tokens can't be counted by word")
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def split(value: str) -> list[bytes]:
        # Only ASCII white space: other white space stays inside a pre-token, where the tokenizer handles it.
        return value.encode().split()

    def answerer():
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def counts_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            counts = [len(tokenizer.encode(w.decode(), add_special_tokens=False).ids) for w in words]
            return np.ones(len(words), np.int64), np.array(counts, np.uint32)
        return counts_of

    def assemble(sizes, slots, counts, _lengths, pieces):
        document = np.repeat(np.arange(len(sizes)), sizes)
        totals = np.bincount(document, weights=pieces[slots].astype(np.float64) * counts, minlength=len(sizes))
        return [pa.array(totals.astype(np.int64))]

    return answer_words(df, text, split, answerer, assemble, [T.StructField(name, T.LongType())],
                        frequencies=True)
