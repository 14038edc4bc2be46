"""Token counting with a preloaded tokenizer, without adding BOS, EOS or other special tokens."""

from __future__ import annotations

from typing import Any

import pyarrow as pa


def count_with_sentencepiece(texts: pa.Array, processor: Any) -> dict:
    """Return ``n_tokens`` for each text using a ``sentencepiece.SentencePieceProcessor``."""
    return {"n_tokens": [len(processor.encode(text)) for text in texts.to_pylist()]}


def count_with_tokenizers(texts: pa.Array, tokenizer: Any) -> dict:
    """Return ``n_tokens`` for each text using a ``tokenizers.Tokenizer``.

    Texts are encoded one at a time so that each task uses a single core.
    """
    return {
        "n_tokens": [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]
    }
