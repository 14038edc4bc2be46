"""Test helpers for generating synthetic text and collecting results by key."""

from __future__ import annotations

import hashlib
import random


def random_text(num_words: int, seed: int) -> str:
    """Generate non-repetitive filler text of ``num_words`` words made of random letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def collect_by_id(df, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by ``doc_id``."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
