"""Words of many texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LETTERS_PER_STEP = 3_000_000


def _hashes(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def word_hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in a row, and where each text starts (and the last ends).

    A-Z are lower-cased; words are separated by ASCII white space; null is
    empty."""
    column = pa.array(texts.fillna(""), pa.large_string())
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(column))
    flat = pieces.flatten()
    found = np.asarray(pc.greater(pc.binary_length(flat), 0))
    starts = np.concatenate([[0], np.cumsum(found)])[pieces.offsets.to_numpy()]
    coded = flat.filter(pa.array(found)).dictionary_encode()
    known = _hashes(coded.dictionary)
    return known[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64), starts


def in_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches so that their texts stay near LETTERS_PER_STEP letters, however long they are."""
    for batch in batches:
        letters = batch["text"].str.len().fillna(0).cumsum() // LETTERS_PER_STEP
        for _, part in batch.groupby(letters.to_numpy(), sort=True):
            yield part
