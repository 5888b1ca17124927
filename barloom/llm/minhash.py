"""Convert texts to sets of word shingles and compute compact MinHash labels for them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import splitmix64, offsets_to_segment_ids, run_offsets
from barloom.llm.words import TokenizedTexts

# A label packs eight one-byte digits into a 64-bit integer, with the first in the most significant byte.
LABEL_DEPTH = 8
SHINGLES_PER_STEP = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = TokenizedTexts(pc.utf8_lower(texts)).shingles(shingle_words)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_starts = run_offsets(offsets_to_segment_ids(offsets), hashes)[:-1]
    return np.split(hashes[run_starts], np.searchsorted(run_starts, offsets[1:-1]))


def minhash_labels(sets: list[np.ndarray], n_labels: int) -> np.ndarray:
    """Return independent labels per set. Each digit is a one-byte hash of the set's minimum under one permutation."""
    permutations = (splitmix64(np.arange(n_labels * LABEL_DEPTH)) | 1).astype(np.uint32)
    signatures = np.full(
        (len(sets), len(permutations)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            values = shingles[start : start + SHINGLES_PER_STEP].astype(np.uint32) | 1
            np.minimum(
                signature,
                np.multiply.outer(values, permutations).min(axis=0),
                out=signature,
            )
    return splitmix64(signatures).astype(np.uint8).view("<i8")
