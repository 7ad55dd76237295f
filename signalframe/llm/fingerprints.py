"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of ASCII-lowercased words weighted by term frequency. The probability that two texts match
on a given sample equals their generalised Jaccard similarity: the sum of the per-term minimum weights divided by the
sum of the per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.arrays import mix64, find_run_starts
from signalframe.llm.frames import map_texts
from signalframe.llm.words import TokenizedTexts

HEX_DIGITS_PER_SAMPLE = 8
# Random variates are generated once per distinct word in a slice, so larger slices need fewer per text.
SLICE_BYTES = 6 << 20


def with_fingerprints(docs: DataFrame, samples: int = 128, seed: int = 0) -> DataFrame:
    """Add a ``fingerprint`` column with eight hexadecimal digits per sample, without a shuffle.

    The fingerprint depends only on the text, ``samples`` and ``seed``. Null texts and texts without words get an
    all-zero fingerprint, so their similarity is 1 to each other and 0 to any other text.
    """
    if samples < 1:
        raise ValueError("A fingerprint needs at least one sample.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, lower=True)
        hashes, indices = words.vocabulary()
        signatures = weighted_signatures(
            hashes, *words.frequencies(indices), len(texts), samples, seed
        )
        return pa.array(
            [row.tobytes().hex() for row in signatures.astype(">u4")], pa.string()
        )

    return docs.withColumn(
        "fingerprint",
        map_texts("text", lambda: compute_fingerprints, "string", SLICE_BYTES),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of text similarity."""
    pattern = F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}")
    samples = [
        F.regexp_extract_all(fingerprint, pattern, 0) for fingerprint in (first, second)
    ]
    matches = F.array_remove(
        F.zip_with(*samples, lambda left, right: left == right), False
    )
    return F.array_size(matches) * HEX_DIGITS_PER_SAMPLE / F.length(first)


def weighted_signatures(
    hashes: np.ndarray,
    bags: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    samples: int,
    seed: int,
) -> np.ndarray:
    """Compute a weighted MinHash signature, one row of 32-bit samples, for each bag of weighted terms.

    ``bags``, ``terms`` and ``weights`` are parallel arrays sorted by bag, and ``terms`` indexes into ``hashes``.
    Weights can be any positive numbers. Each sample is a hash of the selected term and its quantized log weight.
    """
    signatures = np.zeros((n_bags, samples), np.uint32)
    bag_starts = find_run_starts(bags)
    distinct_weights, weight_codes = np.unique(weights, return_inverse=True)
    entries, entry_indices = np.unique(
        terms * len(distinct_weights) + weight_codes, return_inverse=True
    )
    entry_terms, entry_weights = np.divmod(entries, len(distinct_weights))
    log_weights = np.log(distinct_weights).astype(np.float32)[entry_weights]
    # Positive floats sort like their bit patterns, so packing the rank into the low bits gives min and argmin at once.
    # Rank by hash so that tie-breaking does not depend on the other bags in the input.
    by_rank = np.argsort(hashes[entry_terms])
    packed = np.empty(len(entries), [("entry", "<u4"), ("value", "<f4")])
    packed["entry"][by_rank] = np.arange(len(entries))
    salts = mix64(
        mix64(np.full(samples, seed % (1 << 64), np.uint64))
        + np.arange(samples, dtype=np.uint64)
    )
    for sample, salt in enumerate(salts):
        step, scale, shift = (
            variate[entry_terms] for variate in _variates(hashes ^ salt)
        )
        levels = np.floor(log_weights / step + shift)
        packed["value"] = scale * np.exp(step * (shift - levels - 1))
        selected = by_rank[
            np.minimum.reduceat(packed.view("<i8")[entry_indices], bag_starts)
            & 0xFFFFFFFF
        ]
        sample_hashes = mix64(
            mix64(hashes[entry_terms[selected]])
            + levels[selected].astype(np.int64).view(np.uint64)
        )
        signatures[bags[bag_starts], sample] = np.maximum(sample_hashes >> 32, 1)
    return signatures


def _variates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate two Gamma(2, 1) variates and one uniform variate per hash.

    The second Gamma variate has higher resolution because its lower tail determines which term is selected.
    """
    mixed = mix64(hashes)
    coarse = (mixed.view(np.uint16).astype(np.float32) + 0.5).reshape(
        -1, 4
    ).T * np.float32(2.0**-16)
    fine = (mix64(mixed).view(np.uint32) + 0.5).reshape(-1, 2).T
    return (
        -np.log(coarse[0] * coarse[1]),
        -np.log(fine[0] * fine[1] * 2.0**-64).astype(np.float32),
        coarse[2].copy(),
    )
