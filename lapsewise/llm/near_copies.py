"""Group near-duplicates in a training sample so that a heavily duplicated text counts as one observation."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.llm.workers import map_texts
from lapsewise.sources.scratch import materialize

_N_HASHES = 64
_MIN_SIMILARITY = 0.5
_PAIR_BATCH_SIZE = 4096
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"%d" % n) | 1 for n in range(_N_HASHES)], np.uint64
)


def with_near_duplicate_groups(
    sample: DataFrame, tokenize: Callable[[bytes], list[str]]
) -> DataFrame:
    """Add each text's near-duplicate `group` id and a `copied` flag that is true if another text is in that group.

    Texts are linked if the MinHash estimate of the Jaccard similarity of their word bigrams is at least 0.5. The
    sample is read more than once, and a 256-byte signature per text is collected to the driver.
    """
    keyed = sample.withColumn("key", F.xxhash64("text"))
    signatures = map_texts(
        keyed, lambda text: (_minhash_signature(tokenize(text)),), "signature binary"
    )
    signature_by_key = dict(signatures.select("key", "signature").collect())
    keys = np.array(sorted(signature_by_key), np.int64)
    roots = _cluster_signatures(
        np.frombuffer(
            b"".join(map(signature_by_key.get, keys.tolist())), "<u4"
        ).reshape(-1, _N_HASHES)
    )

    is_duplicate = np.bincount(roots)[roots] > 1
    groups = sample.sparkSession.createDataFrame(
        pa.table({"key": keys[is_duplicate], "first": keys[roots][is_duplicate]})
    )
    grouped = keyed.join(F.broadcast(materialize(groups, "near-copies")), "key", "left")
    return grouped.selectExpr(
        *sample.columns, "coalesce(first, key) AS group", "first IS NOT NULL AS copied"
    )


def _minhash_signature(words: list[str]) -> bytes:
    """Compute the MinHash signature of a text's word bigrams."""
    word_hashes = np.fromiter(
        map(xxh64_intdigest, map(str.encode, ["", *words, ""])), np.uint64
    )
    bigram_hashes = word_hashes[:-1] * _HASH_MULTIPLIERS[0] ^ word_hashes[1:]
    batches = (
        bigram_hashes[start : start + _PAIR_BATCH_SIZE]
        for start in range(0, len(bigram_hashes), _PAIR_BATCH_SIZE)
    )
    min_hashes = np.min(
        [np.multiply.outer(_HASH_MULTIPLIERS, batch).min(axis=1) for batch in batches],
        axis=0,
    )
    return min_hashes.astype("<u4").tobytes()


def _cluster_signatures(signatures: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, linking similar rows via two-hash LSH bands."""
    edges = []
    for band in signatures.view("<u8").T:
        order = np.argsort(band, kind="stable")
        candidates = np.stack([order[:-1], order[1:]])[:, np.diff(band[order]) == 0]
        edges.append(
            candidates[
                :,
                (signatures[candidates[0]] == signatures[candidates[1]]).mean(axis=1)
                >= _MIN_SIMILARITY,
            ]
        )

    (left, right), roots = np.hstack(edges), np.arange(len(signatures))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
