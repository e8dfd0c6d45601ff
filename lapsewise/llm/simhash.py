"""SimHash near-duplicate detection, using covering LSH to avoid false negatives (Pagh, 2016)."""

from dataclasses import dataclass
from itertools import cycle, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.llm.components import connected_components
from lapsewise.llm.rows import row_key, filter_rows_by_key
from lapsewise.llm.workers import map_texts
from lapsewise.operators.frames import union_by_name
from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize

ALL_BITS = -1

_SHINGLE_HASH_SEED = 42
_MAX_RADIUS = 6


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_HASH_SEED)),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def covering_masks(parent_mask: int, radius: int) -> list[int]:
    """Return submasks of `parent_mask`, each with about half its bits, so that any `radius` bits fall within one.

    Each bit is assigned a non-zero binary vector of dimension `radius` + 1, and each such vector v defines the
    submask of bits orthogonal to v. Since `radius` vectors cannot span the space, some v is orthogonal to them all.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    set_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if parent_mask & bit
    ]
    assignments = list(zip(set_bits, cycle(vectors)))
    return sorted(
        {
            sum(
                bit
                for bit, bit_vector in assignments
                if (bit_vector & v).bit_count() % 2 == 0
            )
            for v in vectors
        }
    )


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance `radius`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` words
    forms a single shingle. Null or blank text has fingerprint zero, which is matched like any other.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Each hash table ignores
    the bits of one of the `covering_masks`, and any pair within the radius shares a bucket in at least one table.
    Buckets with more than `max_bucket` fingerprints are split recursively on the ignored bits until they are small
    enough to compare pairwise. No matching pair is lost.
    """

    shingle_words: int = 3
    radius: int = 2
    max_bucket: int = 128

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= _MAX_RADIUS:
            raise ValueError(
                f"shingles need a word, and the radius must be from 0 to {_MAX_RADIUS}"
            )
        if self.max_bucket < 2**self.radius:
            raise ValueError("buckets cannot be split below 2 ** radius fingerprints")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, hexadecimal `fingerprint` and `component_id`, the minimum id in its group.

        Duplicate rows are preserved. Rows with a null id are grouped like any other, and a group of only such rows
        has a null `component_id`. Texts are never truncated, other columns are ignored, and empty input produces
        empty output.
        """
        hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
            "fingerprint"
        )
        fingerprints = self._fingerprints(docs)
        representatives = materialize(
            self._keepers(fingerprints).drop("key"), "simhash-groups"
        )
        return fingerprints.join(representatives, "fingerprint").select(
            "key.doc_id", hex_fingerprint, F.col("keeper.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unmodified row per group, with the minimum id (nulls last), even if rows are duplicated."""
        fingerprints = self._fingerprints(docs)
        key_counts = (
            fingerprints.groupBy("fingerprint", "key")
            .count()
            .join(self._keepers(fingerprints).drop("key"), "fingerprint")
        )
        return filter_rows_by_key(
            docs,
            key_counts.withColumn("stays", F.expr("key = keeper")).filter(
                "count > 1 OR NOT stays"
            ),
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return the pairs of distinct `fingerprint` values within the radius. A pair may appear more than once."""
        pending, masks, small_buckets = (
            fingerprints.selectExpr("fingerprint", f"{ALL_BITS}L AS mask"),
            [ALL_BITS],
            [],
        )
        while masks:
            members = self._shared_buckets(pending, masks)
            small_buckets.append(members.filter(F.col("n_members") <= self.max_bucket))
            pending = members.filter(F.col("n_members") > self.max_bucket)
            masks = [mask for (mask,) in pending.select("mask").distinct().collect()]

        buckets = (
            union_by_name(small_buckets)
            .groupBy("mask", "bucket")
            .agg(F.collect_set("fingerprint").alias("members"))
        )
        neighbors_sql = f"filter(members, other -> other < one AND bit_count(other ^ one) <= {self.radius})"
        pairs_sql = f"transform(members, one -> transform({neighbors_sql}, other -> struct(one, other)))"
        return buckets.selectExpr(f"inline(flatten({pairs_sql}))")

    def _shared_buckets(self, pending: DataFrame, masks: list[int]) -> DataFrame:
        """Bucket each fingerprint in the hash tables that cover its `mask`, and drop singleton buckets."""
        submasks_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{submask}L' for submask in covering_masks(mask, self.radius))})"
            for mask in masks
        )
        entries = pending.selectExpr(
            "fingerprint", f"explode(map({submasks_sql})[mask]) AS mask"
        )
        if masks != [ALL_BITS]:
            entries = entries.distinct()
        entries = entries.withColumn("bucket", F.expr("fingerprint & ~mask"))
        bucket_sizes = (
            entries.groupBy("mask", "bucket")
            .agg(F.count("*").alias("n_members"))
            .filter("n_members > 1")
        )
        return materialize(
            entries.join(clear_partitioning(bucket_sizes), ["mask", "bucket"]),
            "simhash-buckets",
        )

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        texts = docs.select("text", row_key().alias("key"))
        fingerprints = map_texts(
            texts,
            lambda text: (compute_simhash(text, self.shingle_words),),
            "fingerprint long",
        )
        return materialize(fingerprints.drop("text"), "simhash-fingerprints")

    def _keepers(self, fingerprints: DataFrame) -> DataFrame:
        """Return each distinct fingerprint's minimum `key` and its group's minimum key as `keeper`, null ids last."""
        min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key")
        distinct_df = materialize(
            fingerprints.groupBy("fingerprint").agg(min_key.alias("key")),
            "simhash-distinct",
        )
        components = connected_components(self.links(distinct_df)).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct_df.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        representatives = with_roots.groupBy("root").agg(min_key.alias("keeper"))
        return with_roots.join(clear_partitioning(representatives), "root").drop("root")
