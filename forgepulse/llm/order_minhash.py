"""Order MinHash: locality-sensitive hashing for edit distance (Marçais et al., 2019).

Each word k-mer is tagged with its occurrence number, so that repeats are distinct elements. Every
slot of the fingerprint takes the smallest few elements under its own random permutation, sorts them
by text position, and hashes that tuple. Moving a passage therefore changes the fingerprint, even
though the set of k-mers is almost unchanged.

The permutations are rotations of a single hash order, so a text is sorted once for all slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import (
    count_below,
    document_id,
    indices,
    let,
    shingle_hashes,
    segment_unspaced_scripts,
)

KMER_WORDS = 2
TUPLE_SIZE = 2
SLOTS = 64
SLOT_DIGITS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each element packs a hash (high bits) and a text position (low bits), so a numeric sort orders it.
_POSITION_MASK = (1 << 30) - 1


def fingerprint(
    text: Column,
    kmer_words: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    slots: int = SLOTS,
) -> Column:
    """Compute the Order MinHash fingerprint of a text, as eight hex digits per slot.

    Words are split on whitespace and compared without normalisation. A text shorter than
    `kmer_words` is treated as one k-mer. Null, empty and blank texts have the same fingerprint.
    """
    rotations = [
        (slot << 64) // slots - (1 << 63) & ~_POSITION_MASK for slot in range(slots)
    ]

    def hash_slot(kmers: Column, ring: Column, rotation: Column) -> Column:
        def get_positions(start: Column) -> Column:
            offsets = indices(F.least(F.size(ring), F.lit(tuple_size)))
            return F.transform(
                offsets,
                lambda offset: _unpack_position(ring[(start + offset) % F.size(ring)]),
            )

        sorted_positions = F.sort_array(let(count_below(ring, rotation), get_positions))
        digest = F.xxhash64(
            rotation, F.transform(sorted_positions, lambda pos: kmers[pos])
        )
        return F.lpad(
            F.hex(F.shiftrightunsigned(digest, 64 - 4 * SLOT_DIGITS)), SLOT_DIGITS, "0"
        )

    def hash_all_slots(kmers: Column) -> Column:
        rotations_col = F.lit(rotations).cast("array<long>")
        return let(
            _build_hash_ring(kmers),
            lambda ring: F.transform(
                rotations_col, lambda rotation: hash_slot(kmers, ring, rotation)
            ),
        )

    words = F.regexp_extract_all(
        segment_unspaced_scripts(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.lower(
        F.array_join(let(shingle_hashes(words, kmer_words), hash_all_slots), "")
    )


def fingerprint_documents(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, forwarding `kwargs` to `fingerprint`."""
    return docs.select(
        document_id(), fingerprint(F.col("text"), **kwargs).alias("fingerprint")
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null.

    With a tuple size of 2, texts that share a fraction s of their k-mers in order score about s^2.
    """
    slot_pattern = F.lit(f".{{{SLOT_DIGITS}}}")
    slots_a = F.regexp_extract_all(a, slot_pattern, 0)
    slots_b = F.regexp_extract_all(b, slot_pattern, 0)
    matches = F.filter(
        F.zip_with(slots_a, slots_b, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.array_size(matches) * SLOT_DIGITS / F.length(a)


def _build_hash_ring(kmers: Column) -> Column:
    """Hash each k-mer with its occurrence number and return the packed elements sorted by hash."""

    def hash_occurrences(sorted_kmers: Column) -> Column:
        def hash_entry(entry: Column, i: Column) -> Column:
            kmer = entry.bitwiseAND(~_POSITION_MASK)
            is_repeat = F.get(sorted_kmers, i - 1) >= kmer
            occurrence = F.when(
                is_repeat, i - count_below(sorted_kmers, kmer)
            ).otherwise(0)
            return _pack_position(F.xxhash64(kmer, occurrence), _unpack_position(entry))

        return F.transform(sorted_kmers, hash_entry)

    return F.sort_array(
        let(F.sort_array(F.transform(kmers, _pack_position)), hash_occurrences)
    )


def _pack_position(digest: Column, position: Column) -> Column:
    return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
