"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut into paragraphs, and long paragraphs into pieces of ``PIECE``
characters; their hashes are the leaves. Leaves form sections of about
``SECTION_LEAVES``, and the root is a hash of the section hashes. Equal roots
mean equal texts. Where roots differ, looking up sections and then the leaves of
the unmatched ones locates the edits, and the share of common leaves tells how
alike two texts are.

A section ends at a leaf whose own hash says so, not after a fixed number of
leaves. An inserted or deleted line therefore changes its section alone, and the
sections after it still match.

Edge cases: a NULL text counts as empty; empty texts have no leaves and equal
each other; a text shorter than a piece is one leaf, so any edit makes it wholly
different; very long texts only give more leaves; repeated rows, NULL keys and
an empty table pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 32
SECTION_LEAVES = 16
LEAF_DIGITS = 6


def leaf_hashes(text: Column) -> Column:
    """64-bit hashes of a text's pieces in order; a line break belongs to the piece before it."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE}}}\n?|\n"), F.lit(0))
    return F.transform(pieces, lambda piece: F.xxhash64(piece))


def section_ends(leaves: Column) -> Column:
    """Numbers of leaves up to the end of each section."""
    ends = F.transform(leaves, lambda h, n: F.when((h % SECTION_LEAVES == 0) | (n == F.size(leaves) - 1), n + 1))
    return F.array_compact(ends)


def section_hashes(leaves: Column, ends: Column) -> Column:
    before = lambda n: F.coalesce(F.get(ends, n - 1), F.lit(0))
    return F.transform(ends, lambda end, n: F.xxhash64(F.slice(leaves, before(n) + 1, end - before(n))))


def root_hash(sections: Column) -> Column:
    """128 bits over the section hashes, as hex digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), sections))), 16, "0") for seed in (0, 1)])


def leaf_digests(leaves: Column) -> Column:
    """The short form in which leaves enter a fingerprint."""
    return F.transform(leaves, lambda h: F.right(F.lpad(F.lower(F.hex(h)), 16, "0"), F.lit(LEAF_DIGITS)))


def likeness(one: Column, other: Column) -> Column:
    """Share of common leaf digests, from 0 to 1."""
    total = F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / total)


def add_fingerprint(docs: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add the tree of a text, each column named with ``prefix``.

    ``leaves`` and ``sections`` hold hashes, ``ends`` the number of leaves up to
    the end of each section, ``digests`` the short leaf hashes, and
    ``fingerprint`` the root followed by them.
    """
    leaves, ends, sections, digests = (prefix + n for n in ("leaves", "ends", "sections", "digests"))
    return (
        docs.withColumn(leaves, leaf_hashes(docs[text]))
        .withColumn(ends, section_ends(F.col(leaves)))
        .withColumn(sections, section_hashes(F.col(leaves), F.col(ends)))
        .withColumn(digests, leaf_digests(F.col(leaves)))
        .withColumn(prefix + "fingerprint", F.concat(root_hash(F.col(sections)), F.array_join(digests, "")))
    )


def changed_leaves(prefix: str, other_prefix: str) -> Column:
    """Numbers of the first tree's leaves that the second lacks, found from the sections down.

    Leaves that only the second tree has are found by swapping the prefixes.
    """
    leaves, ends, sections = (F.col(prefix + n) for n in ("leaves", "ends", "sections"))
    numbers = F.transform(sections, lambda h, n: F.when(~F.array_contains(other_prefix + "sections", h), n))
    first = lambda n: F.coalesce(F.get(ends, n - 1), F.lit(0))
    inside = F.flatten(F.transform(F.array_compact(numbers), lambda n: F.sequence(first(n), F.get(ends, n) - 1)))
    return F.filter(inside, lambda n: ~F.array_contains(other_prefix + "leaves", F.get(leaves, n)))


def compare_versions(docs: DataFrame, text: str, edited: str, following: str) -> DataFrame:
    """Fingerprint a text and its edited version, and compare the text with that and with another text.

    Adds ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``; drops the three texts.
    """
    kept = [c for c in docs.columns if c not in (text, edited, following)]
    trees = add_fingerprint(add_fingerprint(docs, text), edited, "edited_").withColumn("next_digests", leaf_digests(leaf_hashes(docs[following])))
    return trees.select(
        *kept,
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("digests"), F.col("edited_digests")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next_digests")).alias("near_next"),
    )
