"""Fingerprint documents with invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A sketch inserts each paragraph's digest into a few cells. Subtracting two sketches cancels out
their shared paragraphs. The remaining digests are recovered by *peeling* pure cells (those holding
a single digest), provided the sketch has about 1.3 cells per difference. Sketch size is independent
of document length.

A paragraph is a non-blank line with surrounding whitespace stripped. To support texts with few line
breaks, a paragraph also ends after any sentence longer than 64 bytes. It is capped at 17 sentences,
or 512 bytes into a sentence. Duplicate paragraphs are counted separately, and order is ignored.
"""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tuneloom.llm.arrays import mix64
from tuneloom.llm.frames import add_columns_by_slice, utf8

# Number of equal-sized bands per sketch. Each digest is inserted into one cell per band.
BANDS = 4
DEFAULT_CELLS = 24

_PARAGRAPH_PATTERN = re.compile(
    rb"\S(?:[^\n.!?]{0,64}+[.!?]++){0,16}+[^\n.!?]{0,512}+\S*+"
)
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
_CHANGE_FIELDS = "removed: array<long>, added: array<long>, likeness: double"


def fingerprint_documents(
    documents_df: DataFrame, text_column: str = "text", cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Add ``fingerprint``, each text's Base64-encoded sketch. See :func:`compare_versions`."""
    return compare_versions(documents_df, text_column, [], cells)


def compare_versions(
    documents_df: DataFrame,
    text_column: str,
    version_columns: Sequence[str],
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Add the text's ``fingerprint`` and a ``<name>_change`` struct for each of ``version_columns``.

    Each struct holds the version's ``fingerprint``, the digests of the ``removed`` and ``added``
    paragraphs, and ``likeness``, the Jaccard similarity of the paragraphs. If peeling fails, it is
    retried with twice as many cells; the struct's ``cells`` field is the size that succeeded.

    Rows are not shuffled. Null text is treated as empty, two empty texts have similarity 1, and long
    texts are not truncated. Identical texts have identical fingerprints. Input columns with the
    same names as output columns are replaced. Empty input produces empty output.
    """
    if cells < BANDS or cells % BANDS:
        raise ValueError(f"The number of cells must be a positive multiple of {BANDS}.")

    def compare_batch(*columns: list[bytes]) -> Iterator[tuple]:
        base_digests, *version_digests = (
            [paragraph_digests(text) for text in texts] for texts in columns
        )
        sketches = Sketches.of(base_digests, cells)
        return zip(
            sketches.encode(),
            *(_changes(base_digests, sketches, digests) for digests in version_digests),
        )

    change_type = f"struct<fingerprint: string, {_CHANGE_FIELDS}, cells: int>"
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}_change` {change_type}" for name in version_columns),
        ]
    )
    return add_columns_by_slice(
        documents_df, compare_batch, schema, *map(utf8, [text_column, *version_columns])
    )


def compare_fingerprints(df: DataFrame, old_column: str, new_column: str) -> DataFrame:
    """Add ``change`` (``removed``, ``added``, ``likeness``) using only two stored fingerprints.

    The result is null if either fingerprint is null, their sizes differ, or they have too few cells
    for peeling to succeed.
    """

    def compare_batch(
        old_batch: list[str | None], new_batch: list[str | None]
    ) -> list[tuple]:
        changes = [(None,)] * len(old_batch)
        indices_by_size = defaultdict(list)
        for i, (old, new) in enumerate(zip(old_batch, new_batch)):
            if old and new and len(old) == len(new):
                indices_by_size[len(old)].append(i)
        for indices in indices_by_size.values():
            old_sketches, new_sketches = (
                Sketches.decode([batch[i] for i in indices])
                for batch in (old_batch, new_batch)
            )
            for i, change in zip(indices, old_sketches.changes_to(new_sketches)):
                changes[i] = (change,)
        return changes

    return add_columns_by_slice(
        df, compare_batch, f"change struct<{_CHANGE_FIELDS}>", old_column, new_column
    )


def paragraph_digests(text: bytes) -> np.ndarray:
    """Return a 64-bit digest per paragraph, seeded by occurrence so that duplicates differ."""
    counts = Counter(map(bytes.rstrip, _PARAGRAPH_PATTERN.findall(text)))
    digests = [
        xxh3_64_intdigest(paragraph, seed)
        for paragraph in counts
        for seed in range(counts[paragraph])
    ]
    return np.array(digests, np.uint64)


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches, with one row of ``cells`` per document."""

    cells: np.ndarray

    @classmethod
    def of(cls, digests: Sequence[np.ndarray], n_cells: int) -> Sketches:
        """Build a sketch with ``n_cells`` cells for each array of digests."""
        sketches = cls(np.zeros((len(digests), n_cells), _CELL_DTYPE))
        rows = np.repeat(
            np.arange(len(digests)), [len(doc_digests) for doc_digests in digests]
        )
        sketches._add(rows, np.concatenate(digests), np.ones(len(rows), np.int32))
        return sketches

    @classmethod
    def decode(cls, fingerprints: Sequence[str]) -> Sketches:
        """Deserialize fingerprints produced by :meth:`encode`. All must be the same size."""
        cells = np.frombuffer(
            b"".join(map(base64.b64decode, fingerprints)), _CELL_DTYPE
        )
        return cls(cells.reshape(len(fingerprints), -1))

    def encode(self) -> list[str]:
        """Serialize each sketch as a Base64 string."""
        return [base64.b64encode(row.tobytes()).decode() for row in self.cells]

    def changes_to(self, other: Sketches) -> list[tuple | None]:
        """Return each row's removed digests, added digests and similarity, or None if peeling fails."""
        diff = Sketches(self.cells.copy())
        diff.cells["count"] -= other.cells["count"]
        diff.cells["digest"] ^= other.cells["digest"]
        diff.cells["check"] ^= other.cells["check"]
        recovered = [{1: [], -1: []} for _ in self.cells]
        for row, digest, sign in diff._peel():
            recovered[row][sign].append(digest)

        changes = []
        paragraph_counts = (self.cells["count"].sum(axis=1) // BANDS).tolist()
        for digests_by_sign, count, peel_failed in zip(
            recovered, paragraph_counts, diff.cells.view(np.uint8).any(axis=1)
        ):
            removed = sorted(digests_by_sign[1])
            added = sorted(digests_by_sign[-1])
            similarity = (
                (count - len(removed)) / (count + len(added)) if count or added else 1.0
            )
            changes.append(None if peel_failed else (removed, added, similarity))
        return changes

    def _peel(self) -> Iterator[tuple[int, int, int]]:
        """Iteratively remove and yield digests from pure cells; each removal may expose more."""
        n_cells = self.cells.shape[1]
        for _ in range(n_cells):
            n_peeled = 0
            for band in np.split(self.cells, BANDS, axis=1):
                rows, cell_indices = np.nonzero(np.abs(band["count"]) == 1)
                candidates = band[rows, cell_indices]
                is_pure = candidates["check"] == _hash(candidates["digest"], 0).astype(
                    np.uint32
                )
                rows = rows[is_pure]
                digests = candidates["digest"][is_pure]
                signs = candidates["count"][is_pure]
                self._add(rows, digests, -signs)
                n_peeled += len(rows)
                yield from zip(
                    rows.tolist(), digests.view(np.int64).tolist(), signs.tolist()
                )
            if not n_peeled:
                return

    def _add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        n_cells = self.cells.shape[1]
        flat_cells = self.cells.ravel()
        band_width = n_cells // BANDS
        checksums = _hash(digests, 0).astype(np.uint32)
        for band in range(BANDS):
            cell_indices = (
                rows * n_cells
                + band * band_width
                + (_hash(digests, n_cells + band) % band_width).astype(int)
            )
            np.add.at(flat_cells["count"], cell_indices, signs)
            np.bitwise_xor.at(flat_cells["digest"], cell_indices, digests)
            np.bitwise_xor.at(flat_cells["check"], cell_indices, checksums)


def _hash(digests: np.ndarray, salt: int) -> np.ndarray:
    return mix64(mix64(digests + np.uint64(salt + 1)))


def _changes(
    old_digests: list[np.ndarray], old_sketches: Sketches, new_digests: list[np.ndarray]
) -> list[tuple]:
    """Compare pairs of documents, retrying with larger sketches when peeling fails."""
    n_cells = old_sketches.cells.shape[1]
    new_sketches = Sketches.of(new_digests, n_cells)
    fingerprints = new_sketches.encode()
    results = [None] * len(old_digests)
    pending = list(range(len(old_digests)))
    while True:
        for row, change in zip(pending, old_sketches.changes_to(new_sketches)):
            results[row] = change and (fingerprints[row], *change, n_cells)
        if not (pending := [row for row in pending if results[row] is None]):
            return results
        n_cells *= 2
        old_sketches, new_sketches = (
            Sketches.of([batch[row] for row in pending], n_cells)
            for batch in (old_digests, new_digests)
        )
