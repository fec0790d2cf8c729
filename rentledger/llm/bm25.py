"""A BM25 inverted index over one shard, using the indexed documents as queries."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentledger.llm.arrays import (
    to_binary_array,
    segment_offsets,
    segment_ids,
    run_starts,
    segment_sums,
)
from rentledger.llm.chunks import Chunks
from rentledger.llm.texts import hash_strings

K1 = 1.2
B = 0.75
_PUNCTUATION = "!\"'(),.:;?[]"
_TERMS_PER_HASHING = 4096
_DENSE_SHARE = 1 / 10
_MAX_SUMMED_ROWS = 3072
_ROWS_PER_PRODUCT = 160
# Impacts quantized to this step sum exactly, so identical texts tie regardless of a matrix product's summation order.
_IMPACT_STEP = 2.0**-36


@dataclass(frozen=True)
class Postings:
    """The distinct terms of each document, stored as indices into the sorted 64-bit term ``hashes``.

    Terms are lowercased words with surrounding punctuation stripped. Postings are sorted by document and term hash,
    so a document's term order does not depend on the other documents in the batch.
    """

    hashes: np.ndarray
    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts and count their term frequencies."""
        chunks = Chunks.of(
            texts, lambda data, _: (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
        )
        hashes, terms = _hash_terms(pc.ascii_ltrim_whitespace(chunks.distinct))
        doc_ids, term_ids, frequencies = ([np.zeros(0, np.int32)] for _ in range(3))
        lengths = np.zeros(len(texts), np.int64)
        term_bits = len(hashes).bit_length()
        for batch, codes in chunks.in_slices():
            batch_terms = terms.take(codes)
            counts = chunks.counts[batch]
            lengths[batch] = segment_sums(batch_terms >= 0, counts)
            # int32 sorts about twice as fast as int64.
            dtype = np.int32 if len(counts) << term_bits < 1 << 31 else np.int64
            pairs = np.sort(
                (segment_ids(counts).astype(dtype) << term_bits | batch_terms)[
                    batch_terms >= 0
                ]
            )
            starts = np.flatnonzero(run_starts(pairs))
            frequencies.append(np.diff(starts, append=len(pairs)).astype(np.int32))
            pairs = pairs[starts]
            doc_ids.append((pairs >> term_bits) + batch.start)
            term_ids.append(pairs & (1 << term_bits) - 1)
        doc_ids, term_ids = (
            np.concatenate(parts, dtype=np.int64) for parts in (doc_ids, term_ids)
        )
        return cls(hashes, doc_ids, term_ids, np.concatenate(frequencies), lengths)

    def impacts(self, idf: np.ndarray, avg_doc_length: float) -> np.ndarray:
        """Compute each posting's contribution to the BM25 score, given the IDF of each posting's term."""
        length_norm = K1 * (1 - B + B * self.lengths / max(avg_doc_length, 1))
        return (
            idf
            * self.frequency
            * (K1 + 1)
            / (self.frequency + length_norm[self.document])
        )


def rarity(holders: np.ndarray, documents: int) -> np.ndarray:
    """Compute the IDF of terms from their document frequencies (``holders``) and the corpus size (``documents``)."""
    return np.log((documents + 1) / (holders.astype(float) + 0.5))


class Bm25Index:
    """A BM25 index with optional corpus-wide ``idf`` (one value per posting) and ``avg_doc_length``.

    If ``idf`` is omitted, both statistics are computed from ``texts``.
    """

    def __init__(
        self, texts: pa.Array, idf: np.ndarray | None = None, avg_doc_length: float = 0
    ):
        postings = Postings.of(texts)
        term_ids = postings.term
        self._holders = np.bincount(postings.term)
        if idf is None:
            idf = rarity(self._holders, len(texts))[term_ids]
            avg_doc_length = postings.lengths.mean()
        impacts = (
            np.rint(postings.impacts(idf, avg_doc_length) / _IMPACT_STEP) * _IMPACT_STEP
        )
        self._size = len(texts)
        self._number = np.min_scalar_type(len(texts))

        # For frequent terms, a dense row with one entry per document is faster to sum than a posting list.
        is_dense = self._holders > _DENSE_SHARE * len(texts)
        dense_idx = np.flatnonzero(is_dense[term_ids])
        self._own_rows = (np.cumsum(is_dense) - 1)[term_ids[dense_idx]]
        doc_ids = postings.document[dense_idx]
        self._rows = np.zeros((is_dense.sum(), len(texts)))
        self._rows[self._own_rows, doc_ids] = impacts[dense_idx]
        self._row_borders = segment_offsets(
            np.bincount(doc_ids, minlength=len(texts))
        ).tolist()
        self._summed = []
        if len(texts) <= _MAX_SUMMED_ROWS:
            # Precompute one row of dense-term scores per query document with batched matrix products.
            has_term = np.zeros((len(texts), len(self._rows)), bool)
            has_term[doc_ids, self._own_rows] = True
            for start in range(0, len(texts), _ROWS_PER_PRODUCT):
                self._summed.extend(
                    has_term[start : start + _ROWS_PER_PRODUCT].astype(float)
                    @ self._rows
                )

        # Skip terms that occur in only one document, since they cannot match any other.
        sparse_idx = np.flatnonzero(((self._holders > 1) & ~is_dense)[term_ids])
        sparse_terms = term_ids[sparse_idx]
        self._own_terms = pa.array(sparse_terms)
        self._term_borders = segment_offsets(
            np.bincount(postings.document[sparse_idx], minlength=len(texts))
        ).tolist()
        term_order = np.sort(sparse_terms << 32 | sparse_idx) & 0xFFFFFFFF
        sizes = np.bincount(sparse_terms)
        # Pack each posting list into one binary value so queries can copy it in bulk.
        self._documents = to_binary_array(
            postings.document.astype(self._number)[term_order], sizes
        )
        self._impacts = to_binary_array(impacts[term_order], sizes)

    def scores(self, query_doc: int) -> np.ndarray:
        """Score the other documents using all terms of ``query_doc`` as the query."""
        rows = self._own_rows[
            self._row_borders[query_doc] : self._row_borders[query_doc + 1]
        ]
        terms = self._own_terms[
            self._term_borders[query_doc] : self._term_borders[query_doc + 1]
        ]
        doc_ids = _gather_term_values(self._documents, terms, self._number)
        impacts = _gather_term_values(self._impacts, terms, np.float64)
        dense_scores = (
            self._summed[query_doc] if self._summed else self._rows[rows].sum(axis=0)
        )
        return dense_scores + np.bincount(doc_ids, impacts, self._size)


def _hash_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct term hashes and each word's index into them (-1 for empty words)."""
    non_empty = pc.binary_length(words).to_numpy() > 0
    terms = pc.utf8_trim(pc.utf8_lower(words.filter(non_empty)), _PUNCTUATION)
    hashes = [
        hash_strings(terms.slice(i, _TERMS_PER_HASHING))
        for i in range(0, len(terms) + 1, _TERMS_PER_HASHING)
    ]
    term_ids = np.full(len(words), -1, np.int32)
    hashes, term_ids[non_empty] = np.unique(np.concatenate(hashes), return_inverse=True)
    return hashes, term_ids


def _gather_term_values(
    values_by_term: pa.Array, terms: pa.Array, dtype: type
) -> np.ndarray:
    """Gather the packed values of the given terms into one flat array of ``dtype``."""
    selected = values_by_term.take(terms)
    return np.frombuffer(
        selected.buffers()[2] or b"", np.uint8, selected.total_values_length
    ).view(dtype)
