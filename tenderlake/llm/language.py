"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.corpus import text_bytes

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 16
SMOOTHING = 0.1
# The matrix is collected and broadcast: 128 MB at most, or 256 languages with the default buckets.
MAX_MATRIX_CELLS = 2**24

_CHARACTERS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class Ngrams:
    """Feature hasher mapping n-grams of up to ``longest`` characters to ``2 ** bucket_bits`` buckets."""

    longest: int = LONGEST_NGRAM
    bucket_bits: int = BUCKET_BITS

    @property
    def buckets(self) -> int:
        return 2**self.bucket_bits

    def sparse_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Yield hashed n-grams as CSR batches: (text index per row, row offsets, buckets).

        A bucket is listed once per occurrence. A long text is split across several rows, which
        must be summed. A text with no letters produces no rows.
        """
        text_indices, chunks, batch_chars = [], [], 0
        for text_index, text in enumerate(map(_normalize_text, texts)):
            for start in range(0, len(text), _CHARACTERS_PER_BATCH):
                width = min(_CHARACTERS_PER_BATCH, len(text) - start) + self.longest - 1
                text_indices.append(text_index)
                chunks.append(text[start : start + width].ljust(width))
                batch_chars += width
                if batch_chars >= _CHARACTERS_PER_BATCH:
                    yield text_indices, *self._hashed(chunks)
                    text_indices, chunks, batch_chars = [], [], 0
        if text_indices:
            yield text_indices, *self._hashed(chunks)

    def _hashed(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams of each chunk and return (row offsets, buckets).

        A chunk's trailing overlap only completes earlier n-grams; no n-gram starts in it.
        """
        overlap = self.longest - 1
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        widths = np.fromiter(map(len, chunks), np.int64) - overlap
        starts = np.arange(widths.sum()) + np.repeat(
            np.arange(len(widths)) * overlap, widths
        )
        buckets = np.empty((len(starts), self.longest), np.intp)
        state = np.ones(len(starts), np.uint32)
        for offset in range(self.longest):
            state = (
                state ^ state >> 15 ^ code_points[offset:].take(starts)
            ) * _HASH_MULTIPLIER
            buckets[:, offset] = state >> (32 - self.bucket_bits)
        return (np.cumsum(widths) - widths) * self.longest, buckets.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: Ngrams


def fit_language_model(
    examples: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = SMOOTHING
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of each full ``text``, labelled by ``lang``.

    Counts are pre-aggregated, so each task emits at most one matrix. Rows with a null language
    or no letters are ignored. Duplicate rows are counted each time.
    """
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_languages = MAX_MATRIX_CELLS // ngrams.buckets
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer buckets")
    languages = list(doc_counts)
    shape = len(languages), ngrams.buckets

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for row, language in zip(counts, languages):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, _, buckets in ngrams.sparse_batches(texts):
                    row += np.bincount(buckets, minlength=ngrams.buckets)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    texts = examples.select("lang", text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "cell long, count long")
    cells, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.full(shape, float(smoothing))
    counts.ravel()[cells.to_numpy()] += sums.to_numpy()
    priors = np.array([*doc_counts.values()], float)
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(probabilities), ngrams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and posterior ``score``.

    Predictions use the full text and no other column. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
    that sorts first. Null and duplicate ids are passed through. Empty input gives an empty result.
    """
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams
    if not languages:
        default_columns = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return docs.select("doc_id").withColumns(default_columns)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.tile(log_priors, (len(batch), 1))
            has_letter = np.zeros(len(batch), bool)
            for text_indices, starts, buckets in ngrams.sparse_batches(batch["text"]):
                sums = [
                    np.add.reduceat(row.take(buckets), starts)
                    for row in log_probs_bc.value
                ]
                np.add.at(scores, text_indices, np.transpose(sums))
                has_letter[text_indices] = True
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            best_indices = np.where(has_letter, scores.argmax(axis=1), len(languages))
            predictions = pa.array([*languages, UNDETERMINED]).take(best_indices)
            columns = [batch["doc_id"], predictions, posterior * has_letter]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _normalize_text(text: pa.BinaryScalar) -> str:
    """Lowercase the text and collapse each run of ASCII non-letters into a single space."""
    cleaned = b" ".join(text.as_py().translate(_ASCII_NON_LETTERS_TO_SPACES).split())
    normalized = unicodedata.normalize("NFC", cleaned.decode(errors="replace")).lower()
    return f" {normalized}" if any(map(str.isalpha, normalized)) else ""
