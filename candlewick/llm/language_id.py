"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct n-grams, up to a maximum length, shared by
two passages, normalised so that self-similarity is 1. It is the inner product of their hashed
presence vectors, so all kernel values come from matrix products. A long text is represented by the
mean of its passage vectors, because as a single passage it would contain nearly every n-gram.

The Nystroem method restricts each language's one-versus-rest regression to a weighted sum of kernel
values against a few landmark texts. The normal equations are aggregated across tasks, and their
size depends only on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import (
    lists_to_matrix,
    limit_arrow_batch_size,
    flatten_strings,
    matrix_to_lists,
    lengths_to_offsets,
    positions_in_runs,
    slice_batches,
)
from candlewick.llm.text import valid_utf8_text
from candlewick.session import pin

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_PASSAGES_PER_BATCH = 32
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class SpectrumKernel:
    """Presence kernel over the n-grams of a text's lowercased UTF-8 bytes."""

    longest_gram: int = 4
    hash_bits: int = 15
    passage_bytes: int = 4_096

    def project(self, texts: pa.Array, directions: np.ndarray) -> np.ndarray:
        """Return the inner product of each text's vector with each column of `directions`."""
        products = np.zeros((len(texts), directions.shape[1]))
        for text_ids, presence, scale in self._passages(texts):
            np.add.at(
                products, text_ids, (presence.astype(np.float32) @ directions) * scale
            )
        return products

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return one column vector per text. Pass the result to `project` to get kernel values."""
        vectors = np.zeros((len(texts), 1 << self.hash_bits), np.float32)
        for text_ids, presence, scale in self._passages(texts):
            for text_id, vector in zip(text_ids, presence * scale):
                vectors[text_id] += vector
        return vectors.T

    def _passages(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split texts evenly into passages and yield batches of (text index, presence, weight)."""
        data, offsets = flatten_strings(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        sizes = np.diff(offsets)
        counts = -(-sizes // self.passage_bytes)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        starts = (
            offsets[text_ids]
            + positions_in_runs(counts) * sizes[text_ids] // counts[text_ids]
        )
        bounds = np.append(starts, len(data))
        for start in range(0, len(text_ids), _PASSAGES_PER_BATCH):
            batch_text_ids = text_ids[start : start + _PASSAGES_PER_BATCH]
            batch_bounds = bounds[start : start + len(batch_text_ids) + 1]
            presence = self._presence(
                _BYTE_NORMALIZATION_TABLE[data[batch_bounds[0] : batch_bounds[-1]]],
                np.diff(batch_bounds),
            )
            norms = np.sqrt([np.count_nonzero(row) for row in presence])
            yield batch_text_ids, presence, 1 / (norms * counts[batch_text_ids])[
                :, None
            ]

    def _presence(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        n_slots = len(lengths) << self.hash_bits
        presence = np.zeros(n_slots + 1, bool)
        row_starts = np.repeat(np.arange(len(lengths)) << self.hash_bits, lengths)
        ends = lengths_to_offsets(lengths)[1:]
        out_of_bounds = np.empty(0, np.int64)
        ngram_hashes = np.zeros(len(symbols), np.uint32)
        for offset in range(self.longest_gram):
            ngram_hashes = (ngram_hashes + np.roll(symbols, -offset)) * _GOLDEN_RATIO
            slots = row_starts + (ngram_hashes >> (32 - self.hash_bits))
            # N-grams that cross a passage boundary go to a sentinel slot, which is discarded.
            slots[out_of_bounds] = n_slots
            presence[slots] = True
            out_of_bounds = np.append(
                out_of_bounds, ends - np.minimum(offset + 1, lengths)
            )
        return presence[:-1].reshape(len(lengths), -1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted one-versus-rest language classifier.

    `weights` has one column per language: the landmark vectors multiplied by their coefficients.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's language and score (the top regression output, clipped to [0, 1])."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.languages and len(valid_rows):
            outputs = self.kernel.project(texts.take(valid_rows), self.weights)
            label_ids[valid_rows] = outputs.argmax(axis=1)
            scores[valid_rows] = outputs.max(axis=1).clip(0, 1)
        return labels.take(label_ids), scores


def fit_language_classifier(
    labelled: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    rows_per_language: int = 2_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Fit on `text` and `lang`, sampling up to `rows_per_language` texts per language by hash.

    `n_landmarks` is split evenly across languages, with at least one each. Rows with no language
    or no letters are ignored, and duplicate texts count once. If no rows remain, the classifier
    has no languages.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    valid_docs = labelled.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER))
    sample = pin(_sample_per_language(valid_docs, rows_per_language))
    language_rows = sample.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not languages:
        return LanguageClassifier(kernel, [], np.empty((0, 0), np.float32))

    # Truncate landmarks to one passage. They only define the basis; fitting uses the full texts.
    landmark_docs = sample.where(F.col("rank") <= max(n_landmarks // len(languages), 1))
    passages = landmark_docs.select(
        F.left("text", F.lit(kernel.passage_bytes))
    ).collect()
    landmarks = pa.array(sorted(text for (text,) in passages))
    vectors = kernel.embed(landmarks)
    sums = _normal_equations(sample, kernel, landmarks, languages)
    gram = sums[:, : len(landmarks)]
    moments = sums[:, len(landmarks) :]
    system = gram + ridge * kernel.project(landmarks, vectors)
    coefficients = np.linalg.lstsq(system, moments, rcond=1e-10)[0]
    return LanguageClassifier(
        kernel, languages, vectors @ coefficients.astype(np.float32)
    )


def _sample_per_language(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Return the distinct texts with the lowest hashes in each language, with their `rank`.

    A log-scale histogram of the hashes gives a cutoff per language, so the number of shuffled
    texts stays close to the requested sample size.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    hashed_docs = docs.withColumns(
        {"draw": text_hash, "level": F.floor(4 * F.log1p(text_hash))}
    )
    level_window = Window.partitionBy("lang").orderBy("level")
    cutoffs = (
        hashed_docs.groupBy("lang", "level")
        .agg(F.count_distinct("draw").alias("n"))
        .withColumn("n_before", F.sum("n").over(level_window) - F.col("n"))
        .where(F.col("n_before") < rows_per_language)
        .groupBy("lang")
        .agg(F.max("level").alias("cut_off"))
        .limit(MAX_LANGUAGES + 1)
    )
    return (
        hashed_docs.join(F.broadcast(cutoffs), "lang")
        .where("level <= cut_off")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= rows_per_language)
        .select("lang", "text", "rank")
    )


def _normal_equations(
    sample: DataFrame, kernel: SpectrumKernel, landmarks: pa.Array, languages: list[str]
) -> np.ndarray:
    """Return `[K'K | K'Y]` for the sample's landmark kernel values `K` and one-hot labels `Y`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectors, sums = None, 0.0
        for batch in slice_batches(batches):
            vectors = kernel.embed(landmarks) if vectors is None else vectors
            kernel_values = kernel.project(batch["text"], vectors)
            labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            sums += kernel_values.T @ np.hstack([kernel_values, labels])
        if vectors is not None:
            yield pa.record_batch(
                {"row": np.arange(len(sums)), "sums": matrix_to_lists(sums)}
            )

    # The sample is bounded, so a fixed partition count is enough. Each task returns one matrix.
    partial = (
        sample.repartitionById(16, "rank")
        .sortWithinPartitions("lang", "rank")
        .mapInArrow(aggregate_partition, "row long, sums array<double>")
        .toArrow()
    )
    total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    np.add.at(
        total,
        partial["row"].to_numpy(),
        lists_to_matrix(partial["sums"].combine_chunks()),
    )
    return total


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1], predicted from the full `text` only.

    Null texts and texts with no letters get `und` and 0, as do all texts if the classifier has no
    languages. Ties are broken alphabetically. Rows are scored independently without a shuffle, so
    ids may be null or duplicated. Existing `lang_pred` and `score` columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            languages, scores = classifier.predict(batch["text"])
            yield pa.StructArray.from_arrays(
                [languages, pa.array(scores)], ["lang_pred", "score"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    prediction = predict(valid_utf8_text())
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`, unchanged.

    If the classifier has no languages it cannot score texts, so every text with a letter is kept.
    """
    if not classifier.languages:
        return docs.where(valid_utf8_text().rlike(_LETTER))
    scored = identify_languages(
        docs.select("text", F.struct("*").alias("row")), classifier
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.where(is_accepted).select("row.*")
