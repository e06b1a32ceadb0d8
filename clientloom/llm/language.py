"""Nearest-centroid language identification, with multiple centroids per language.

Each text is encoded as a unit TF-IDF vector of hashed character n-grams. Each language has several
centroids, since a single one would average out its registers and spellings. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clientloom.llm.batches import flatten_list_array, to_list_array
from clientloom.llm.centroids import spherical_kmeans
from clientloom.operators.sizes import ensure_parallelism

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
# The model is broadcast and takes 64 KB per centroid.
MAX_CENTROIDS = 2048

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _NgramCounter:
    """Counts hashed n-grams of lowercased letters, collapsing each run of non-letters to a space."""

    def __init__(self):
        self._folded = np.zeros(0, np.uint32)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        if (required_size := int(code_points.max()) + 1) > len(self._folded):
            new_chars = map(chr, range(len(self._folded), required_size))
            folded = "".join(
                char.lower()[0] if char.isalpha() else " " for char in new_chars
            )
            self._folded = np.concatenate([self._folded, _code_points(folded)])
        return self._folded.take(code_points)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and their counts. Both are empty for text without letters."""
        chars = self._fold(_code_points(f" {text or ''} "))
        is_letter = chars != _SPACE
        chars = chars[np.append(is_letter[:-1] | is_letter[1:], True)]
        hashes, ngrams = chars * _HASH_MULTIPLIER, []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + chars[length - 1 :]
            ) * _HASH_MULTIPLIER
            ngrams += [hashes] * (length in NGRAM_LENGTHS)
        counts = np.bincount(np.concatenate(ngrams) >> (32 - FEATURE_BITS))
        features = np.flatnonzero(counts > 0)
        return features, counts[features]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the features' L2-normalized TF-IDF weights. The square root dampens repetition."""
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with one centroid per column, plus each centroid's language and score calibration.

    A short text is a noisy sample of its language, so it lies further from the centroid. With n
    n-grams, its expected cosine similarity is 1 / sqrt(1 + ``noise`` / n), capped at ``typical``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: np.ndarray
    noise: np.ndarray

    def _classify(
        self, features: np.ndarray, counts: np.ndarray, tolerance: float
    ) -> tuple:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _tf_idf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        best = cosines.argmax()
        expected = min(
            self.typical[best], (1 + self.noise[best] / counts.sum()) ** -0.5
        )
        score = min(float(cosines[best]), 1.0)
        return self.languages[best], score, bool(score < tolerance * expected)

    def prediction(self, docs: DataFrame, tolerance: float = 0.5) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``rejected`` for each ``text``.

        The score is the cosine similarity to the nearest centroid, with ties broken by language
        name. A text is rejected if its score is below ``tolerance`` times the expected score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_ngrams = _NgramCounter()
            classify = LanguageModel(**broadcast_model.value)._classify
            for texts in batches:
                rows = [
                    classify(*count_ngrams(text.as_py()), tolerance) for text in texts
                ]
                yield pa.array(rows, _PREDICTION_TYPE)

        return predict(docs["text"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per feature and per language, ignoring any without letters."""
    count_ngrams = _NgramCounter()
    docs_per_feature = np.zeros(FEATURES, np.int64)
    docs_per_language = {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"].to_pylist()):
            features, _ = count_ngrams(text.as_py())
            docs_per_feature[features] += 1
            docs_per_language[language] = docs_per_language.get(language, 0) + bool(
                len(features)
            )
    seen = np.flatnonzero(docs_per_feature)
    features = pa.array([*seen.tolist(), *[None] * len(docs_per_language)], pa.int32())
    languages = pa.array([*[None] * len(seen), *docs_per_language], pa.string())
    doc_counts = pa.array(
        [*docs_per_feature[seen].tolist(), *docs_per_language.values()], pa.int64()
    )
    yield pa.record_batch({"feature": features, "lang": languages, "docs": doc_counts})


def _sample_per_language(
    labelled: DataFrame, docs_per_language: dict[str, int], max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows per language, downsampling before any text is shuffled."""
    fractions = [
        min(1.0, 1.25 * max_rows / n_docs) for n_docs in docs_per_language.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(docs_per_language)), F.lit(fractions))[
        F.col("lang")
    ]
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    )
    sampled = labelled.withColumn("draw", sample_key).where(F.col("draw") < fraction)
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("place", row_number).where(F.col("place") <= max_rows)


def _leave_one_out_cosines(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute each vector's leave-one-out similarity to its centroid, as a proxy for unseen text."""
    similarities = (vectors @ centroids.T).astype(np.float64)
    clusters = similarities.argmax(axis=1)
    cosines = similarities.max(axis=1)
    # A centroid is the sum of its members divided by the sum of their cosine similarities to it.
    norm = np.bincount(clusters, cosines)[clusters]
    leave_one_out_norm = np.sqrt(np.maximum(norm**2 - 2 * norm * cosines + 1, 1))
    return np.clip((norm * cosines - 1) / leave_one_out_norm, 0.01, 1)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the labelled rows (``doc_id``, ``text``, ``lang``) that contain letters.

    Document frequencies are counted over all such rows. Each language's centroids are fitted on a
    seeded sample of at most ``sample_per_language`` untruncated texts. If there are no such rows,
    the model has no languages and rejects every text as undetermined.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    partial_counts = ensure_parallelism(labelled, "doc_id").mapInArrow(
        _count_document_frequencies, "feature int, lang string, docs long"
    )
    totals = (
        partial_counts.groupBy("feature", "lang")
        .agg(F.sum("docs").alias("docs"))
        .where("docs > 0")
    )
    totals = totals.limit(FEATURES + MAX_CENTROIDS + 1).toArrow()
    docs_per_language = {
        row["lang"]: row["docs"]
        for row in totals.drop("feature").drop_null().to_pylist()
    }
    if len(docs_per_language) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"There are too many languages for {MAX_CENTROIDS} centroids")
    docs_per_feature = np.zeros(FEATURES)
    features = totals.drop("lang").drop_null()
    docs_per_feature[features["feature"].to_numpy()] = features["docs"].to_numpy()
    idf = (
        1 + np.log((1 + sum(docs_per_language.values())) / (1 + docs_per_feature))
    ).astype(np.float32)
    if not docs_per_language:
        return LanguageModel(idf, np.zeros((FEATURES, 0)), [], np.zeros(0), np.zeros(0))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        count_ngrams, lengths = _NgramCounter(), []
        vectors = np.zeros((len(sample), FEATURES), np.float32)
        for row_index in pc.sort_indices(sample["place"]).to_pylist():
            features, counts = count_ngrams(sample["text"][row_index].as_py())
            if len(features):
                vectors[len(lengths), features] = _tf_idf(features, counts, idf)
                lengths.append(counts.sum())
        vectors = vectors[: len(lengths)]
        centroids = spherical_kmeans(vectors, centroids_per_language, seed)
        cosines = _leave_one_out_cosines(vectors, centroids)
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "centroids": to_list_array(
                    centroids.ravel(), np.array([0, centroids.size])
                ),
                "typical": [float(np.median(cosines))],
                "noise": [float(np.median(lengths * (cosines**-2 - 1)))],
            }
        )

    with_letters = labelled.where(F.col("text").rlike(r"\p{L}"))
    by_language = _sample_per_language(
        with_letters, docs_per_language, sample_per_language, seed
    ).groupBy("lang")
    output_schema = "lang string, centroids array<float>, typical double, noise double"
    fitted = (
        by_language.applyInArrow(fit_centroids, output_schema).toArrow().sort_by("lang")
    )
    centroids = flatten_list_array(fitted["centroids"]).reshape(-1, FEATURES)
    centroid_counts = pc.list_value_length(fitted["centroids"]).to_numpy() // FEATURES
    languages, typical, noise = (
        np.repeat(fitted[name].to_numpy(), centroid_counts)
        for name in ("lang", "typical", "noise")
    )
    return LanguageModel(idf, centroids.T.copy(), languages.tolist(), typical, noise)


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Classify each ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    - A null text or one without letters is labelled ``und``, scores 0, and is rejected.
    - Any other text is read in full and assigned a trained language, even if it is rejected.
    - Each input row yields one row, including duplicates and null ids. Large inputs need no shuffle.
    """
    df = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    predictions = df.select(
        "doc_id", model.prediction(df, tolerance).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def in_known_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, preserving all columns."""
    df = ensure_parallelism(docs, "doc_id")
    return df.where(~model.prediction(df, tolerance)["rejected"])
