"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed byte n-grams. A text is
assigned the language whose codeword is closest to the classifier margins, which tolerates a few bit errors. Distance
is the logistic loss, weighted by each bit's reliability for each language (Escalera et al., 2010).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.llm import arrays, letters
from cartloom.llm.frames import valid_utf8_text
from cartloom.operators.ranking import top_n_with_rank
from cartloom.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
HASH_BITS = 16
NGRAM_BYTES = (2, 3, 4)
# Train on snippets of 12 to 192 bytes so that the classifiers also handle short texts.
SNIPPET_BYTES = (12, 192)
SNIPPETS_PER_STEP = 256
LEARNING_RATE = 0.5
BATCH_BYTES = 1 << 20
CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (+1/-1) and ``reliability`` have one row per language; ``weights`` has one per n-gram hash."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities via a softmax of the negative weighted loss."""
        bit_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        loss = sum(
            np.logaddexp(0, -sign * margins)
            @ (bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        exp_scores = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, or the best-separated of 200 random codes for more."""
    if n_languages <= 5:
        splits = [
            (1, *bits) for bits in product((-1, 1), repeat=max(n_languages - 1, 0))
        ]
        return np.array(splits[:-1] or splits).T
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(6 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit(
    examples: DataFrame,
    docs_per_language: int = 2000,
    n_learners: int = 4,
    steps: int = 200,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a hash-based sample of at most ``docs_per_language`` texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. The sample is partitioned
    across ``n_learners`` tasks, each of which runs ``steps`` AdaGrad steps, and their weights are averaged.
    """
    labelled = examples.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    distinct_counts = (
        labelled.where(has_letter)
        .groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
    )
    counts = dict(distinct_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    names = F.lit(list(counts))
    fractions = F.lit([2 * docs_per_language / count for count in counts.values()])
    fractions = F.map_from_arrays(
        names.cast("array<string>"), fractions.cast("array<double>")
    )
    candidates = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / (1 << 32)
    )
    candidates = (
        candidates.where(F.col("draw") < fractions[F.col("lang")])
        .where(has_letter)
        .distinct()
    )
    ranked = top_n_with_rank(
        candidates, docs_per_language, [F.col("draw"), F.col("text")], ["lang"]
    )
    sample = materialize(
        ranked.select("lang", "rk", valid_utf8_text().alias("text")), "language-sample"
    )

    languages = tuple(
        sorted(row.lang for row in sample.where("rk = 1").select("lang").collect())
    )
    code = codewords(len(languages))
    model = LanguageModel(
        languages,
        code,
        np.zeros((1 << HASH_BITS, code.shape[1]), np.float32),
        np.ones(code.shape),
    )
    if not languages:
        return model
    # Replicate the first text of each language to all learners so that every learner sees every language.
    learner_ids = F.when(
        F.col("rk") == 1, F.sequence(F.lit(0), F.lit(n_learners - 1))
    ).otherwise(F.array(F.col("rk") % n_learners))
    shards = (
        sample.withColumn("learner", F.explode(learner_ids))
        .repartitionById(n_learners, "learner")
        .groupBy("learner")
    )

    def average_over_shards(func: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
        def process_shard(share: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "learner": share["learner"][:1],
                    "values": [func(share).astype(np.float32).tobytes()],
                }
            )

        results = shards.applyInArrow(
            process_shard, "learner int, values binary"
        ).collect()
        return np.mean(
            [np.frombuffer(values, np.float32) for _, values in sorted(results)], axis=0
        )

    model = replace(
        model,
        weights=average_over_shards(partial(_train, model=model, steps=steps)).reshape(
            model.weights.shape
        ),
    )
    return replace(
        model,
        reliability=average_over_shards(partial(_bit_accuracy, model=model)).reshape(
            code.shape
        ),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous`` (top-two gap below ``min_score_gap``).

    Predictions use the full ``text`` and no other input, so duplicate rows get the same result. Ties are broken
    by language name. Null texts and texts without letters are labelled ``und`` with score 0 and marked ambiguous,
    as are all texts if the model had no training data. Does not trigger a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_texts(texts, BATCH_BYTES)
        probs = model.decode(
            np.vstack(
                [
                    _compute_margins(model.weights, *_byte_windows(texts[chunk]))
                    for chunk in chunks
                ]
            )
        )
        can_classify = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        ranked = np.sort(
            np.pad(probs * can_classify[:, None], ((0, 0), (1, 0))), axis=1
        )
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            np.where(can_classify, probs.argmax(axis=1) + 1, 0)
        )
        fields = {
            "lang_pred": labels,
            "score": ranked[:, -1],
            "ambiguous": ranked[:, -1] - ranked[:, -2] < min_score_gap,
        }
        return pa.record_batch(fields).to_struct_array()

    prediction = predict_language(valid_utf8_text())
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 4-byte sliding windows over the normalised texts, truncated at each text's end, and the text offsets."""
    data, offsets = letters.normalize_texts(texts)
    keep_mask = data != letters.SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    windows = arrays.sliding_windows(data[keep_mask], "<u4").copy()
    offsets = arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    for bytes_left in (3, 2, 1):
        windows[np.maximum(offsets[1:] - bytes_left, offsets[:-1])] &= (
            1 << 8 * bytes_left
        ) - 1
    return windows, offsets


def _hash_ngrams(windows: np.ndarray) -> Iterator[np.ndarray]:
    for length in NGRAM_BYTES:
        ngrams = (windows & np.uint32((1 << 8 * length) - 1)) + np.uint32(length)
        yield (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


def _length_scale_factors(offsets: np.ndarray) -> np.ndarray:
    """Scale margins by sqrt(length), capped at snippet size to avoid overconfidence on long mixed-language texts."""
    lengths = np.diff(offsets)[:, None]
    return np.sqrt(np.minimum(lengths, SNIPPET_BYTES[1])) / lengths


def _compute_margins(
    weights: np.ndarray, windows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    totals = np.zeros((len(offsets) - 1, weights.shape[1]))
    for start in range(0, len(windows), CHUNK_BYTES):
        chunk = windows[start : start + CHUNK_BYTES]
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, start + len(chunk))
        scores = sum(weights.take(hashes, axis=0) for hashes in _hash_ngrams(chunk))
        totals[first:end] += np.add.reduceat(
            scores, np.maximum(offsets[first:end] - start, 0), dtype=np.float64
        )
    return totals * _length_scale_factors(offsets)


def _sample_snippets(
    share: pa.Table, model: LanguageModel, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of random snippets as (windows, offsets, language indices), sampling languages uniformly."""
    share = share.sort_by([("lang", "ascending"), ("rk", "ascending")])
    windows, offsets = _byte_windows(share["text"].combine_chunks())
    labels = pc.index_in(share["lang"], pa.array(model.languages)).to_numpy()
    sizes = np.diff(offsets)
    sample_weights = np.sqrt(sizes) / np.bincount(labels, np.sqrt(sizes))[labels]
    rng = np.random.default_rng([steps, share["learner"][0].as_py()])
    for _ in range(steps):
        doc_indices = rng.choice(
            len(share), SNIPPETS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        lengths = np.minimum(
            np.exp(rng.uniform(*np.log(SNIPPET_BYTES), len(doc_indices))).astype(int),
            sizes[doc_indices],
        )
        starts = offsets[doc_indices] + rng.integers(sizes[doc_indices] - lengths + 1)
        yield windows[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(
            lengths
        ), labels[doc_indices]


def _train(share: pa.Table, model: LanguageModel, steps: int) -> np.ndarray:
    weights = model.weights.copy()
    grad_sq_sum = np.full(model.weights.shape, 0.01)
    for windows, offsets, labels in _sample_snippets(share, model, steps):
        targets = model.codewords[labels]
        residuals = (
            targets
            * np.exp(
                -np.logaddexp(0, targets * _compute_margins(weights, windows, offsets))
            )
            * _length_scale_factors(offsets)
        )
        feature_ids, inverse = np.unique(
            np.concatenate(list(_hash_ngrams(windows))), return_inverse=True
        )
        snippet_indices = np.tile(arrays.parent_indices(offsets), len(NGRAM_BYTES))
        gradient = np.stack(
            [
                np.bincount(inverse, residual[snippet_indices])
                for residual in residuals.T
            ],
            axis=1,
        )
        grad_sq_sum[feature_ids] += gradient**2
        weights[feature_ids] += (
            LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[feature_ids])
        )
    return weights


def _bit_accuracy(share: pa.Table, model: LanguageModel) -> np.ndarray:
    correct = np.ones(model.codewords.shape)
    total = np.full((len(model.languages), 1), 2.0)
    for windows, offsets, labels in _sample_snippets(
        share, model, 4 + len(model.languages)
    ):
        np.add.at(
            correct,
            labels,
            _compute_margins(model.weights, windows, offsets) * model.codewords[labels]
            > 0,
        )
        np.add.at(total, labels, 1)
    return correct / total
