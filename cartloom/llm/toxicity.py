"""Toxicity scoring for documents, based on the pattern grammar in ``transducers``.

A lexicon maps each word to a token class. Sentences containing a hostile word are scored by the grammar, and a
logistic regression converts the sum and density of those scores to a probability. The built-in lexicon is English;
training on labelled documents adds insults and insult stems in any language and fits the regression coefficients.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm import arrays, letters
from cartloom.llm.frames import valid_utf8_text
from cartloom.llm.shingles import shingle_hashes
from cartloom.llm.transducers import (
    HOSTILE_SYMBOLS,
    Symbol,
    Transducer,
    build_toxicity_grammar,
)
from cartloom.operators.joins import union_by_name
from cartloom.storage.scratch import materialize

# Built-in words for each token class.
LEXICON = {
    Symbol.INSULT: """asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak idiot
        idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag slut stupid trash ugly useless
        vermin whore worthless""",
    Symbol.CURSE: "bullshit fuck fucked fuckin fucking goddamn shit shitty stfu",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch rape shoot slap stab strangle torture",
    Symbol.INTENT: "deserve deserves go going gonna i'll must shall should wanna want we'll will",
    Symbol.TARGET: "he's her him she's them they're u ur y'all you you're your yours",
    Symbol.SELF: "urself yourself yourselves",
    Symbol.NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not wasn't won't",
    Symbol.REPORT: "accused alleged called calls claimed claims quoted reported said says shouted testified told wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", ; but",
    Symbol.STOP: ". ! ?",
}
PUNCTUATION = '",;.!?'
# Normalize typographic quotes to ASCII and treat a line break as the end of a sentence.
PUNCTUATION_REPLACEMENTS = {"’": "'", "“": '"', "”": '"', "«": '"', "»": '"', "\n": "."}

STEM_LETTERS = range(4, 9)
MAX_CANDIDATES = 5000
MIN_RATE_RATIO = 10
MIN_LOG_LIKELIHOOD = 12
VOTES_PER_DOCUMENT = 2
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Learned model parameters. ``insults`` maps terms to severities, where ``stem*`` is a prefix match.
    ``curve`` holds the intercept and the coefficients for the sum and density of a text's sentence scores.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: Sequence[float] = (-3.0, 2.0, 2.0)


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``numbers`` indexes into ``vocabulary``, and ``bounds`` holds per-text offsets."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def score(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``n_clauses``, its hostile sentence count.

    The score depends only on the text, so duplicates score the same. Null, empty and harmless texts all get the
    minimum score. Defaults to the built-in lexicon and coefficients if no model is given. Requires no shuffle.
    """
    model = model or ToxicityModel()
    features = _toxicity_features(model)
    intercept, sum_coef, density_coef = model.curve
    logit = intercept + sum_coef * features["sum"] + density_coef * features["density"]
    return docs.withColumns(
        {"score": 1 / (1 + F.exp(-logit)), "n_clauses": features["n_clauses"]}
    )


def fit(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 5000
) -> ToxicityModel:
    """Train on at most ``docs_per_class`` documents per value of ``labels.toxic``, sampled by ``doc_id`` hash.

    Null labels are ignored. Exact and most near duplicates are removed within each class, so that their harmless
    words are not learned as insults. Returns the built-in model if either class has no examples.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    labels_by_class = (
        doc_labels.where(F.col("toxic") == value) for value in (True, False)
    )
    sampled_labels = union_by_name(
        df.orderBy(F.xxhash64("doc_id")).limit(docs_per_class) for df in labels_by_class
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("toxic", _min_shingle_hash().alias("family")).agg(
        F.min("text").alias("text")
    )
    sample = materialize(deduplicated.drop("family"), "toxic-sample")

    candidates = _find_candidate_terms(sample)
    votes = sample.where("toxic").mapInArrow(
        partial(_vote_for_terms, terms=list(candidates)), "term string"
    )
    selected_terms = votes.groupBy("term").count().where("count > 1").collect()
    model = ToxicityModel(
        {term: candidates[term] for term, _ in sorted(selected_terms)}
    )

    examples = sample.select("toxic", _toxicity_features(model).alias("found")).select(
        "toxic", "found.sum", "found.density"
    )
    examples = np.array(sorted(examples.collect()), float).reshape(-1, 3)
    if len(set(examples[:, 0])) < 2:
        return ToxicityModel()
    prior = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return replace(
        model,
        curve=_fit_logistic_regression(
            examples[:, 1:], examples[:, 0], prior, np.array(model.curve)
        ),
    )


def _min_shingle_hash() -> Column:
    """Return the MinHash of the three-word shingles of ``text``, which near duplicates are likely to share."""

    @F.arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
        for chunk in arrays.chunk_texts(texts, BATCH_BYTES):
            hashes, offsets = shingle_hashes(texts[chunk], 3)
            np.minimum.at(min_hashes[chunk], arrays.parent_indices(offsets), hashes)
        return pa.array(min_hashes.view(np.int64))

    return compute_minhash("text")


def _tokenize(texts: pa.Array) -> _Tokens:
    raw_bytes = arrays.unpack_binary(texts)[0].tobytes()
    for char, replacement in PUNCTUATION_REPLACEMENTS.items():
        if char.encode()[0] in raw_bytes:
            texts = pc.replace_substring(texts, char, replacement)
    data, offsets = letters.normalize_texts(texts, PUNCTUATION + "'")
    is_letter = data >= ord("a")
    apostrophes = np.flatnonzero(data == ord("'"))
    is_letter[apostrophes] = is_letter[apostrophes - 1] & is_letter[apostrophes + 1]
    in_token = is_letter | (data != letters.SPACE) & (data != ord("'"))
    is_start = in_token.copy()
    is_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    tokens = pc.dictionary_encode(
        arrays.pack_binary(
            data[in_token], np.flatnonzero(np.append(is_start[in_token], True))
        )
    )
    token_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return _Tokens(
        tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy(), token_offsets
    )


def _lookup_term_indices(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or ``len(terms)`` if none matches."""
    stem_lengths = {len(term) - 1 for term in terms if term.endswith("*")}
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in stem_lengths
    )
    term_array = pa.array(terms, pa.string())
    return np.min(
        [
            pc.index_in(form, term_array).fill_null(len(terms)).to_numpy()
            for form in (words, *stems)
        ],
        axis=0,
    )


def _toxicity_features(model: ToxicityModel) -> Column:
    """Return a struct of the hostile sentence count and the log-scaled total score and score per 100 tokens."""
    entries = {
        word: (int(symbol), 1.0)
        for symbol, words in LEXICON.items()
        for word in words.split()
    }
    entries |= {
        term: (int(Symbol.INSULT), weight)
        for term, weight in model.insults.items()
        if term not in entries
    }
    match = partial(_match_sentences, entries=entries, grammar=build_toxicity_grammar())

    @F.arrow_udf("n_clauses bigint, sum double, density double")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [match(texts[chunk]) for chunk in arrays.chunk_texts(texts, BATCH_BYTES)]
        )

    return extract_features(valid_utf8_text())


def _match_sentences(
    texts: pa.Array, entries: Mapping[str, tuple[int, float]], grammar: Transducer
) -> pa.Array:
    vocabulary, token_ids, offsets = _tokenize(texts)
    classes, severities = map(np.array, zip(*entries.values(), (int(Symbol.WORD), 0.0)))
    entry_indices = _lookup_term_indices(vocabulary, list(entries))[token_ids]
    symbols = classes.astype(np.int8)[entry_indices]

    is_start = np.append(True, symbols == Symbol.STOP)
    is_start[offsets] = True
    sentence_starts = np.flatnonzero(is_start)
    hostile_indices = np.unique(
        np.searchsorted(
            sentence_starts, np.flatnonzero(np.isin(symbols, HOSTILE_SYMBOLS)), "right"
        )
        - 1
    )
    scores = [
        grammar.score(
            symbols[start:end].tolist(), severities[entry_indices[start:end]].tolist()
        )
        for start, end in zip(
            sentence_starts[hostile_indices], sentence_starts[hostile_indices + 1]
        )
    ]
    doc_indices = (
        np.searchsorted(offsets, sentence_starts[hostile_indices], "right") - 1
    )
    total_scores = np.bincount(doc_indices, scores, len(texts))
    fields = {
        "n_clauses": np.bincount(doc_indices, minlength=len(texts)),
        "sum": np.log1p(total_scores),
        # Smooth the token count so that one mild match in a very short text does not inflate the density.
        "density": np.log1p(100 * total_scores / (np.diff(offsets) + 50)),
    }
    return pa.record_batch(fields).to_struct_array()


def _distinct_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield each chunk of documents with its vocabulary and distinct ``doc_index << 32 | token_id`` pairs."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], BATCH_BYTES):
            vocabulary, token_ids, offsets = _tokenize(batch["text"][chunk])
            pairs = np.sort(
                arrays.parent_indices(offsets).astype(np.int64) << 32 | token_ids
            )
            yield batch[chunk], vocabulary, pairs[arrays.run_offsets(pairs)[:-1]]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, vocabulary, pairs in _distinct_words(batches):
        token_ids, is_toxic = (
            pairs & 0xFFFFFFFF,
            docs["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32],
        )
        hits, misses = (
            np.bincount(token_ids[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"word": vocabulary, "hits": hits, "misses": misses})


def _find_candidate_terms(sample: DataFrame) -> dict[str, float]:
    """Return severities for words and stems overrepresented in toxic documents, by descending log-likelihood."""
    sum_exprs = [F.sum(name).alias(name) for name in ("hits", "misses")]
    partial_counts = sample.mapInArrow(
        _count_words, "word string, hits bigint, misses bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(*sum_exprs), "word-counts"
    )
    total_hits, total_misses = word_counts.agg(*sum_exprs).first()
    if not (total_hits and total_misses):
        return {}
    stems = (
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LETTERS
    )
    word_forms = word_counts.withColumn(
        "term", F.explode(F.array("word", *stems))
    ).where("term IS NOT NULL")

    hits = F.col("hits")
    misses = F.col("misses") + 0.5
    base_rate = total_hits / (total_hits + total_misses)
    rate = hits / (hits + misses)
    log_likelihood = hits * F.log(rate / base_rate) + misses * F.log(
        (1 - rate) / (1 - base_rate)
    )
    ratio = (hits / total_hits) / (misses / total_misses)
    terms = (
        word_forms.groupBy("term")
        .agg(*sum_exprs)
        .where((ratio >= MIN_RATE_RATIO) & (log_likelihood >= MIN_LOG_LIKELIHOOD))
    )
    top_terms = terms.orderBy(
        log_likelihood.desc(), F.length("term").desc(), "term"
    ).limit(MAX_CANDIDATES)
    return dict(top_terms.select("term", ratio / (ratio + MIN_RATE_RATIO)).collect())


def _vote_for_terms(
    batches: Iterable[pa.RecordBatch], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each toxic document's top-ranked candidates, so terms that only co-occur with them get no votes."""
    for _, vocabulary, pairs in _distinct_words(batches):
        term_indices = _lookup_term_indices(vocabulary, terms)[pairs & 0xFFFFFFFF]
        matches = np.unique(
            (pairs >> 32 << 32 | term_indices)[term_indices < len(terms)]
        )
        doc_offsets = arrays.run_offsets(matches >> 32)
        votes = matches[
            arrays.concat_ranges(
                doc_offsets[:-1], np.minimum(np.diff(doc_offsets), VOTES_PER_DOCUMENT)
            )
        ]
        yield pa.record_batch(
            {"term": pa.array(terms, pa.string()).take(votes & 0xFFFFFFFF)}
        )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: float, default_coefs: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``default_coefs``, with classes reweighted to ``prior``."""
    inputs = np.column_stack([np.ones(len(features)), features])
    sample_weights = np.where(
        labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    # Using an upper bound on the Hessian keeps steps from overshooting, even when the classes are separable.
    inv_hessian_bound = np.linalg.inv(
        inputs.T * sample_weights @ inputs / 4 + np.eye(len(default_coefs))
    )
    coefs = default_coefs.copy()
    for _ in range(1000):
        residuals = labels - np.exp(-np.logaddexp(0, -inputs @ coefs))
        coefs += inv_hessian_bound @ (
            inputs.T @ (sample_weights * residuals) - (coefs - default_coefs)
        )
    return tuple(coefs.tolist())
