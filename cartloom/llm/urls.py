"""URL filtering with site rules and with association rules mined from labelled URLs.

Each URL is a set of tokens such as ``host:casino`` or ``path:de``. Itemsets that are frequent among blocked URLs are
extended by one token per pass (Apriori) until they reach the confidence threshold, which yields all minimal rules.
Matching uses an inverted index, so a URL is only tested against the rules whose rarest token it contains.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartloom.storage.scratch import materialize

# Host name keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("spam", "phishing", "malware", "warez"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_COUNTS_SCHEMA = pa.schema(
    {"tokens": pa.list_(pa.string()), "support": pa.int64(), "urls": pa.int64()}
)
# A task flushes its partial counts to Spark once it has buffered this many itemsets.
_COUNTS_PER_BATCH = 1 << 16


class SiteRule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """A rule on ``tokens`` (rarest first), with the count (``support``) and share (``confidence``) of blocked matches."""

    tokens: tuple[str, ...]
    support: int
    confidence: float


class InvertedIndex:
    """An index of itemsets, keyed by their first token."""

    def __init__(self, entries: Iterable[Sequence[str]]):
        self._filed = defaultdict(list)
        for index, tokens in enumerate(entries):
            self._filed[tokens[0]].append((index, frozenset(tokens)))

    def within(self, tokens: Collection[str]) -> Iterator[int]:
        """Return the indices of the itemsets that are subsets of ``tokens``."""
        token_set = set(tokens)
        return (
            index
            for token in token_set
            for index, itemset in self._filed.get(token, ())
            if itemset <= token_set
        )


def host() -> Column:
    """Extract the host of ``url``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return F.translate(_extract_url_part(1), _ALPHABET.upper(), _ALPHABET)


def path() -> Column:
    return _extract_url_part(2)


def url_tokens() -> Column:
    """Return the distinct words of a URL's host, path and query, prefixed by component. Numbers are skipped."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}[\p{L}0-9]*"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", _extract_url_part(1)),
            tokenize_part("path", _extract_url_part(2)),
            tokenize_part("query", _extract_url_part(3)),
        )
    )


def match_site_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching site rule, or null. Ties go to the first rule."""
    result = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), host()).endswith(
            f".{rule.host}"
        ) & path().startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        result = result.when(is_match, rule_struct)
    return result


def label_by_lists(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    host_words: Collection[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Label a crawl by distant supervision: return each ``url`` with a ``blocked`` flag from the blocklists."""
    has_blocked_word = F.exists(
        url_tokens(), lambda token: token.isin([f"host:{word}" for word in host_words])
    )
    return pages.select(
        "url",
        (
            has_blocked_word | match_site_rule(site_rules).verdict.eqNullSafe("block")
        ).alias("blocked"),
    )


def mine_rules(
    labelled_urls: DataFrame, min_support: float = 0.001, min_confidence: float = 0.98
) -> list[TokenRule]:
    """Mine all minimal blocking rules from all rows of ``url`` and ``blocked``, ordered by descending confidence.

    A rule's support must be at least ``min_support`` of the labelled rows, and at least two. Null labels are ignored.
    All tokens of a URL are used. An itemset is extended only while it is frequent, contains no rule, and each of its
    tokens excludes an allowed URL that the other tokens match. Any other token could be dropped from a rule without
    losing support or confidence, so tokens that always co-occur are never extended beyond a pair.
    """
    examples = labelled_urls.where("blocked IS NOT NULL").select(
        F.sort_array(url_tokens()).alias("tokens"), F.col("blocked").cast("boolean")
    )
    count_exprs = [F.count_if("blocked").alias("support"), F.count("*").alias("urls")]
    baskets = materialize(examples.groupBy("tokens").agg(*count_exprs), "url-baskets")
    min_count = max(
        math.ceil(min_support * (baskets.agg(F.sum("urls")).first()[0] or 0)), 2
    )
    itemsets = _collect_frequent_itemsets(
        baskets.withColumn("token", F.explode("tokens")).withColumn(
            "tokens", F.array("token")
        ),
        min_count,
    )
    token_sort_keys = {token: (support, token) for (token,), support, _ in itemsets}

    rules, allowed_counts = [], {}
    while itemsets:
        frontier = {}
        for tokens, support, url_count in itemsets:
            if support / url_count >= min_confidence:
                rules.append(
                    TokenRule(
                        tuple(sorted(tokens, key=token_sort_keys.get)),
                        support,
                        support / url_count,
                    )
                )
            elif all(
                url_count - support < allowed_counts[subset]
                for subset in combinations(tokens, len(tokens) - 1)
                if subset
            ):
                frontier[tokens] = url_count - support
        itemsets, allowed_counts = (
            _collect_frequent_itemsets(
                _count_candidate_itemsets(baskets, set(frontier)), min_count
            )
            if frontier
            else []
        ), frontier
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def apply_url_rules(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Add ``host``, ``path``, the site ``rule`` and best ``mined_rule`` matching ``url``, and the ``verdict``.

    Site rules take precedence. Otherwise a URL is blocked if a mined rule matches, and allowed if none does.
    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rows are evaluated independently,
    without a shuffle.
    """
    index = InvertedIndex(rule.tokens for rule in token_rules)
    rule_names = pa.array(
        [" & ".join(sorted(rule.tokens)) for rule in token_rules], pa.string()
    )

    @F.arrow_udf("string")
    def find_best_rule(token_lists: pa.Array) -> pa.Array:
        return rule_names.take(
            pa.array(
                [
                    min(index.within(tokens), default=None)
                    for tokens in token_lists.to_pylist()
                ],
                pa.int32(),
            )
        )

    site_match = match_site_rule(site_rules)
    mined_rule = find_best_rule(url_tokens())
    verdict = F.coalesce(
        site_match.verdict, F.when(mined_rule.isNull(), "allow").otherwise("block")
    )
    outputs = {
        "host": host(),
        "path": path(),
        "rule": site_match.rule,
        "verdict": verdict,
        "mined_rule": mined_rule,
    }
    return pages.withColumns(outputs)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _collect_frequent_itemsets(
    partial_counts: DataFrame, min_count: int
) -> list[tuple[tuple[str, ...], int, int]]:
    """Collect the itemsets found in at least ``min_count`` blocked URLs, with their blocked and total URL counts."""
    totals = partial_counts.groupBy("tokens").agg(
        F.sum("support").alias("support"), F.sum("urls")
    )
    return [
        (tuple(tokens), *counts)
        for tokens, *counts in totals.where(F.col("support") >= min_count).collect()
    ]


def _count_candidate_itemsets(
    baskets: DataFrame, frontier: set[tuple[str, ...]]
) -> DataFrame:
    """Return partial counts of the sorted (k + 1)-itemsets whose k-subsets are all in ``frontier``."""
    size = len(next(iter(frontier)))
    next_tokens = defaultdict(set)
    for tokens in frontier:
        for i, token in enumerate(tokens):
            next_tokens[tokens[:i]].add(token)

    def generate_candidates(token_set: set[str]) -> Iterator[tuple[str, ...]]:
        prefixes = [()]
        for _ in range(size - 1):
            prefixes = [
                (*prefix, token)
                for prefix in prefixes
                for token in next_tokens[prefix] & token_set
            ]
        candidates = (
            prefix + pair
            for prefix in prefixes
            for pair in combinations(sorted(next_tokens[prefix] & token_set), 2)
        )
        return (
            tokens
            for tokens in candidates
            if frontier.issuperset(combinations(tokens, size))
        )

    def to_record_batch(support: Counter, url_counts: Counter) -> pa.RecordBatch:
        return pa.record_batch(
            [
                list(url_counts),
                [support[tokens] for tokens in url_counts],
                list(url_counts.values()),
            ],
            schema=_COUNTS_SCHEMA,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        support, url_counts = Counter(), Counter()
        for basket in (basket for batch in batches for basket in batch.to_pylist()):
            for tokens in generate_candidates(set(basket["tokens"])):
                support[tokens] += basket["support"]
                url_counts[tokens] += basket["urls"]
                if len(url_counts) == _COUNTS_PER_BATCH:
                    yield to_record_batch(support, url_counts)
                    support, url_counts = Counter(), Counter()
        if url_counts:
            yield to_record_batch(support, url_counts)

    return baskets.mapInArrow(count_partition, from_arrow_schema(_COUNTS_SCHEMA))
