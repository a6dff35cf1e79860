"""URL filtering with hand-written site rules, falling back to mined association rules."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import chain, combinations, product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.snapshot import materialize
from tenderlake.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_URLS = 5
MIN_CONFIDENCE = 0.95
MAX_RULE_TOKENS = 3
CANDIDATE_BATCH_SIZE = 100_000

# FP-growth enumerates every subset of a frequent basket, so split long URLs into several baskets.
_MAX_BASKET_TOKENS = 12
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """An association rule from URL tokens to a verdict.

    ``support`` is the number of matching URLs with this verdict, and ``confidence`` the fraction.
    """

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: int


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and its ``verdict``.

    The longest match applies, with ties broken by rule order. ``rule`` and ``verdict`` are null
    if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    lowercase_host = F.translate(_url_part(1), ascii_uppercase, ascii_lowercase)
    parsed = pages.select(
        "page_id", "url", lowercase_host.alias("host"), _url_part(2).alias("path")
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], token_rules: Sequence[TokenRule]
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``token_rule``.

    Site rules take precedence, followed by the first match in ``token_rules``. URLs that match
    no rule are allowed. Requires no shuffle.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. URLs are never
    truncated. Null and duplicate ids are passed through. Empty input returns an empty result.
    """
    site_verdicts = apply_site_rules(pages, site_rules)
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        [tuple(rule[:2]) for rule in token_rules]
    )
    result_type = pa.struct({"tokens": pa.list_(pa.string()), "verdict": pa.string()})

    @F.arrow_udf("tokens array<string>, verdict string")
    def find_first_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = InvertedIndex([tokens for tokens, _ in rules_bc.value])
        for urls in batches:
            matches = map(index.matches, urls.to_pylist())
            first_matches = [
                rules_bc.value[min(rule_ids)] if rule_ids else None
                for rule_ids in matches
            ]
            yield pa.array(first_matches, result_type)

    fallback_tokens = F.when(F.isnull("verdict"), url_tokens()).otherwise(F.array())
    return site_verdicts.withColumn("mined", find_first_match(fallback_tokens)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " & ").alias("token_rule"),
    )


def mine_token_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_tokens: int = MAX_RULE_TOKENS,
    candidates_at_once: int = CANDIDATE_BATCH_SIZE,
) -> list[TokenRule]:
    """Mine all association rules from (``url``, ``verdict``) rows, by descending confidence.

    FP-growth finds itemsets of up to ``max_tokens`` tokens that co-occur with a verdict in at
    least ``min_support`` of the distinct URLs, and in no fewer than ``MIN_URLS``. Candidates are
    recounted on the full URLs in batches of about ``candidates_at_once``. They become rules if they
    reach ``min_confidence`` and are more confident than every rule on a subset of their tokens.

    The rule count does not grow with the table. It is bounded by the average number of token
    combinations per URL divided by ``min_support``, about 60,000 for URLs of twelve tokens.

    Rows are deduplicated, rows containing a null are ignored, and empty input yields no rules.
    """
    distinct_urls = labelled_urls.select("url", "verdict").dropna().distinct()
    example_id = F.xxhash64("url", "verdict").alias("example")
    examples = materialize(
        distinct_urls.select(example_id, url_tokens().alias("tokens"), "verdict")
    )
    min_count = max(MIN_URLS, math.ceil(min_support * examples.count()))
    if not (token_groups := _group_frequent_tokens(examples, min_count)):
        return []
    candidates = materialize(
        _mine_frequent_itemsets(examples, token_groups, min_count, max_tokens)
    )

    rules = {}
    n_batches = math.ceil(candidates.count() / candidates_at_once)
    for batch_idx in range(n_batches):
        batch = candidates.where(
            F.pmod(F.xxhash64("tokens"), F.lit(n_batches)) == batch_idx
        ).collect()
        for rule in _evaluate_candidates(
            examples, [tuple(row.tokens) for row in batch]
        ):
            if rule.support >= min_count and rule.confidence >= min_confidence:
                rules[rule.tokens] = rule

    def improves_confidence(rule: TokenRule) -> bool:
        subsets = chain(
            *[combinations(rule.tokens, size) for size in range(1, len(rule.tokens))]
        )
        return all(
            rules[subset].confidence < rule.confidence
            for subset in subsets
            if subset in rules
        )

    expanded_rules = [
        rule._replace(tokens=tuple(sorted(tokens)))
        for rule in filter(improves_confidence, rules.values())
        for tokens in product(*map(token_groups.get, rule.tokens))
    ]
    return sorted(
        expanded_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def url_tokens() -> Column:
    """Return the distinct lowercase tokens of ``url``, each prefixed with its URL component."""

    def tokenize_part(part: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(part)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


class InvertedIndex:
    """Map each token to the rules containing it, so a URL is checked only against candidates."""

    def __init__(self, rules: Sequence[Sequence[str]]):
        self._sizes = [len(tokens) for tokens in rules]
        self._postings = defaultdict(list)
        for rule_id, tokens in enumerate(rules):
            for token in tokens:
                self._postings[token].append(rule_id)

    def matches(self, tokens: Sequence[str]) -> list[int]:
        """Return the indices of rules fully contained in ``tokens``, which must be distinct."""
        hit_counts = Counter(
            chain.from_iterable(self._postings.get(token, ()) for token in tokens)
        )
        return [
            rule_id
            for rule_id, count in hit_counts.items()
            if count == self._sizes[rule_id]
        ]


def _group_frequent_tokens(examples: DataFrame, min_count: int) -> dict[str, list[str]]:
    """Find tokens in at least ``min_count`` URLs and group those with identical URL sets.

    Only the first token of each group is mined, so the fixed part of a long URL becomes one item.
    """
    groups = (
        examples.select("example", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("count"), F.bit_xor("example").alias("examples"))
        .where(F.col("count") >= min_count)
        .groupBy("count", "examples")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )
    return {row.tokens[0]: row.tokens for row in groups.collect()}


def _mine_frequent_itemsets(
    examples: DataFrame, items: Collection[str], min_count: int, max_tokens: int
) -> DataFrame:
    """Return sorted ``tokens`` itemsets that share a verdict in at least ``min_count`` baskets."""
    items_bc = examples.sparkSession.sparkContext.broadcast(frozenset(items))

    @F.arrow_udf("array<array<string>>")
    def build_baskets(urls: pa.Array) -> pa.Array:
        frequent_tokens = (
            sorted(items_bc.value.intersection(tokens)) for tokens in urls.to_pylist()
        )
        baskets = [
            _split_into_baskets(tokens, max_tokens) for tokens in frequent_tokens
        ]
        return pa.array(baskets, pa.list_(pa.list_(pa.string())))

    baskets = examples.select(
        F.explode(build_baskets("tokens")).alias("basket"), "verdict"
    )
    baskets = materialize(
        baskets.select(F.array_append("basket", F.col("verdict")).alias("items"))
    )
    n_partitions = shuffle_partitions(examples.sparkSession)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.count(), numPartitions=n_partitions
    )
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    is_candidate = (F.size(tokens) < F.size("items")) & F.size(tokens).between(
        1, max_tokens
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(is_candidate)
        .select(tokens.alias("tokens"))
        .distinct()
    )


def _split_into_baskets(tokens: list[str], max_tokens: int) -> list[list[str]]:
    """Split tokens into small baskets so that any ``max_tokens`` of them co-occur in a basket."""
    chunk_size = max(1, _MAX_BASKET_TOKENS // max_tokens)
    chunks = [
        tokens[start : start + chunk_size]
        for start in range(0, len(tokens), chunk_size)
    ]
    return [
        [*chain(*subset)]
        for subset in combinations(chunks, min(max_tokens, len(chunks)))
    ]


def _evaluate_candidates(
    examples: DataFrame, candidates: list[tuple[str, ...]]
) -> Iterator[TokenRule]:
    """Yield a rule per candidate with the majority verdict of matching URLs (``BLOCK`` on ties)."""
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates)

    @F.arrow_udf("array<int>")
    def find_all_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = InvertedIndex(candidates_bc.value)
        for urls in batches:
            yield pa.array(map(index.matches, urls.to_pylist()), pa.list_(pa.int32()))

    counts = (
        examples.select(
            "verdict", F.explode(find_all_matches("tokens")).alias("number")
        )
        .groupBy("number")
        .agg(*[F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)])
    )
    for candidate_id, n_allowed, n_blocked in counts.collect():
        support, verdict = max((n_allowed, ALLOW), (n_blocked, BLOCK))
        yield TokenRule(
            candidates[candidate_id],
            verdict,
            support / (n_allowed + n_blocked),
            support,
        )


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_PATH_QUERY, group), F.lit(""))
