"""Association rules that predict from an example's tokens whether it is blocked.

FP-growth finds the itemsets that are frequent among blocked examples, and the minimal ones that
meet the confidence threshold over all examples become rules. Rules are stored in an inverted index
keyed by their rarest token, so each example is tested only against likely matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations, product
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    forall,
    transform,
    xxhash64,
)

from pricetrail.llm.literals import nested_literal
from pricetrail.session import materialize

# Co-occurring tokens, ordered by ascending frequency.
Itemset = tuple[str, ...]

_RULE_SCHEMA = "struct<confidence: double, support: bigint, tokens: array<string>>"


@dataclass(frozen=True)
class MinedRule:
    """A rule that blocks examples containing all `tokens`. `support` counts its blocked matches."""

    tokens: Itemset
    support: int = 0
    confidence: float = 0.0


class _LabelCounts(NamedTuple):
    blocked: int
    allowed: int

    @property
    def confidence(self) -> float:
        return self.blocked / (self.blocked + self.allowed)


def mine_minimal_rules(
    examples: DataFrame,
    *,
    min_support: float = 0.01,
    min_examples: int = 5,
    min_confidence: float = 0.95,
    max_tokens: int = 4,
    basket_size: int = 12,
) -> list[MinedRule]:
    """Return all minimal rules of up to `max_tokens` tokens that predict `blocked` from `tokens`.

    A rule must match at least a `min_support` fraction of the blocked examples and at least
    `min_examples` of them. Regardless of row count, the number of frequent itemsets is therefore
    bounded by the mean number of itemsets per blocked example divided by `min_support`. Rules are
    sorted by descending confidence. `examples` is scanned multiple times.

    `basket_size` affects performance only. FP-growth enumerates every subset of a frequent basket,
    so its input is truncated to that many tokens per basket. Itemsets missed through truncation
    are recovered by extending candidates one token at a time.
    """
    num_blocked = examples.where("blocked").count()
    min_count = max(min_support * num_blocked, min_examples, 1)
    token_groups = _frequent_tokens(examples, min_count)
    if not token_groups:
        return []

    frequent_tokens = array_intersect(
        nested_literal(list(token_groups), "array<string>"), "tokens"
    )
    baskets = examples.select(frequent_tokens.alias("tokens"), "blocked")
    truncated = baskets.where("blocked").select(
        F.slice("tokens", 1, basket_size).alias("items")
    )
    itemsets = _fp_growth(
        truncated, (min_count - 0.5) / num_blocked, max_tokens, list(token_groups)
    )
    basket_counts = materialize(baskets.groupBy("tokens", "blocked").count(), "baskets")
    counts = _count_frequent_itemsets(
        _match_itemsets(basket_counts, itemsets), min_count
    )

    if not basket_counts.where(
        col("blocked") & (F.size("tokens") > basket_size)
    ).isEmpty():
        counts |= _count_frequent_itemsets(
            _match_itemsets(basket_counts, [(token,) for token in token_groups]),
            min_count,
        )
        for size in range(1, max_tokens):
            candidates = [
                items
                for items in _split_rules_and_candidates(counts, min_confidence)[1]
                if len(items) == size
            ]
            counts |= _count_frequent_itemsets(
                _extend_itemsets(_match_itemsets(basket_counts, candidates)), min_count
            )

    rules = [
        MinedRule(tokens, counts[items].blocked, counts[items].confidence)
        for items in _split_rules_and_candidates(counts, min_confidence)[0]
        for tokens in product(*[token_groups[token] for token in items])
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def matching_rules(tokens: Column, rules: Iterable[MinedRule]) -> Column:
    """Return the rules whose tokens are a subset of `tokens`, using an inverted index."""
    postings = defaultdict(list)
    for rule in rules:
        postings[rule.tokens[0]].append(asdict(rule))
    index = nested_literal(postings, f"map<string, array<{_RULE_SCHEMA}>>")

    def look_up_rules(row_tokens: Column) -> Column:
        # Filter first: map lookups are linear, `isin` uses a hash set, and most tokens miss.
        indexed_tokens = F.filter(row_tokens, lambda token: token.isin(list(postings)))
        return F.filter(
            flatten(transform(indexed_tokens, lambda token: index[token])),
            lambda rule: forall(
                rule["tokens"], lambda token: array_contains(row_tokens, token)
            ),
        )

    # Bind the tokens to a lambda argument so they are evaluated once rather than once per rule.
    return transform(array(tokens), look_up_rules)[0]


def _frequent_tokens(examples: DataFrame, min_count: float) -> dict[str, list[str]]:
    """Return groups of equivalent frequent tokens, keyed by their first member, rarest first.

    Equivalent tokens occur in exactly the same examples, so only one per group needs to be mined.
    """
    hashed = examples.withColumn("mark", xxhash64("tokens").cast("decimal(38,0)"))
    tokens = hashed.select(explode("tokens").alias("token"), "blocked", "mark")
    counts = tokens.groupBy("token").agg(
        count_if("blocked").alias("support"),
        count("*").alias("examples"),
        F.sum("mark").alias("marks"),
    )
    grouped = counts.where(col("support") >= min_count).groupBy("examples", "marks")
    rows = grouped.agg(array_sort(collect_list("token"))).drop("marks").collect()
    return {group[0]: group for _, group in sorted(rows)}


def _fp_growth(
    baskets: DataFrame, min_support: float, max_tokens: int, token_order: Sequence[str]
) -> list[Itemset]:
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    ranks = {token: rank for rank, token in enumerate(token_order)}
    short_itemsets = itemsets.where(F.size("items") <= max_tokens)
    return [tuple(sorted(row.items, key=ranks.get)) for row in short_itemsets.collect()]


def _match_itemsets(baskets: DataFrame, itemsets: Iterable[Itemset]) -> DataFrame:
    """Explode each basket into one row per matching itemset, stored in the `items` column."""
    matches = matching_rules(col("tokens"), map(MinedRule, itemsets))
    return baskets.withColumn("items", explode(matches["tokens"]))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend `items` by one token, emitting a row for each subsequent token in the basket."""
    suffix = expr(
        "slice(tokens, array_position(tokens, element_at(items, -1)) + 1, size(tokens))"
    )
    exploded = occurrences.select(
        "items", "blocked", "count", explode(suffix).alias("token")
    )
    return exploded.withColumn("items", array_append("items", col("token")))


def _count_frequent_itemsets(
    occurrences: DataFrame, min_count: float
) -> dict[Itemset, _LabelCounts]:
    """Count blocked and allowed examples for each itemset with at least `min_count` support."""
    counts = occurrences.groupBy("items").agg(
        expr("sum(if(blocked, count, 0)) AS support"),
        expr("sum(if(blocked, 0, count))"),
    )
    frequent_rows = counts.where(col("support") >= min_count).collect()
    return {
        tuple(items): _LabelCounts(*label_counts)
        for items, *label_counts in frequent_rows
    }


def _split_rules_and_candidates(
    itemset_counts: Mapping[Itemset, _LabelCounts], min_confidence: float
) -> tuple[set[Itemset], set[Itemset]]:
    """Return the minimal itemsets that meet `min_confidence`, and the candidates for extension.

    An itemset is pruned if one of its tokens excludes no further allowed examples, because that
    token cannot increase confidence.
    """
    rules, candidates = set(), set()
    for items in sorted(itemset_counts, key=len):
        counts = itemset_counts[items]
        subsets = filter(None, combinations(items, len(items) - 1))
        if all(
            subset in candidates and itemset_counts[subset].allowed > counts.allowed
            for subset in subsets
        ):
            (rules if counts.confidence >= min_confidence else candidates).add(items)
    return rules, candidates
