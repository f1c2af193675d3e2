"""Allow or block URLs by the longest matching rule, falling back to gradient-boosted trees.

Features come from the URL string alone: lengths, depth, digit ratio, entropy, parameter count, and
the block rate of labelled URLs with the same affixes. The trees are trained with MLlib and
evaluated as one SQL expression. Inference needs no shuffle as long as the statistics are small.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerload.llm.frames import (
    bounded_sample,
    nested_literal,
    measured,
    stored,
    workspace,
)
from ledgerload.operators.frames import with_columns_no_pushdown
from ledgerload.session import configure

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_AFFIXES = ("top_domain", "domain", "subdomain", "folder", "extension")
_PRIOR_URL_COUNT = 5

# Hostname keywords of gambling, adult, pharmacy, lending, piracy and advertising sites.
SPAM_WORDS = """
    bets betting casino jackpot poker slots adult escort porn xxx pharmacy pills viagra loans payday
    torrent warez ads adserver spam tracker
""".split()


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. If the URL is null or has no
    ``://``, host and path are empty. The longest matching rule wins, and block rules win ties.
    ``rule`` and ``verdict`` are null if no rule matches.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = _with_host_and_path(pages.select("page_id", url.alias("url")))
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumn("winner", best_match).select(
        *parsed_df.columns, "winner.*"
    )


def generate_weak_labels(
    pages: DataFrame, rules: Iterable[UrlRule], spam_words: Iterable[str] = SPAM_WORDS
) -> DataFrame:
    """Return each page's ``url`` and a heuristic ``verdict``, for training without manual labels.

    A matching rule sets the label. Otherwise hosts with a spam word are blocked and the rest are
    allowed. Training on rules alone would teach the model to block anything they don't allow.
    """
    is_spam = arrays_overlap(
        split("host", "[^a-z]+"), nested_literal(list(spam_words), "array<string>")
    )
    fallback_verdict = when(is_spam, BLOCK).otherwise(ALLOW)
    return apply_rules(pages, rules).select(
        "url", coalesce("verdict", fallback_verdict).alias("verdict")
    )


@dataclass(frozen=True)
class UrlModel:
    """Trained trees as a SQL expression for the block log-odds, with their affix statistics."""

    statistics: DataFrame
    block_rate: float
    log_odds: str

    def judge(self, pages: DataFrame, rules: Iterable[UrlRule] = ()) -> DataFrame:
        """Return the rows of :func:`apply_rules` with a ``block_probability`` and a ``verdict``.

        If no rule matches, a URL is blocked when its probability exceeds 0.5. Null URLs are treated
        as empty, and long URLs are not truncated. Null ids and duplicate rows are classified like
        any others. Other columns are not read.
        """
        rule_results = apply_rules(pages, rules)
        df = _with_features(rule_results, self.statistics, self.block_rate)
        df = df.select(
            *rule_results.columns,
            (1 / (1 + exp(-expr(self.log_odds)))).alias("block_probability"),
        )
        prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
        return df.withColumn("verdict", coalesce("verdict", prediction))


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_urls: int = 20_000,
    num_trees: int = 15,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Train a model that predicts ``verdict`` from ``url``.

    Affix statistics are computed over all distinct URLs. The trees are fitted on at most
    ``max_urls`` URLs, sampled from one half of them. That sample is excluded from the statistics
    during fitting to prevent target leakage, so the trees learn how well the statistics generalize.

    Rows with a null URL or an unknown verdict are ignored. A URL with both verdicts is labelled as
    blocked. If the sample has only one class, the model predicts the smoothed overall block rate.
    """
    configure(labelled_df.sparkSession)
    valid_df = labelled_df.filter(isnotnull("url") & col("verdict").isin(ALLOW, BLOCK))
    urls = valid_df.groupBy("url").agg(
        F.max((col("verdict") == BLOCK).cast("int")).alias("label")
    )
    in_train_split = pmod(crc32("url"), lit(2)) == 0
    with workspace() as store:
        urls = _with_host_and_path(store(urls))
        block_rate = urls.agg(
            (zeroifnull(F.sum("label")) + 1) / (F.count("*") + 2)
        ).first()[0]
        counts = stored(_count_affixes(urls))
        statistics = measured(counts)

        sample = store(bounded_sample(urls.filter(in_train_split), max_urls, "url"))
        out_of_sample_counts = measured(
            store(_get_out_of_sample_counts(counts, sample))
        )
        train_df = _with_features(sample, out_of_sample_counts, block_rate).select(
            "url", "label", "features"
        )
        # The sample is small, and one sorted partition makes the fit reproducible on any cluster.
        train_df = store(
            train_df.repartition(1).sortWithinPartitions("url").drop("url")
        )
        if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
            return UrlModel(
                statistics, block_rate, f"ln({block_rate / (1 - block_rate)}D)"
            )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=learning_rate, seed=0
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )

    # MLlib's raw margin is half the log-odds, so double the tree weights.
    terms = (
        f"{2 * weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    )
    return UrlModel(statistics, block_rate, " + ".join(terms))


def build_lexical_features() -> dict[str, Column]:
    """Build named feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(F.length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(F.length(host), lit(1)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _char_entropy(url),
        "host_entropy": _char_entropy(host),
        "parameters": count_matches(query, "[^&]+"),
    }


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path})


def _char_entropy(text: Column) -> Column:
    """Compute character entropy in bits. Sorting groups equal characters into countable runs."""
    sorted_chars = array_join(sort_array(split(text, "")), "")
    runs = regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0)
    counts = transform(runs, lambda run: F.length(run))
    weighted_log_sum = aggregate(
        counts, lit(0.0), lambda acc, count: acc + count * log2(count)
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_log_sum / length


def _hash_affixes() -> Column:
    """Hash the host's last one, two and three labels, the first folder and the file extension."""
    values = [substring_index("host", ".", -num_labels) for num_labels in (1, 2, 3)]
    values += [
        regexp_extract("path", pattern, 0) for pattern in ("^/[^/]*/", r"\.[^./]*+$")
    ]
    named_values = zip(_AFFIXES, values, strict=True)
    return array(*(xxhash64(lit(name), value) for name, value in named_values))


def _count_affixes(urls: DataFrame) -> DataFrame:
    affixes = urls.select("label", explode(_hash_affixes()).alias("affix"))
    return affixes.groupBy("affix").agg(
        F.count("*").alias("urls"), F.sum("label").alias("blocks")
    )


def _get_out_of_sample_counts(counts: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the counts for each affix in the sample, excluding the sample's own URLs."""
    sample_counts = _count_affixes(sample).toDF("affix", "own_urls", "own_blocks")
    return counts.join(broadcast(sample_counts), "affix").selectExpr(
        "affix", "urls - own_urls AS urls", "blocks - own_blocks AS blocks"
    )


def _with_features(
    df: DataFrame, statistics: DataFrame, block_rate: float
) -> DataFrame:
    features = list(build_lexical_features().values())
    df = with_columns_no_pushdown(df, affixes=_hash_affixes())
    for index, name in enumerate(_AFFIXES):
        affix_stats = statistics.toDF(name, f"{name}_urls", f"{name}_blocks")
        df = df.join(affix_stats, col("affixes")[index] == col(name), "left")
        url_count = zeroifnull(f"{name}_urls")
        block_count = zeroifnull(f"{name}_blocks")
        features += [
            url_count,
            (block_count + _PRIOR_URL_COUNT * block_rate)
            / (url_count + _PRIOR_URL_COUNT),
        ]
    return with_columns_no_pushdown(
        df, features=array(*(value.cast("double") for value in features))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert MLlib's preorder listing of a tree's nodes to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"({line.removeprefix('Predict: ')}D)"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
