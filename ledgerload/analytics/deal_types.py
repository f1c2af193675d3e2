"""Impute deal types that are missing from the extract.

The model is naive Bayes over two features: the first word of the deal's name and its log-scale
amount band. Training is a single counting pass. The model is a table that grows with the
vocabulary, so it does not need to fit in one process's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    log10,
    min_by,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from ledgerload.operators.frames import all_not_null, broadcast_if_small
from ledgerload.operators.greatest import get_top_row_per_key
from ledgerload.scratch import materialize

TEST_ONE_IN = 5
BANDS_PER_DECADE = 3
# Prior weight, in deals, for smoothing each type's amount distribution toward the overall one.
SMOOTHING = 10.0

# Out-of-vocabulary token. A first word never contains a space, so it cannot collide.
_WILDCARD_WORD = " "
_FEATURES = ["word", "band"]


def predict_deal_types(deals: DataFrame) -> DataFrame:
    """Return each deal with its ``subset``, original ``deal_type`` and ``predicted_type``.

    One in five labelled deals is held out by id as ``test``. The model is fitted only on the rest,
    marked ``train``. Deals without a type are ``unlabelled``.
    """
    input_columns = deals.columns[: deals.columns.index("deal_sum") + 1]
    subset = (
        when(isnull("deal_type"), "unlabelled")
        .when(col("deal_rk") % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )
    band = floor(log10(F.abs("deal_sum") + 1) * BANDS_PER_DECADE)
    examples = materialize(
        get_top_row_per_key(
            deals.select(*input_columns).filter(all_not_null("deal_rk")), ["deal_rk"]
        ).select(
            "deal_rk",
            subset.alias("subset"),
            "deal_type",
            coalesce(substring_index("deal_name", " ", 1), lit(_WILDCARD_WORD)).alias(
                "word"
            ),
            coalesce(band, lit(-1)).alias("band"),
        )
    )
    training = examples.filter("subset = 'train'")
    counts = materialize(training.groupBy(*_FEATURES, "deal_type").count())
    predictions = materialize(
        _most_likely_types(examples.select(*_FEATURES).distinct(), counts)
    )
    return examples.join(broadcast_if_small(predictions), _FEATURES, "left").drop(
        *_FEATURES
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``test_deals`` and the test set ``accuracy``."""
    is_correct = col("predicted_type").eqNullSafe(col("deal_type"))
    return predictions.filter("subset = 'test'").agg(
        count("*").alias("test_deals"), avg(is_correct.cast("double")).alias("accuracy")
    )


def _most_likely_types(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the type that maximizes P(word, type) * P(band | type) for each word and band."""

    def sum_counts(alias: str, *keys: str) -> DataFrame:
        # Materialize so the joins below can split partitions skewed by a common type or band.
        return materialize(counts.groupBy(*keys).agg(F.sum("count").alias(alias)))

    type_counts = sum_counts("of_type", "deal_type")
    word_counts = sum_counts("of_word", "word", "deal_type").filter(
        col("word") != _WILDCARD_WORD
    )
    unseen = features.join(word_counts, "word", "left_anti").withColumn(
        "cue", lit(_WILDCARD_WORD)
    )
    priors = sum_counts("of_word", "deal_type").withColumn("word", lit(_WILDCARD_WORD))
    word_lookup = word_counts.unionByName(priors).withColumnRenamed("word", "cue")
    candidates = (
        features.join(word_counts, "word", "left_semi")
        .withColumn("cue", col("word"))
        .unionByName(unseen)
        .join(word_lookup, "cue")
        .join(type_counts, "deal_type")
        .join(sum_counts("of_band", "band"), "band", "left")
        .join(sum_counts("of_both", "band", "deal_type"), ["band", "deal_type"], "left")
    )
    band_prior = col("of_band") / counts.agg(F.sum("count")).scalar()
    band_given_type = (zeroifnull("of_both") + SMOOTHING * band_prior) / (
        col("of_type") + SMOOTHING
    )
    # A band unseen in training carries no information about the type.
    likelihood = col("of_word") * coalesce(band_given_type, lit(1.0))
    return candidates.groupBy(*_FEATURES).agg(
        min_by("deal_type", struct(-likelihood, "deal_type")).alias("predicted_type")
    )
