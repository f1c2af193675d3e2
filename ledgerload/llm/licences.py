"""Detect licence notices in documents with a trained paragraph classifier.

The classifier is a multinomial logistic regression on sparse binary word unigrams and bigrams.
It is trained on notices, copies augmented with word dropout, notices appended to corpus paragraphs,
and plain corpus paragraphs as the unknown class. A temperature and a bias for the unknown class are
fitted on held-out examples. A prediction is confirmed only if the paragraph also matches a template
of the predicted family.

The model is applied as SQL expressions, so the scan runs in the JVM and shuffles only its findings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    contains,
    crc32,
    element_at,
    exp,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerload.llm.corpus import Corpus, select_texts
from ledgerload.llm.frames import (
    bounded_sample,
    nested_literal,
    literal_dataframe,
    stored,
    workspace,
)
from ledgerload.llm.licence_notices import UNKNOWN, build_notice_templates
from ledgerload.operators.frames import with_columns_no_pushdown

# Split only on line breaks after a sentence or before a blank line, to keep wrapped lines together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
_WORD_BREAK = r"\P{javaLetterOrDigit}+"

# Unlabelled paragraphs matching this may be notices, so they are not used as negative examples.
_CANDIDATE_PATTERN = r"(?i)licen[sc]|copyright|rights|domain|permission|redistribut|proprietary|gpl|cc.by"

_AUGMENTED_COPIES = 3
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenceModel:
    """A trained classifier. ``weights`` has a row for each n-gram and a column for each family."""

    templates: DataFrame
    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add uncalibrated ``logits`` computed from each row's in-vocabulary ``grams``."""
        # The vocabulary is sorted by descending frequency, so most linear searches exit early.
        vocabulary = nested_literal(self.vocabulary, "array<string>")
        weights = nested_literal(self.weights, "array<array<double>>")

        def add_ngram_weights(logits: Column, ngram: Column) -> Column:
            ngram_weights = element_at(
                weights, array_position(vocabulary, ngram).cast("int")
            )
            return zip_with(logits, ngram_weights, lambda logit, weight: logit + weight)

        intercepts = nested_literal(self.intercepts, "array<double>")
        return with_columns_no_pushdown(
            df, logits=aggregate("grams", intercepts, add_ngram_weights)
        )

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add in-vocabulary ``grams``, predicted ``family`` and ``probability`` per paragraph."""
        df = self.with_logits(_with_ngrams(paragraphs, "paragraph", self.vocabulary))
        calibrated = _calibrate_logits(lit(self.temperature), lit(self.unknown_bias))
        df = with_columns_no_pushdown(df, scores=calibrated)
        df = with_columns_no_pushdown(df, best=array_max("scores"))
        best_position = array_position("scores", col("best")).cast("int")
        return df.select(
            *paragraphs.columns,
            "grams",
            element_at(
                nested_literal(self.families, "array<string>"), best_position
            ).alias("family"),
            (1 / _inverse_softmax_probability(col("scores"), col("best"))).alias(
                "probability"
            ),
        )

    def scan(self, documents: DataFrame, *, min_similarity: float = 0.7) -> DataFrame:
        """Return one row per row of ``documents``, with the licences detected in its paragraphs.

        ``families`` lists the confirmed families. ``family`` and ``probability`` describe the most
        probable one, or are ``unknown`` and null if there is none. ``findings`` lists every
        paragraph classified as a notice, by zero-based index. A finding is ``confirmed`` if the
        paragraph contains a template's key phrase and at least ``min_similarity`` of its n-grams.
        Ties go to the name that sorts last.

        Null and empty texts are ``unknown``, and long texts are not truncated. Null ids and
        duplicate rows are scanned normally. Other columns are not read.
        """
        texts = Corpus.of(documents).texts()
        predictions = self.classify(_split_paragraphs(texts, "key")).filter(
            col("family") != UNKNOWN
        )

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(template["grams"], "grams"))
            has_key_phrase = size(array_except(template["mark"], "grams")) == 0
            similarity = when(
                has_key_phrase, overlap / size(template["grams"])
            ).otherwise(0.0)
            return struct(
                similarity.alias("similarity"), template["template"].alias("template")
            )

        matches = predictions.join(broadcast(self.templates), "family", "left")
        matches = with_columns_no_pushdown(
            matches, nearest=array_max(transform("templates", score_template))
        )
        is_confirmed = col("nearest.similarity") >= min_similarity
        finding = struct(
            col("number").alias("paragraph"),
            "family",
            "probability",
            "nearest.template",
            "nearest.similarity",
            is_confirmed.alias("confirmed"),
        )
        document_findings = matches.groupBy("key").agg(
            F.max(when(is_confirmed, struct("probability", "family"))).alias(
                "likeliest"
            ),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            sort_array(collect_list(finding)).alias("findings"),
        )
        return texts.join(document_findings, "key", "left").select(
            "doc_id",
            coalesce("likeliest.family", lit(UNKNOWN)).alias("family"),
            "likeliest.probability",
            coalesce("families", array()).alias("families"),
            coalesce("findings", array()).alias("findings"),
        )


def train_licence_model(
    documents: DataFrame,
    *,
    more_notices: Iterable[Mapping[str, str]] = (),
    max_paragraphs: int = 3000,
    regularisation: float = 0.0002,
) -> LicenceModel:
    """Train a classifier to separate licence notices from the unlabelled text of ``documents``.

    At most ``max_paragraphs`` paragraphs are sampled, and the sample may be empty.
    ``more_notices`` adds rows in the format returned by
    :func:`~ledgerload.llm.licence_notices.build_notice_templates`.
    """
    notice_rows = [
        {**row, "number": index}
        for index, row in enumerate([*build_notice_templates(), *more_notices])
    ]
    families = list(dict.fromkeys([UNKNOWN, *(row["family"] for row in notice_rows)]))
    schema = "number: int, family: string, mark: string, template: string"
    notices = literal_dataframe(documents.sparkSession, notice_rows, schema)

    with_phrase_ngrams = (
        _with_ngrams(notices, "mark").drop("mark").withColumnRenamed("grams", "mark")
    )
    by_family = _with_ngrams(with_phrase_ngrams, "template").groupBy("family")
    templates = stored(
        by_family.agg(
            collect_list(struct("template", "mark", "grams")).alias("templates")
        )
    )
    ngrams = templates.select(array_distinct(flatten("templates.grams")).alias("grams"))
    vocabulary = sorted({ngram for row in ngrams.collect() for ngram in row.grams})

    label = array_position(nested_literal(families, "array<string>"), col("family")) - 1
    is_held_out = ~col("intact") & (pmod(xxhash64("paragraph"), lit(4)) == 0)
    paragraphs = _build_training_examples(
        notices, len(notice_rows), documents, max_paragraphs
    )
    examples = _with_ngrams(paragraphs, "paragraph", vocabulary)
    examples = examples.select(
        label.alias("label"), "grams", is_held_out.alias("held_out")
    )
    with workspace() as store:
        # The dataset is small, and one sorted partition makes the fit reproducible on any cluster.
        examples = store(examples.repartition(1).sortWithinPartitions("label", "grams"))
        training = examples.filter("NOT held_out")
        vectorizer = CountVectorizer(
            inputCol="grams", outputCol="features", binary=True
        ).fit(training)
        regression = LogisticRegression(
            family="multinomial",
            regParam=regularisation,
            standardization=False,
            maxIter=40,
        ).fit(vectorizer.transform(training))
        model = LicenceModel(
            templates,
            families,
            vectorizer.vocabulary,
            regression.coefficientMatrix.toArray().T.round(3).tolist(),
            regression.interceptVector.toArray().round(3).tolist(),
        )
        temperature, bias = _fit_calibration(
            model.with_logits(examples.filter("held_out"))
        )
    return replace(model, temperature=temperature, unknown_bias=bias)


def _split_paragraphs(texts: DataFrame, *columns: str) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK))
    return texts.select(*columns, paragraphs.alias("number", "paragraph"))


def _with_ngrams(
    df: DataFrame, column: str, vocabulary: Sequence[str] = ()
) -> DataFrame:
    """Add distinct unigrams and bigrams as ``grams``, restricted to ``vocabulary`` if given."""
    text = F.replace(lower(coalesce(column, lit(""))), lit("licence"), lit("license"))
    df = with_columns_no_pushdown(df, words=split(text, _WORD_BREAK))
    # No SQL escaping is needed: quotes and backslashes are delimiters, so no n-gram contains them.
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    predicate = (
        f"gram IN ({vocabulary_sql})"
        if vocabulary
        else "gram != '' AND gram = trim(gram)"
    )
    bigrams = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    ngrams = expr(
        f"array_distinct(filter(concat(words, {bigrams}), gram -> {predicate}))"
    )
    return with_columns_no_pushdown(df, grams=ngrams).drop("words")


def _build_training_examples(
    notices: DataFrame, num_notices: int, documents: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Build labelled training paragraphs. ``intact`` flags the original, unaugmented notices."""
    copy_index = col("copy")

    def should_keep_word(word: Column, position: Column) -> Column:
        is_sampled = pmod(xxhash64("number", copy_index, position), lit(4)) > 0
        in_key_phrase = contains(lower("mark"), lower(btrim(word, lit(".,;"))))
        return (copy_index == 0) | is_sampled | in_key_phrase

    augmented_text = array_join(F.filter(split("template", " "), should_keep_word), " ")
    copies = notices.withColumn(
        "copy", explode(sequence(lit(0), lit(_AUGMENTED_COPIES)))
    )
    copies = copies.select(
        "family", augmented_text.alias("paragraph"), (copy_index == 0).alias("intact")
    )

    sample = bounded_sample(select_texts(documents), max_paragraphs // 10, "doc_id")
    paragraphs = _split_paragraphs(sample).filter(
        ~col("paragraph").rlike(_CANDIDATE_PATTERN)
    )
    paragraphs = paragraphs.orderBy(F.hash("paragraph")).limit(max_paragraphs)
    # About a third of the paragraphs hash to a valid notice number and have that notice appended.
    keyed_paragraphs = paragraphs.withColumn(
        "number", pmod(crc32("paragraph"), lit(3 * num_notices))
    )
    corpus_examples = keyed_paragraphs.join(
        broadcast(notices), "number", "left"
    ).select(
        coalesce("family", lit(UNKNOWN)).alias("family"),
        concat_ws(" ", "paragraph", "template").alias("paragraph"),
        lit(False).alias("intact"),
    )
    return copies.unionByName(corpus_examples)


def _calibrate_logits(temperature: Column, unknown_bias: Column) -> Column:
    return transform(
        "logits",
        lambda logit, i: logit / temperature
        + when(i == 0, unknown_bias).otherwise(0.0),
    )


def _inverse_softmax_probability(scores: Column, target_score: Column) -> Column:
    """Return the reciprocal of the softmax probability of ``target_score``."""
    return aggregate(
        scores, lit(0.0), lambda acc, score: acc + exp(score - target_score)
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class bias that minimise log loss."""
    grid = [
        {"temperature": t, "bias": b} for t in _TEMPERATURES for b in _UNKNOWN_BIASES
    ]
    params = inline(
        nested_literal(grid, "array<struct<temperature: double, bias: double>>")
    )
    trials = held_out.select("label", "logits", params)
    trials = with_columns_no_pushdown(
        trials, scores=_calibrate_logits(col("temperature"), col("bias"))
    )
    loss = log(
        _inverse_softmax_probability(
            col("scores"), get("scores", col("label").cast("int"))
        )
    )
    losses = (
        trials.groupBy("temperature", "bias").agg(F.sum(loss).alias("loss")).collect()
    )
    return min((row.loss, row.temperature, row.bias) for row in losses)[1:]
