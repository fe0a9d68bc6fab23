"""Detect licence statements with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on unigrams and bigrams of licence vocabulary. Its weights
are embedded in the query as a literal, so scanning is one Spark SQL projection with no shuffle or Python UDF.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    exp,
    explode,
    from_json,
    get,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillstar.llm import licence_notices
from tillstar.llm.columns import carried
from tillstar.llm.licence_notices import STOP_WORDS, UNKNOWN
from tillstar.sources.scratch import scratch_scope, stage

# A paragraph ends at a blank line, or at a line break that follows the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

# Paragraphs that match none of these keywords are used as negative examples.
_LICENCE_CUES = r"(?i)licen[cs]|copyright|rights|permi(ssion|tted)|public domain|creative commons|\bcc[ 0-]|[gm]pl|bsd|apache"

# Spark looks up keys in a map literal by linear scan, so the weights are hashed into this many small maps.
_WEIGHT_MAPS = 512

_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
_UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier. Weight vectors and ``intercepts`` are in ``families`` order, with ``unknown`` first."""

    families: Sequence[str]
    words: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    templates: Mapping[str, Sequence[str]]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        buckets = [{} for _ in range(_WEIGHT_MAPS)]
        for ngram, weights in self.weights.items():
            buckets[crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = weights
        weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")
        weight_vectors = transform(
            ngrams,
            lambda ngram: try_element_at(
                weight_table[(F.crc32(ngram) % _WEIGHT_MAPS).cast("int")], ngram
            ),
        )
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return aggregate(
            array_compact(weight_vectors),
            intercepts,
            lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
        )

    def template_similarity(self, family: Column, ngrams: Column) -> Column:
        """Return the highest fraction of a template's n-grams found in ``ngrams``, across the family's templates."""
        templates_by_family = _nested_literal(
            self.templates, "map<string, array<string>>"
        )
        template_ngrams = transform(
            transform(try_element_at(templates_by_family, family), _words),
            _unigrams_and_bigrams,
        )
        scores = transform(
            template_ngrams,
            lambda template: try_divide(
                size(array_intersect(template, ngrams)), size(template)
            ),
        )
        return coalesce(array_max(scores), lit(0.0))


def build_training_paragraphs(
    docs: DataFrame,
    sample_documents: int = 200,
    max_negatives: int = 2000,
    n_variants: int = 4,
) -> DataFrame:
    """Build labelled rows (paragraph, family) for an unlabelled corpus.

    Each built-in example is augmented with ``n_variants`` - 1 copies that randomly drop about 10% of its words.
    Up to ``max_negatives`` paragraphs without licence keywords, sampled from about ``sample_documents``
    documents, are added as ``unknown``.
    """
    notices = _nested_literal(
        licence_notices.build_notice_examples(), "array<array<string>>"
    )
    notices = docs.sparkSession.range(0, n_variants, 1, 1).select(
        "id", posexplode(notices).alias("number", "notice")
    )
    retained_words = F.filter(
        split(col("notice")[1], " "),
        lambda _, index: (col("id") == 0)
        | (pmod(xxhash64("id", "number", index), lit(10)) > 0),
    )
    sampled_docs = docs.where(
        pmod(xxhash64("doc_id"), lit(max(1, docs.count() // sample_documents))) == 0
    )
    negatives = sampled_docs.select(
        explode(split("text", _PARAGRAPH_BREAK)).alias("paragraph")
    )
    negatives = (
        negatives.where(~col("paragraph").rlike(_LICENCE_CUES))
        .orderBy(xxhash64("paragraph"))
        .limit(max_negatives)
    )
    notices = notices.select(
        array_join(retained_words, " ").alias("paragraph"),
        col("notice")[0].alias("family"),
    )
    return notices.union(negatives.withColumn("family", lit(UNKNOWN)))


def train_licence_model(
    labelled_paragraphs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 20_000,
    max_features: int = 5000,
) -> LicenceModel:
    """Fit on at most ``max_examples`` rows (paragraph, family), with negative examples labelled ``unknown``.

    Rows with a null are skipped. 20% of the examples are held out to select the temperature and the unknown-class
    bias that minimize log loss. At most ``max_features`` unigrams and bigrams are used.
    """
    with scratch_scope(labelled_paragraphs.sparkSession):
        shuffled = (
            labelled_paragraphs.select("family", "paragraph")
            .dropna()
            .orderBy(xxhash64("paragraph"), "family")
        )
        sample = shuffled.limit(max_examples).select(
            "family", _words(col("paragraph")).alias("words")
        )
        sample = stage(sample.withColumn("serial", monotonically_increasing_id()))
        positives = sample.where(col("family") != UNKNOWN).coalesce(1)
        families = [
            UNKNOWN,
            *sorted(
                row.family for row in positives.select("family").distinct().collect()
            ),
        ]
        if len(families) == 1:
            raise ValueError("no example names a licence family")
        word_counts = (
            positives.select(explode("words").alias("word"))
            .where(~col("word").isin(*STOP_WORDS))
            .groupBy("word")
            .count()
        )
        vocabulary = [
            row.word
            for row in word_counts.orderBy(desc("count"), "word").take(max_features)
        ]

        examples = (
            sample.coalesce(1)
            .withColumn("known", _known(col("words"), vocabulary))
            .select(
                (array_position(lit(families), col("family")) - 1)
                .cast("int")
                .alias("label"),
                _unigrams_and_bigrams(col("known")).alias("grams"),
                (col("serial") % 5 == 4).alias("held_out"),
            )
        )
        weights, intercepts = _fit_classifier(
            examples.where("NOT held_out"), len(families), max_features
        )
        model = LicenceModel(
            families,
            vocabulary,
            weights,
            intercepts,
            templates or licence_notices.templates(),
        )
        return _calibrate_model(model, examples.where("held_out"))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Classify every paragraph of ``text`` and add these columns, replacing any with the same names:

    ``notices``   paragraphs assigned a family with at least ``min_probability``: the zero-based index, family,
                  probability, template similarity, and whether it is confirmed (similarity >= ``min_similarity``)
    ``families``  the distinct confirmed families, sorted
    ``licence``   the family of the most probable confirmed notice (last in sort order on a tie), or ``unknown``

    A paragraph with no in-vocabulary words is unknown. Null and empty texts have no notices. Rows are scored
    independently and ids are ignored, so duplicate rows get the same result. Empty input returns no rows.
    """

    def add_fields(structs: Column, **fields: Callable[[Column], Column]) -> Column:
        for name, value_fn in fields.items():
            structs = transform(structs, _with_field(name, value_fn))
        return structs

    paragraphs = transform(
        split(coalesce("text", lit("")), _PARAGRAPH_BREAK),
        lambda text, index: F.struct(
            index.alias("paragraph"), _words(text).alias("words")
        ),
    )
    paragraphs = add_fields(paragraphs, known=lambda p: _known(p["words"], model.words))
    families = lit(list(model.families))
    classified = add_fields(
        F.filter(paragraphs, lambda p: size(p["known"]) > 0),
        logits=lambda p: model.logits(_unigrams_and_bigrams(p["known"])),
        odds=lambda p: _unnormalized_probabilities(
            p["logits"], lit(model.temperature), lit(model.unknown_bias)
        ),
        family=lambda p: element_at(
            families, array_position(p["odds"], array_max(p["odds"])).cast("int")
        ),
        probability=lambda p: array_max(p["odds"]) / _array_sum(p["odds"]),
    )
    candidates = add_fields(
        F.filter(
            classified,
            lambda p: (p["family"] != UNKNOWN) & (p["probability"] >= min_probability),
        ),
        grams=lambda p: _unigrams_and_bigrams(p["words"]),
        similarity=lambda p: model.template_similarity(p["family"], p["grams"]),
        confirmed=lambda p: p["similarity"] >= min_similarity,
    )
    notices = transform(
        candidates, lambda p: p.dropFields("words", "known", "logits", "odds", "grams")
    )

    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    best_notice = array_max(
        transform(
            confirmed,
            lambda n: F.struct(
                n["probability"].alias("p"), n["family"].alias("family")
            ),
        )
    )
    return docs.select(
        carried(docs, None, ["notices", "families", "licence"]),
        notices.alias("notices"),
    ).select(
        "carried.*",
        "notices",
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        coalesce(best_notice["family"], lit(UNKNOWN)).alias("licence"),
    )


def _fit_classifier(
    examples: DataFrame, n_classes: int, max_features: int
) -> tuple[dict[str, list[float]], list[float]]:
    vectorizer = CountVectorizer(
        inputCol="grams",
        outputCol="features",
        vocabSize=max_features,
        minDF=2,
        binary=True,
    )
    vectorizer = vectorizer.fit(examples)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = regression.fit(
        vectorizer.transform(examples).withMetadata("label", label_metadata)
    )
    weights = model.coefficientMatrix.toArray().T.round(3).tolist()
    return (
        dict(zip(vectorizer.vocabulary, weights)),
        model.interceptVector.toArray().round(3).tolist(),
    )


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    trials = (
        held_out.select("label", model.logits(col("grams")).alias("logits"))
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("unknown_bias", explode(lit(list(_UNKNOWN_BIASES))))
        .withColumn(
            "odds",
            _unnormalized_probabilities(
                col("logits"), col("temperature"), col("unknown_bias")
            ),
        )
    )
    loss = avg(-log(get("odds", col("label")) / _array_sum(col("odds")) + 1e-12)).alias(
        "loss"
    )
    best = (
        trials.groupBy("temperature", "unknown_bias")
        .agg(loss)
        .orderBy("loss", "temperature", "unknown_bias")
        .first()
    )
    return (
        replace(model, temperature=best.temperature, unknown_bias=best.unknown_bias)
        if best
        else model
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses once through constant folding."""
    return from_json(lit(json.dumps(value)), schema)


def _with_field(
    name: str, value_fn: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    return lambda struct: struct.withField(name, value_fn(struct))


def _words(text: Column) -> Column:
    return array_remove(
        split(
            F.replace(lower(text), lit("licence"), lit("license")), r"[^\p{L}\p{N}]+"
        ),
        "",
    )


def _known(words: Column, vocabulary: Sequence[str]) -> Column:
    """Drop out-of-vocabulary words so that names, years and other variable text do not break up bigrams."""
    return F.filter(words, lambda word: word.isin(list(vocabulary)))


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    return array_union(
        words,
        transform(
            words, lambda word, index: concat_ws(" ", word, get(words, index + 1))
        ),
    )


def _unnormalized_probabilities(
    logits: Column, temperature: Column, unknown_bias: Column
) -> Column:
    """Return the softmax numerators, which are proportional to the calibrated probabilities."""
    return transform(
        logits,
        lambda logit, index: exp(
            (logit - array_max(logits)) / temperature
            + when(index == 0, unknown_bias).otherwise(0)
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
