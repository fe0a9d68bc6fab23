"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillstar.llm.byte_cnn import (
    Architecture,
    ByteCNN,
    TrainingSchedule,
    split_into_windows,
)
from tillstar.llm.ragged import Ragged
from tillstar.llm.tasks import Columns, annotate
from tillstar.operators.lookup import lookup_join
from tillstar.sources.scratch import stage

# The ISO 639 code for a language that cannot be determined.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages in class order. ``network`` is None if there are no languages."""

    languages: Sequence[str]
    network: ByteCNN | None

    def shares(self, texts: Ragged) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its windows."""
        windows, text_indices = split_into_windows(
            texts, self.network.architecture.window, overlap=self.network.reach - 1
        )
        probability_sums = np.add.reduceat(
            self.network.predict(windows),
            np.searchsorted(text_indices, np.arange(len(texts))),
            dtype=float,
        )
        return probability_sums / probability_sums.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    excerpt_chars: int = 512,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Fit the network on a bounded sample of rows (doc_id, text, lang) with a label and at least one letter.

    The sample takes an ``excerpt_chars``-character excerpt from about ``documents_per_language`` documents per
    language, up to ``max_documents`` in total. Sampling is hash-based, so the model does not depend on
    partitioning. The default network and schedule suit a handful of languages; increase filters and steps for more.
    """
    rows = labelled_docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), "text", xxhash64("doc_id").alias("draw")
    )
    sampling_intervals = stage(
        rows.groupBy("lang").agg(
            ceil(count("*") / documents_per_language).alias("every")
        )
    )
    sampled_docs = lookup_join(rows, sampling_intervals, ["lang"]).where(
        (pmod(xxhash64("draw"), "every") == 0) & _has_letter()
    )
    start = (
        pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))).cast("int")
        + 1
    )
    excerpts = sampled_docs.select(
        "draw",
        "lang",
        substring("text", start, excerpt_chars).cast("binary").alias("text"),
    )
    sample = excerpts.orderBy(*excerpts.columns).take(max_documents)
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    texts = Ragged.of_binary(pa.array([row.text for row in sample], pa.binary()))
    windows, text_indices = split_into_windows(
        texts, architecture.window, overlap=architecture.window // 2
    )
    network = ByteCNN(len(languages), architecture, schedule.seed).fit(
        windows, labels[text_indices], schedule
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's mean probability over the whole ``text``.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the first language in
    sort order. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. The new columns replace any with the same names; ``keep`` lists the other columns to return (all
    by default). Empty input returns no rows.
    """
    return annotate(
        docs,
        partial(_predict, model),
        "lang_pred string, score double",
        keep,
        [_has_letter().alias("readable")],
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _predict(model: LanguageModel, rows: pa.RecordBatch, texts: Ragged) -> Columns:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = rows["readable"].to_numpy(zero_copy_only=False)
        probabilities = model.shares(texts)[has_letter]
        languages[has_letter] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_letter] = probabilities.max(axis=1).round(5)
    return {"lang_pred": languages, "score": scores}
