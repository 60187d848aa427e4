"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model has a fixed size and is trained on a bounded sample of labelled passages. Inference reads
each text in full in a single pass, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    struct,
)

from reelspark.config import SEED
from reelspark.functions.draws import uniform
from reelspark.llm.columns import once, whole_text, with_struct_fields
from reelspark.llm.kernels.subwords import (
    Classifier,
    calibrate,
    predict_probabilities,
    compute_summed_logits,
    train,
)
from reelspark.llm.kernels.texts import iter_text_slices
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.operators.ranking import top_k
from reelspark.workspace import materialize_measured

UNDETERMINED = "und"

# A passage is about 120 characters, extended to the next word boundary and capped at 160.
_PASSAGE_PATTERN = r"(?s).{1,120}\S{0,40}"
# Calibration also uses passage prefixes with these word counts, since most errors occur on short texts.
_PREFIX_WORD_COUNTS = (1, 2, 4, 8)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for a language identification model.

    About ``sample_documents`` labelled documents are sampled and split into passages, of which at most
    ``max_passages`` are used. Both limits are divided equally among languages. A ``calibration_share``
    fraction of the passages is held out. A text is rejected if its calibrated probability is below
    ``min_score``, which is lowered if it would reject more than ``max_rejected`` of the held-out passages.
    """

    sample_documents: int = 4_000
    max_passages: int = 12_000
    calibration_share: float = 0.15
    min_score: float = 0.65
    max_rejected: float = 0.05
    n_buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 2
    learning_rate: float = 0.5
    seed: int = SEED

    def __post_init__(self) -> None:
        sizes = (
            self.sample_documents,
            self.max_passages,
            self.n_buckets - 1,
            self.dimensions,
            self.epochs,
        )
        fractions = (self.calibration_share, self.min_score, self.max_rejected)
        if (
            min(sizes) < 1
            or not self.learning_rate > 0
            or not all(0 <= fraction < 1 for fraction in fractions)
        ):
            raise ValueError(
                f"sizes and the rate must be positive, and shares in [0, 1): {self}"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, their classifier (None if there are none), and the minimum accepted score."""

    languages: tuple[str, ...]
    classifier: Classifier | None
    min_score: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that later batches are scored identically."""
        fields = {
            "languages": pa.array([self.languages], pa.list_(pa.string())),
            "min_score": [self.min_score],
        }
        if self.classifier is not None:
            for name, value in self.classifier._asdict().items():
                fields[name] = [
                    (
                        value.astype("<f4").tobytes()
                        if isinstance(value, np.ndarray)
                        else value
                    )
                ]
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written to ``path`` by :meth:`save`."""
        saved = spark.read.parquet(path).first()
        if not saved.languages:
            return cls((), None, saved.min_score)
        output = np.frombuffer(saved.output, "<f4").reshape(-1, len(saved.languages))
        embeddings = np.frombuffer(saved.embeddings, "<f4").reshape(-1, len(output))
        classifier = Classifier(
            embeddings, output, saved.sharpness, saved.prior_subwords
        )
        return cls(tuple(saved.languages), classifier, saved.min_score)


def train_language_model(
    labelled_df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train and calibrate a model on the rows that have a language label and at least one letter.

    Sampling is based on text hashes, so the model is independent of ids and partitioning. Passages
    repeated across documents are deduplicated. If no rows qualify, the model has no languages.
    """
    passages = _sample_passages(
        labelled_df.select(
            whole_text(text_col).alias("text"), col(lang_col).alias("lang")
        ),
        settings,
    )
    languages = tuple(sorted({row.lang for row in passages}))
    if not languages:
        return LanguageModel((), None, 0.0)

    def get_examples(held_out: bool) -> tuple[list[str], np.ndarray]:
        rows = [row for row in passages if row.held_out == held_out]
        return [row.passage for row in rows], np.array(
            [languages.index(row.lang) for row in rows], int
        )

    shape = (settings.n_buckets, settings.dimensions, len(languages))
    classifier = train(
        *get_examples(held_out=False),
        shape,
        settings.epochs,
        settings.learning_rate,
        settings.seed,
    )
    texts, labels = get_examples(held_out=True)
    if not texts:
        return LanguageModel(languages, classifier, 0.0)
    prefixes = [
        " ".join(passage.split()[:n_words])
        for passage, n_words in zip(texts, cycle(_PREFIX_WORD_COUNTS))
    ]
    classifier = calibrate(classifier, texts + prefixes, np.tile(labels, 2))
    scores = predict_probabilities(
        classifier, *compute_summed_logits(classifier, pa.array(texts))
    ).max(axis=1)
    min_score = min(
        settings.min_score, float(np.quantile(scores, settings.max_rejected))
    )
    return LanguageModel(languages, classifier, min_score)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Only the text column is read, without truncation. Ties go to the first language in sorted order. Null
    texts and texts with no letters are labelled ``und`` with score 0 and rejected. A model with no languages
    labels every row ``und`` but rejects only null texts and texts with no letters. Duplicate rows get
    identical results, and existing columns with these names are overwritten.
    """
    if model.classifier is None:
        has_no_letters = ~whole_text(text_col).rlike(r"\p{L}")
        return docs.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "rejected": has_no_letters,
            }
        )
    class_names = [*model.languages, UNDETERMINED]
    classifier = model.classifier
    min_score = model.min_score

    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            logits, n_subwords = compute_summed_logits(classifier, texts)
            probabilities = predict_probabilities(classifier, logits, n_subwords)
            is_blank = n_subwords == 0
            predictions = pa.array(class_names).take(
                np.where(is_blank, len(class_names) - 1, probabilities.argmax(axis=1))
            )
            scores = np.where(is_blank, 0.0, probabilities.max(axis=1))
            rejected = is_blank | (scores < min_score)
            yield pa.StructArray.from_arrays(
                [predictions, scores, rejected], ["lang_pred", "score", "rejected"]
            )

    return with_struct_fields(docs, once(predict_language)(whole_text(text_col)))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    scored_df = identify_languages(
        docs.select(struct("*").alias("doc")), model, f"doc.{text_col}"
    )
    return scored_df.filter(~col("rejected")).select("doc.*")


def _sample_passages(labelled_df: DataFrame, settings: LanguageSettings) -> list[Row]:
    """Collect at most ``max_passages`` rows with ``lang``, ``passage`` and ``held_out``, in deterministic order."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumns(
        {
            "lang": col("lang").cast("string"),
            "draw": uniform("text", seed=settings.seed),
        }
    )
    lang_stats_df = hashed_df.groupBy("lang").agg(
        count("*").alias("n_docs"), F.min("draw").alias("lowest_draw")
    )
    lang_stats_df, metrics = materialize_measured(lang_stats_df, languages=count("*"))
    n_languages = max(metrics["languages"], 1)
    if n_languages > settings.max_passages:
        raise ValueError(
            f"{n_languages} languages need more than max_passages={settings.max_passages}"
        )
    threshold = greatest(
        lit(settings.sample_documents / n_languages) / col("n_docs"), "lowest_draw"
    )
    sample_df = lookup(
        hashed_df, broadcast_if_small(lang_stats_df, n_languages), "lang"
    ).filter(col("draw") <= threshold)
    passages_df = sample_df.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("passage"),
    )
    deduplicated_df = passages_df.filter(col("passage").rlike(r"\p{L}")).distinct()
    randomized_df = deduplicated_df.withColumn(
        "draw", uniform("passage", seed=settings.seed)
    )
    selected_df = top_k(
        randomized_df,
        ["lang"],
        ["draw", "passage"],
        settings.max_passages // n_languages,
    )
    # The first passage of each language is never held out, so every language has training data.
    cumulative_held_out = floor(col("pos") * settings.calibration_share)
    held_out = cumulative_held_out > floor(
        (col("pos") - 1) * settings.calibration_share
    )
    return sorted(
        selected_df.select(
            "pos", "lang", "passage", held_out.alias("held_out")
        ).collect()
    )
