"""Language identification: the character model with the lowest cross-entropy wins.

A text is rejected if even that model finds it strange. The limit for each language is calibrated on
labelled texts that the models were not counted on.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    ceil,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from epitally.functions.columns import text_array
from epitally.llm.arrays import is_run_start, values
from epitally.llm.characters import alphabet, iter_symbol_blocks
from epitally.llm.documents import (
    repartition_if_small,
    sanitize_text,
    with_struct_fields,
)
from epitally.llm.kneser_ney import (
    ORDER,
    NgramLevel,
    fit_models,
    extract_ngrams,
    compute_surprisals,
)
from epitally.scaling.limits import collect_with_size_check

UNDETERMINED = "und"

_PREDICTION_COLUMNS = ["lang_pred", "score", "cross_entropy", "rejected"]
_CALIBRATION_FOLDS = 10
_BINS_PER_BIT = 32
# Stands in for a cross-entropy that there is no text to measure on, as with a single language.
_DEFAULT_THRESHOLD_BITS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, each with its model and the bits per character it rejects beyond."""

    languages: list[str]
    models: list[list[NgramLevel]]
    limits: list[float]


def fit_language_model(
    docs: DataFrame, false_rejections: float = 0.001, max_grams: int = 2_000_000
) -> LanguageModel:
    """Learn every ``lang`` from the ``text`` of the rows that have a language and a letter.

    A tenth of the texts, chosen by their hash so that copies go together, is set aside to calibrate
    rejection; all others are counted, repeats included. A language's limit rejects at most the
    share ``false_rejections`` of its own texts, and none whose cross-entropy is nearer to that of
    its typical text than to that of a foreign one. ``max_grams`` bounds the size of the model.
    """
    texts = repartition_if_small(docs).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & _has_letter(col("text")))
    is_drawn = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    models = fit_models(texts.filter(~is_drawn), max_grams)
    drawn = texts.filter(is_drawn)
    model, unseen = _calibrate_thresholds(models, drawn, false_rejections)
    if unseen:
        # All texts of these rare languages were set aside, so they are counted after all.
        is_rare = col("lang").isin(unseen)
        models = fit_models(texts.filter(~is_drawn | is_rare), max_grams)
        model, _ = _calibrate_thresholds(
            models, drawn.filter(~is_rare), false_rejections
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, judged on ``text`` alone.

    ``cross_entropy`` is in bits per character, and ties go to the first language by name. ``score``
    is the winner's share of the evidence, from 0 to 1; it grows with its lead and with the text's
    length. A rejected text still names its nearest language.

    A text that is null or has no letter is ``und`` and rejected, with a score of 0 and no
    cross-entropy. If no language was learnt, the others are ``und`` too, but not rejected. Columns
    of the four names are replaced and all others stay.
    """
    return with_struct_fields(
        repartition_if_small(docs), _predict_language(model), _PREDICTION_COLUMNS
    )


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, unchanged, that :func:`identify_language` does not reject."""
    # Coming from a generator, the test is not pushed down to before the rows are spread.
    rejected = explode(array(_predict_language(model)["rejected"])).alias("rejected")
    judged = repartition_if_small(docs).select(struct("*").alias("row"), rejected)
    return judged.filter("NOT rejected").select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_cross_entropies(
    texts: pa.Array, models: list[list[NgramLevel]], symbol_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bits per symbol by model and text, and each text's number of symbols."""
    bits = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts))
    for block in iter_symbol_blocks(values(texts), symbol_of, ORDER - 1):
        rows, grams = extract_ngrams(block)
        distinct, gram_at = np.unique(grams, return_inverse=True)
        starts = np.flatnonzero(is_run_start(rows))
        lengths[rows[starts]] += np.diff(starts, append=len(rows))
        for total, costs in zip(bits, compute_surprisals(models, distinct)):
            total[rows[starts]] += np.add.reduceat(costs[gram_at], starts)
    return bits / lengths, lengths


def _predict_language(model: LanguageModel) -> Column:
    schema = "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
    has_letter = _has_letter(sanitize_text())
    unknown = struct(lit(UNDETERMINED), lit(0.0), lit(None), ~has_letter).cast(schema)
    if not model.languages:
        return unknown
    symbol_of = alphabet()

    @arrow_udf(schema)
    def verdicts(texts: pa.Array) -> pa.Array:
        entropies, lengths = _compute_cross_entropies(texts, model.models, symbol_of)
        best = entropies.argmin(axis=0)
        least = entropies.min(axis=0)
        # Characters are far from independent, so evidence is taken to grow with the root of length.
        scores = 1 / np.exp2((least - entropies) * np.sqrt(lengths)).sum(axis=0)
        languages = pa.array(model.languages).take(best)
        limits = np.take(model.limits, best)
        return pa.StructArray.from_arrays(
            [languages, scores, least, least > limits], _PREDICTION_COLUMNS
        )

    return when(has_letter, verdicts(sanitize_text())).otherwise(unknown)


def _calibrate_thresholds(
    models: dict[str, list[NgramLevel]], texts: DataFrame, false_rejections: float
) -> tuple[LanguageModel, list[str]]:
    """The models with their limits, and the languages of ``texts`` that have no model."""
    model = LanguageModel(list(models), list(models.values()), [])
    symbol_of = alphabet()

    @arrow_udf("array<double>")
    def entropies(batch: pa.Array) -> pa.Array:
        by_text = _compute_cross_entropies(batch, model.models, symbol_of)[0].T
        return pa.array(by_text.tolist(), pa.list_(pa.float64()))

    # Copies of a text count once, and exact histograms give the same limits in every run.
    scored = texts.select(
        "lang", xxhash64("text"), entropies("text").alias("bits")
    ).distinct()
    names = text_array(model.languages)
    lang = col("lang")
    bins = scored.select(
        "lang", posexplode_outer("bits").alias("model", "bits")
    ).groupBy(
        "model",
        lang == get(names, "model"),
        ceil(col("bits") * _BINS_PER_BIT),
        when(~array_contains(names, lang), lang),
    )
    own = defaultdict(Counter)
    foreign = defaultdict(Counter)
    unseen = set()
    for number, is_own, step, new, count in collect_with_size_check(
        bins.count(), "cross-entropy bins"
    ):
        (own if is_own else foreign)[number][step] += count
        unseen |= {new} - {None}

    def limit(number: int) -> float:
        halfway = (
            _histogram_quantile(own[number], 0.5)
            + _histogram_quantile(foreign[number], 0.5)
        ) / 2
        return max(halfway, _histogram_quantile(own[number], 1 - false_rejections))

    limits = [limit(number) for number in range(len(models))]
    return replace(model, limits=limits), sorted(unseen)


def _histogram_quantile(histogram: Counter, share: float) -> float:
    """The bits that this share of the texts do not exceed."""
    wanted = share * histogram.total()
    for step in sorted(histogram):
        wanted -= histogram[step]
        if wanted <= 0:
            return step / _BINS_PER_BIT
    return _DEFAULT_THRESHOLD_BITS
