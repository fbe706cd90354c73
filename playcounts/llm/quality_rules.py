"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Requires no shuffle and no Python on the executors. A text of n words costs at most O(n log n).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcounts.llm.stop_words import STOP_WORDS
from playcounts.llm.text import WORD, let, text_or_empty, words

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"\A\s*[-*•‣◦]\s"
ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"
REPEAT_WINDOW = 3


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


# Metrics available to thresholds, derived from ``text_counts``. A ratio of 0 / 0 evaluates to 0.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbol_ratio": _ratio("n_symbols", "n_words"),
    "capital_ratio": _ratio("n_capitals", "word_chars"),
    "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
    "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_ratio": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": _ratio("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for one of the ``METRICS``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {sorted(METRICS)}, not {self.metric!r}"
            )

    def is_broken(self, counts: Column) -> Column:
        return ~METRICS[self.metric](counts).between(self.low, self.high)


DEFAULT_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("capital_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("duplicate_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the text's ``counts``, ``failed`` metrics and a ``kept`` flag.

    Null text is treated as empty, long texts are not truncated, and thresholds are inclusive. Rows
    are evaluated independently, so duplicates get the same result and empty input produces empty
    output. An existing ``quality`` column is overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(rule.is_broken(counts), rule.metric) for rule in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    return documents.withColumn(
        "quality", let(text_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by ``METRICS``. Lines with no words are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    stop_word_forms = [*stop_words, *(word.capitalize() for word in stop_words)]

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": let(_ngrams(tokens), _count_words_in_repeated_ngrams),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _ngrams(tokens: Column) -> Column:
    def build_ngram(token: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ", token, *(tokens[pos + step] for step in range(1, REPEAT_WINDOW))
        )

    num_ngrams = F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
    return F.transform(F.slice(tokens, 1, num_ngrams), build_ngram)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped when all n-grams are distinct.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicated(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_duplicated)["place"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    indexed_ngrams = F.transform(
        windows, lambda ngram, pos: F.struct(ngram.alias("window"), pos.alias("place"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed_ngrams), count_covered_words)
    )
