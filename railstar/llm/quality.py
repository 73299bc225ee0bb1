"""Document quality filters based on distribution divergence, using only built-in Spark functions.

Each document is compared with per-language reference distributions using two histograms: character
classes and common-word frequencies. All-caps text, symbol noise, menus and keyword lists have a high
Jensen-Shannon distance from every language. Scoring is a projection and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from railstar.llm.frames import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    compute,
    select_inputs,
    select_with_passthrough,
    text_or_empty,
    restore_with_results,
)
from railstar.llm.model_files import read_model, write_model

# Character classes other than plain letters and whitespace. Unmatched characters count as symbols.
MARKED_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@/\\_]]",
}
PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
PLAIN_LATIN_1 = "".join(filter(str.islower, map(chr, range(256))))
MARKUP_SYMBOL = "[#*$%&|<>]"

# Most texts have no digits, but numbers are normal in prose. Digits up to this ratio count as letters.
MAX_NORMAL_DIGIT_RATIO = 0.2

# Common-word thresholds. One text cannot make a word common, even if its copies are a third of the corpus.
MAX_COMMON_WORD_LENGTH = 5
MIN_DOCUMENT_FREQUENCY = 0.4
MAX_TERM_FREQUENCY = 0.1

REFERENCES_TYPE = (
    "array<struct<language: string, characters: array<double>, "
    "common_words: array<string>, words: array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common-word distributions, with a last bin for other words."""

    language: str | None
    characters: list[float]
    common_words: list[str]
    words: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document.

    A document needs at least ``min_words`` words, with at most ``max_repeated_percent`` of them in
    repeated trigrams. The histogram checks apply only with at least ``guard_chars`` characters or
    ``guard_words`` words, and their thresholds are widened to allow for sampling noise at that length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.27
    guard_chars: int = 200
    guard_words: int = 80


def fit_references(
    docs: DataFrame,
    *,
    common_words: int = 24,
    min_chars: int = 200,
    min_documents: int = 10,
    max_languages: int = 256,
    text_column: str = "text",
    language_column: str = "lang",
) -> list[LanguageReference]:
    """Fit one reference per language from all its documents with at least ``min_chars`` characters.

    The fit is robust to low-quality documents: class ratios are medians, and per-document term
    frequencies are clipped. Each language needs at least ``min_documents`` documents. If no language
    qualifies, documents with a null or empty language are used; if those are also too few, all
    documents are pooled into one reference. To bound the result size, raise ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    df = select_inputs(docs, language=language_column, text=text_column)
    df = df.filter(F.length("text") >= max(min_chars, 1))
    df = df.withColumn("language", _normalize_language())

    # Round ratios to thousandths so the exact median needs at most 1,001 counters.
    class_thousandths = [
        F.round(F.get("classes", class_index) * 1000 / F.col("chars"))
        for class_index in range(len(MARKED_CLASSES) + 3)
    ]
    medians = F.array(*map(F.median, class_thousandths))

    def collect_language_stats(labelled_df: DataFrame) -> list[Row]:
        return (
            _with_character_classes(labelled_df)
            .groupBy("language")
            .agg(F.count("*").alias("documents"), medians.alias("classes"))
            .filter(F.col("documents") >= min_documents)
            .orderBy("language")
            .take(max_languages + 1)
        )

    language_stats = collect_language_stats(df)
    if not language_stats:
        df = df.withColumn("language", F.lit(None).cast("string"))
        language_stats = collect_language_stats(df)
    if len(language_stats) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    language_stats = [
        row for row in language_stats if row.language is not None
    ] or language_stats

    top_words = _top_words_by_document_frequency(
        df, [row.language for row in language_stats], common_words
    ).collect()
    references = []
    for language, doc_count, class_medians in language_stats:
        word_frequencies = {
            row.word: row.millionths / 1e6 / doc_count
            for row in top_words
            if row.language == language
            and row.documents >= MIN_DOCUMENT_FREQUENCY * doc_count
        }
        char_probs = [median / max(sum(class_medians), 1) for median in class_medians]
        word_probs = [
            *word_frequencies.values(),
            max(1 - sum(word_frequencies.values()), 0.0),
        ]
        references.append(
            LanguageReference(language, char_probs, list(word_frequencies), word_probs)
        )
    return references


def save_references(
    spark: SparkSession, references: Sequence[LanguageReference], path: str
) -> None:
    """Write ``references`` to a new file so they can be reused to score other documents."""
    write_model(spark, path, "language references", [asdict(ref) for ref in references])


def load_references(spark: SparkSession, path: str) -> list[LanguageReference]:
    """Load the language references saved at ``path``."""
    return [
        LanguageReference(**record)
        for record in read_model(spark, path, "language references")
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add text statistics, distances to the nearest reference, and a ``kept`` flag to each row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` flags short or repetitive
    texts. ``nearest_language``, ``char_distance`` and ``word_distance`` (0 to 1) are null if there
    are no words or no references. ``reason`` names the first rule that failed. Existing columns with
    these names are overwritten.

    Null text is treated as empty and fails as too short. A wrong, null or empty language label is
    tolerated because the nearest reference is used. Languages without a reference are matched and
    checked on character distribution only, since valid text would lack another language's common
    words. Each row is scored independently on its full text, so duplicate rows get the same result.
    Empty input produces empty output.
    """
    df = select_with_passthrough(docs, raw=text_column, language=language_column)
    df = _with_character_classes(compute(df, text=text_or_empty("raw")).drop("raw"))
    df = compute(
        df,
        words=_split_words(),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    fitted_languages = [ref.language for ref in references if ref.language]
    use_word_distance = _normalize_language().isNull() | _normalize_language().isin(
        fitted_languages
    )
    df = _with_nearest_reference(
        _with_repeated_words(df), references, use_word_distance
    )

    word_count = F.size("words").cast("long")
    char_count = F.col("chars")
    nearest = F.col("nearest")
    is_too_short = word_count < rules.min_words
    is_repetitive = (
        100 * F.col("repeated_words") > rules.max_repeated_percent * word_count
    )
    is_char_outlier = _exceeds_divergence_limit(
        nearest.characters, rules.max_char_distance, F.size("classes"), char_count
    )
    is_word_outlier = _exceeds_divergence_limit(
        nearest.words, rules.max_word_distance, nearest.bins, word_count
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when((char_count >= rules.guard_chars) & is_char_outlier, "odd_characters")
        .when(
            use_word_distance & (word_count >= rules.guard_words) & is_word_outlier,
            "odd_words",
        )
    )
    results = {
        "n_words": word_count,
        "word_chars": char_count - F.col("blanks"),
        "n_symbols": _count("marked", MARKUP_SYMBOL),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "long"
        ),
        "n_repeat_words": "repeated_words",
        "base_failed": is_too_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
        "nearest_language": nearest.language,
        "char_distance": F.sqrt(nearest.characters),
        "word_distance": F.sqrt(nearest.words),
    }
    return restore_with_results(docs, df, results)


def jensen_shannon_divergence(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the divergence (squared distance) of ``counts / total`` from ``reference_probs``, in bits."""

    def bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / total
        kl_terms = (
            F.when(prob > 0, prob * F.log2(2 * prob / (observed + expected))).otherwise(
                0.0
            )
            for prob in (observed, expected)
        )
        return F.when(count == 0, expected).otherwise(sum(kl_terms)) / 2

    divergence = F.aggregate(
        F.zip_with(counts, reference_probs, bin_divergence),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.greatest(divergence, F.lit(0.0))


def _exceeds_divergence_limit(
    divergence: Column, max_distance: float, num_bins: Column, sample_size: Column
) -> Column:
    """Check whether ``divergence`` exceeds ``max_distance`` squared plus the expected sampling bias."""
    sampling_bias = F.try_divide(num_bins - 1, 8 * math.log(2) * sample_size)
    return divergence > max_distance**2 + sampling_bias


def _normalize_language() -> Column:
    """Cast the language label to string, treating an empty label as null."""
    return F.nullif(F.col("language").cast("string"), F.lit(""))


def _split_words() -> Column:
    """Split the text into words. Equivalent to matching ``WORD_PATTERN``, but several times faster."""
    return F.array_remove(F.split("text", f"[{WHITESPACE_CHARS}]"), "")


def _count(text_column: str, char_pattern: str) -> Column:
    return (
        F.length(text_column)
        - F.length(F.regexp_replace(text_column, f"{char_pattern}+", ""))
    ).cast("long")


def _with_character_classes(df: DataFrame) -> DataFrame:
    """Add the ``chars`` and ``blanks`` counts and the ``classes`` histogram.

    Plain letters and spaces make up most of a text, so they are stripped once and only the remainder
    (``marked``) is scanned for each class.
    """
    space_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    # Only regex classes that list Latin-1 characters explicitly are matched with a lookup table.
    stripped_text = F.regexp_replace("text", f"[ {PLAIN_LATIN_1}]+", "")
    df = compute(
        df,
        chars=F.length("text").cast("long"),
        marked=F.regexp_replace(stripped_text, PLAIN_LETTERS, ""),
        spaces=space_count,
    )
    class_counts = {
        name: _count("marked", pattern) for name, pattern in MARKED_CLASSES.items()
    }
    df = compute(df, breaks=_count("marked", r"[\x09-\x0D]"), **class_counts)
    whitespace_count = F.col("spaces") + F.col("breaks")
    letter_count = F.col("chars") - F.col("spaces") - F.length("marked")
    symbol_count = F.length("marked") - F.col("breaks") - sum(map(F.col, class_counts))
    allowed_digits = F.least("digits", F.floor(F.col("chars") * MAX_NORMAL_DIGIT_RATIO))
    excess_digits = F.col("digits") - allowed_digits
    histogram = F.array(
        letter_count + allowed_digits,
        whitespace_count,
        "capitals",
        excess_digits,
        "punctuation",
        symbol_count,
    )
    return compute(df, blanks=whitespace_count, classes=histogram)


def _with_word_runs(df: DataFrame, words: Column) -> DataFrame:
    """Add the sorted ``words`` as ``chosen``, and the end offset of each run of equal words as ``ends``."""
    df = compute(df, chosen=F.sort_array(words))
    run_ends = F.transform(
        "chosen",
        lambda word, index: F.when(F.get("chosen", index + 1) == word, 0).otherwise(
            index + 1
        ),
    )
    return compute(df, ends=F.array_remove(run_ends, 0))


def _word_and_count(end: Column, run_index: Column) -> list[Column]:
    """Return the ``word`` and its occurrence count (``uses``) for the run at ``run_index``."""
    start = F.coalesce(F.get("ends", run_index - 1), F.lit(0))
    return [F.get("chosen", end - 1).alias("word"), (end - start).alias("uses")]


def _top_words_by_document_frequency(
    df: DataFrame, languages: list[str | None], top_n: int
) -> DataFrame:
    """Return the ``top_n`` short words per language, in descending order of document frequency."""
    language_filter = (
        F.col("language").isNull()
        if None in languages
        else F.col("language").isin(languages)
    )
    df = compute(df.filter(language_filter), words=_split_words())
    short_words = F.filter(
        "words", lambda word: F.length(word) <= MAX_COMMON_WORD_LENGTH
    )
    df = _with_word_runs(compute(df, total=F.size("words")), short_words)
    runs_df = df.select("*", F.posexplode("ends").alias("at", "end"))
    word_counts_df = runs_df.select(
        "language", "total", *_word_and_count(F.col("end"), F.col("at"))
    )
    term_frequency = F.least(F.col("uses") / F.col("total"), F.lit(MAX_TERM_FREQUENCY))
    word_stats_df = word_counts_df.groupBy("language", "word").agg(
        F.count("*").alias("documents"),
        F.sum(F.floor(term_frequency * 1e6)).alias("millionths"),
    )
    rank_window = Window.partitionBy("language").orderBy(F.desc("documents"), "word")
    ranked_df = word_stats_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= top_n).sortWithinPartitions(
        "language", "rank"
    )


def _with_nearest_reference(
    df: DataFrame, references: Sequence[LanguageReference], use_word_distance: Column
) -> DataFrame:
    """Add ``nearest``: the character and word divergences from the reference that minimizes their sum.

    The word divergence is included in the sum only for rows where ``use_word_distance`` is true.
    """
    vocabulary = sorted({word for ref in references for word in ref.common_words})
    df = _with_word_runs(df, F.filter("words", lambda word: word.isin(vocabulary)))
    entries = F.transform(
        "ends", lambda end, run_index: F.struct(*_word_and_count(end, run_index))
    )
    df = compute(df, word_counts=F.map_from_entries(entries))
    references_col = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), REFERENCES_TYPE
    )
    total_words = F.size("words")
    char_histogram = F.col("classes")

    def get_word_count(word: Column) -> Column:
        return F.coalesce(F.try_element_at("word_counts", word), F.lit(0))

    def compare_to_reference(reference: Column, common_counts: Column) -> Column:
        other_count = F.aggregate(
            common_counts, total_words, lambda acc, count: acc - count
        )
        word_histogram = F.concat(common_counts, F.array(other_count))
        return F.struct(
            jensen_shannon_divergence(
                char_histogram, F.col("chars"), reference.characters
            ).alias("characters"),
            jensen_shannon_divergence(
                word_histogram, total_words, reference.words
            ).alias("words"),
            F.size(reference.words).alias("bins"),
            reference.language.alias("language"),
        )

    def with_sort_key(comparison: Column) -> Column:
        word_divergence = F.when(use_word_distance, comparison.words).otherwise(0.0)
        return F.struct(
            comparison.characters + word_divergence, comparison.alias("comparison")
        )

    df = compute(
        df,
        common=F.transform(
            references_col, lambda ref: F.transform(ref.common_words, get_word_count)
        ),
    )
    nearest = F.array_min(
        F.transform(
            F.zip_with(references_col, "common", compare_to_reference), with_sort_key
        )
    ).comparison
    return compute(df, nearest=F.when(total_words > 0, nearest))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``repeated_words``: the number of words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. The first pass sorts longs that pack a hash into the
    upper 32 bits and the position into the lower 32. Only trigrams sharing a hash are compared as text.
    """

    def get_trigram(word: Column, start: Column) -> list[Column]:
        return [word, F.get("words", start + 1), F.get("words", start + 2)]

    def pack_trigram(word: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(word, start)), 32).bitwiseOR(
            start.cast("long")
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", *get_trigram(F.get("words", start), start))
        return F.struct(text.alias("text"), start.alias("start"))

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return F.when(
            F.shiftright(left.bitwiseXOR(right), 32) == 0, F.array(left, right)
        )

    def positions_if_same_text(left: Column, right: Column) -> Column:
        positions = (
            trigram.start + offset for trigram in (left, right) for offset in range(3)
        )
        return F.when(left.text == right.text, F.array(*positions))

    def find_adjacent_matches(
        array_column: str, match_fn: Callable[[Column, Column], Column]
    ) -> Column:
        matches = F.zip_with(
            array_column, F.slice(array_column, 2, F.size(array_column)), match_fn
        )
        return F.array_distinct(F.flatten(F.array_compact(matches)))

    # The last two trigrams are incomplete, so they never match another.
    df = compute(df, windows=F.sort_array(F.transform("words", pack_trigram)))
    candidates = F.transform(
        find_adjacent_matches("windows", pair_if_same_hash), unpack_trigram
    )
    df = compute(df, suspects=F.sort_array(candidates))
    repeated_positions = find_adjacent_matches("suspects", positions_if_same_text)
    return compute(df, repeated_words=F.size(repeated_positions).cast("long"))
