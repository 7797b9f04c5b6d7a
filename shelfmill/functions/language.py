"""Deterministic, model-free language detection based on stopword counts."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmill.functions.binding import let

# Ten common stopwords per language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}

# Reviews with this many code points or fewer are too short to be informative.
SHORT_TEXT_LENGTH = 10


def is_long(text: Column, longer_than: int = SHORT_TEXT_LENGTH) -> Column:
    """Check whether the untrimmed text has more than ``longer_than`` code points."""
    return F.length(text) > longer_than


def _extract_short_words(text: Column) -> Column:
    """Extract only the ASCII words short enough to be stopwords, to avoid allocating the other tokens."""
    max_length = max(
        len(word) for stopwords in COMMON_WORDS.values() for word in stopwords
    )
    pattern = rf"\P{{L}}([a-z]{{1,{max_length}}}+)(?!\p{{L}})"
    return F.regexp_extract_all(F.concat(F.lit(" "), F.lower(text)), F.lit(pattern), 1)


def winning_score(text: Column, language: str = "en") -> Column:
    """Count the language's stopwords in the text, or return null if another language has at least as many."""
    other_stopword_lists = [
        stopwords for lang, stopwords in COMMON_WORDS.items() if lang != language
    ]

    def score_tokens(tokens: Column) -> Column:
        def count_matches(stopwords: Iterable[str]) -> Column:
            return F.size(
                F.filter(tokens, lambda word: word.isin(sorted(set(stopwords))))
            )

        def keep_if_highest(score: Column) -> Column:
            # Fast path: the top score usually exceeds all other languages combined, which takes a single
            # count instead of one per language.
            is_highest = (score > count_matches(chain(*other_stopword_lists))) | (
                score > F.greatest(*map(count_matches, other_stopword_lists))
            )
            return F.when((score > 0) & is_highest, score)

        return let(count_matches(COMMON_WORDS[language]), keep_if_highest)

    return let(_extract_short_words(text), score_tokens)


def score_long_text(
    text: Column, language: str = "en", longer_than: int = SHORT_TEXT_LENGTH
) -> Column:
    """Return the ``winning_score`` of long texts. Short texts skip scoring and return null."""
    return F.when(is_long(text, longer_than), winning_score(text, language))


def is_usable(
    text: Column, language: str = "en", longer_than: int = SHORT_TEXT_LENGTH
) -> Column:
    """Check whether the text is long enough and in the given language. Never null."""
    return score_long_text(text, language, longer_than).isNotNull()
