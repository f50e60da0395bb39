"""Literal text handling: stop-word removal, entity tokens, translation.

Words are split on a single space, exactly; punctuation and newlines stay
attached to their word, and repeated spaces give empty words.  Trailing
empty words are dropped, as a split on a single space does in Java, so a
trailing space never leaves a dangling separator.  Everything here is a
built-in Spark expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Default English stop words, removed by remove_stop_words.
DEFAULT_STOP_WORDS = ["a", "and", "are", "but", "or", "over", "the"]

#: Entities the sentiment job reports on.
CURRENCY_ENTITIES = ["bitcoin", "ethereum"]

#: Prefix the stand-in translator puts before non-English text.
TRANSLATED_PREFIX = "Translated "

#: Name under which the stop-word function is callable from SQL.
SQL_FUNCTION_NAME = "remove_stop_words"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Split on single spaces, dropping trailing empty words.

    An empty text is one empty word; a text of only spaces has no words.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def remove_stop_words(text: Column | str,
                      stop_words: Sequence[str] | Column | None = None) -> Column:
    """Lower-case, split on spaces, drop stop words, re-join with single spaces.

    ``stop_words`` replaces the default list; it is compared as given (not
    lower-cased), so an upper-case entry never matches.  Duplicated words
    are each removed; word order and inner empty words are kept.  Null text
    gives null.
    """
    if stop_words is None:
        stop_words = DEFAULT_STOP_WORDS
    words = (stop_words if isinstance(stop_words, Column)
             else F.array(*[F.lit(w) for w in stop_words]))
    kept = F.filter(split_words(F.lower(_col(text))), lambda w: ~F.array_contains(words, w))
    return F.array_join(kept, " ")


def entity_tokens(text: Column | str) -> Column:
    """Lower-cased tokens as the sentiment scorer sees them: '#' becomes a space."""
    return split_words(F.replace(F.lower(_col(text)), F.lit("#"), F.lit(" ")))


def stub_translate(text: Column, lang: Column, target: str = "en") -> Column:
    """Stand-in translator: prefix non-``target`` text, keep ``target`` text."""
    return F.when(lang == target, text).otherwise(F.concat(F.lit(TRANSLATED_PREFIX), text))


#: A translator maps (text, lang) columns to translated text.
Translator = Callable[[Column, Column], Column]


def register_stop_words_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register ``name(source [, stop_words])`` as a SQL function in the session.

    A SQL (not Python) function: Catalyst inlines its body, so calls over
    tables and streams stay in generated code.  The optional list replaces
    the default stop words.
    """
    default = ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            source STRING, stop_words ARRAY<STRING> DEFAULT array({default}))
        RETURNS STRING
        RETURN array_join(
            filter(
                CASE WHEN lower(source) = '' THEN array('')
                     WHEN rtrim(lower(source)) = '' THEN CAST(array() AS ARRAY<STRING>)
                     ELSE split(rtrim(lower(source)), ' ') END,
                w -> NOT array_contains(stop_words, w)),
            ' ')""")
    return name
