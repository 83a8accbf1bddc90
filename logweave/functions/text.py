"""Text expressions: word tokens and ``user,colour`` choice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word separator: any run of characters other than ASCII letters, digits, underscore.
WORD_SEPARATOR = r"[^A-Za-z0-9_]+"

# Colours a choice line may name.
CHOICE_COLOURS = ("red", "green", "blue")


def word_tokens(text: Column) -> Column:
    """Lower-case ``text`` and split it into words, as a regex split that
    drops trailing empty tokens does.

    A leading separator yields an empty word first; trailing separators yield
    nothing; an empty text yields one empty word; a separator-only text yields
    no words.
    """
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, WORD_SEPARATOR + "$", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WORD_SEPARATOR))
    )


def choice_user(value: Column) -> Column:
    """First comma-separated field, lower-cased, untrimmed."""
    return F.lower(F.get(F.split(value, ",", -1), 0))


def choice_colour(value: Column) -> Column:
    """Second comma-separated field, lower-cased, untrimmed (null if absent)."""
    return F.lower(F.get(F.split(value, ",", -1), 1))


def is_kept_choice(value: Column, allowed=CHOICE_COLOURS) -> Column:
    """A line with a comma whose second field is a non-empty allowed colour."""
    colour = choice_colour(value)
    return value.contains(",") & (colour != "") & colour.isin(*allowed)


def unicode_word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda t: t != "")
