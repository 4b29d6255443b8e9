"""Text cleaning and tokenising as built-in column expressions (JVM-side, codegen'd).

White space means the six ASCII characters space, tab, line feed, carriage
return, form feed and vertical tab: exactly Java's ``\\s`` class.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column, keep_breaks: bool = False) -> Column:
    """Delete every character but ASCII letters and the space; keep case and space runs.

    Line breaks and tabs are deleted too, joining the words around them, unless
    ``keep_breaks`` first turns every white-space character into a space.
    """
    if keep_breaks:
        c = F.regexp_replace(c, r"\s", " ")
    return F.regexp_replace(c, "[^A-Za-z ]", "")


def tokenize(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null stays null."""
    return F.regexp_extract_all(c, F.lit(r"\S+"), 0)


def words(c: Column) -> Column:
    """Lower-cased ASCII words: white space to spaces, non-letters deleted, split on spaces.

    Computed as: delete all but ASCII letters and white space, lower-case, take the
    runs of letters. Deleting comes first, so letters that lower-case to ASCII
    (such as the Kelvin sign) are still deleted.
    """
    return F.regexp_extract_all(F.lower(F.regexp_replace(c, r"[^A-Za-z\s]", "")), F.lit("[a-z]+"), 0)


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words), shipped with the package."""
    text = resources.files("tablescope.functions").joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(w for w in text.split("\n") if w)


def terms(c: Column, stop_words: Sequence[str] | None = None, min_length: int = 2) -> Column:
    """TF-IDF terms: :func:`words` of at least ``min_length`` letters, stop words removed."""
    stop = english_stop_words() if stop_words is None else tuple(stop_words)
    return F.filter(words(c), lambda w: (F.length(w) >= min_length) & ~w.isin(*stop))
