"""Text predicates, whole-word search, cleaning and tokenising.

Case folding uses Spark's ``lower``; characters are Unicode code points.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a Unicode letter, a Unicode digit or an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# What bounds a searched word: anything that is not a letter or digit.
WORD_EDGE = r"[^\p{L}\p{N}]"

# The wrapper a review platform puts around machine-translated reviews:
# a 23-character prefix, then the translation, then the original after
# a blank line and this marker.
TRANSLATION_PREFIX_START = "(Tran"
TRANSLATION_PREFIX_LENGTH = 23
ORIGINAL_MARKER = "\n\n(Original)"

APOSTROPHES = "'’"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """Lower-cased text contains every term as a substring; NULL text is false.

    Substring matching is deliberate: 'price' supplies 'rice'. An empty term
    list is true for every non-null text.
    """
    low = F.lower(_col(text))
    cond = low.isNotNull()
    for term in terms:
        cond = cond & low.contains(term.lower())
    return F.coalesce(cond, F.lit(False))


def contains_phrase(text: Column | str, phrase: str) -> Column:
    """Lower-cased text contains the lower-cased phrase exactly (spacing matters)."""
    return F.lower(_col(text)).contains(phrase.lower())


def _term_pattern(term: str) -> str:
    words = term.split()
    if not words:
        raise ValueError("empty search term")
    return r"\s+".join(re.escape(w.lower()) for w in words)


def whole_word_pattern(term: str) -> str:
    """Regex that finds ``term`` as whole words in lower-cased text.

    A multi-word term is a phrase whose words may be separated by any run of
    white space. Word edges are non-letter, non-digit characters or the ends.
    """
    return f"(?U)(^|{WORD_EDGE}){_term_pattern(term)}({WORD_EDGE}|$)"


def search_match(text: Column | str, groups: Sequence[Sequence[str]]) -> Column:
    """Boolean search: an AND of OR-groups of terms or phrases.

    ``[["malaysia chicken"], ["export"]]`` means the phrase AND the word.
    Matching ignores case and goes by whole words; NULL text never matches.
    """
    low = F.lower(_col(text))
    cond = low.isNotNull()
    for group in groups:
        alternatives = "|".join(f"(?:{_term_pattern(t)})" for t in group)
        pattern = f"(?U)(^|{WORD_EDGE})(?:{alternatives})({WORD_EDGE}|$)"
        cond = cond & low.rlike(pattern)
    return F.coalesce(cond, F.lit(False))


def joined_text(*cols: Column | str) -> Column:
    """Columns joined by one space, NULL read as ''."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def strip_translation(text: Column | str, keep_last_char: bool = False) -> Column:
    """Remove the machine-translation wrapper from a review text.

    A text starting with '(Tran' loses its first 23 characters and is cut
    before the first blank line followed by '(Original)'. Without that marker
    the last character is dropped as well, unless ``keep_last_char``. Other
    text, including '' and 'None', and NULL pass through unchanged.
    """
    t = _col(text)
    body = F.substring(t, TRANSLATION_PREFIX_LENGTH + 1, 1 << 30)
    marker_at = F.instr(body, ORIGINAL_MARKER)
    if keep_last_char:
        no_marker = body
    else:
        no_marker = F.left(body, F.greatest(F.length(body) - 1, F.lit(0)))
    cleaned = F.when(marker_at > 0, F.left(body, marker_at - 1)).otherwise(no_marker)
    return F.when(t.startswith(TRANSLATION_PREFIX_START), cleaned).otherwise(t)


def is_blank(text: Column | str) -> Column:
    """True when nothing but white space remains (NULL stays NULL)."""
    return ~_col(text).rlike(r"(?U)\S")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Array of maximal runs of word characters in the lower-cased text."""
    quant = "+" if min_length <= 1 else "{%d,}" % min_length
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_CHAR + quant), 0)


def review_words(text: Column | str) -> Column:
    """Lower-cased words in text order, after removing apostrophes."""
    return words(F.translate(_col(text), APOSTROPHES, ""))


def token_set(text: Column | str) -> Column:
    """Sorted distinct lower-cased words after removing apostrophes."""
    return F.array_sort(F.array_distinct(review_words(text)))
