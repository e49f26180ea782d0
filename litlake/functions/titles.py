"""Title match keys, computed JVM-side so they stay inside Spark's execution.

The key is what the title linkage pass joins on: lower-case, accent-free, tag-free letters with
the commonest English function words removed. Every step is a built-in Spark expression; the
canonical decomposition is ICU4J's normaliser (shipped with Spark for collations) reached through
``reflect``, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as part of a word: Unicode letters, numbers (including '²') and '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Function words removed from title keys, as whole words. 'and' is deliberately kept.
STOPWORDS = ("the", "a", "an", "of", "to", "in", "for", "on", "by", "with", "at", "from")

# Titles are cut to this many characters before any other step.
TITLE_KEY_MAX_CHARS = 500

# The title pass only trusts keys longer than this many characters.
TITLE_MATCH_MIN_EXCLUSIVE = 20

_STOPWORD_PATTERN = (
    "(?<!" + WORD_CHAR + ")(?:" + "|".join(STOPWORDS) + ")(?!" + WORD_CHAR + ")"
)
# An opening tag: '<', a word character, then everything up to the next '>' on the same line.
_OPEN_TAG_PATTERN = "<" + WORD_CHAR + "[^>\\n]*>"
# Also closing tags ('</i>'), for the opt-in stricter cleaning.
_ANY_TAG_PATTERN = "</?" + WORD_CHAR + "[^>\\n]*>"


def canonical_decomposition(col: Column) -> Column:
    """NFD of a string column; NULL stays NULL.

    ICU's static ``Normalizer.decompose(text, compat=false)`` is the canonical decomposition.
    """
    decomposed = F.call_function(
        "reflect",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(col, F.lit("")),
        F.lit(False),
    )
    return F.when(col.isNotNull(), decomposed)


def strip_accents(col: Column) -> Column:
    """Decompose canonically and drop nonspacing marks (category Mn).

    Letters without a decomposition, such as 'ß' and 'ø', are unchanged; Hangul syllables become
    their jamo.
    """
    return F.regexp_replace(canonical_decomposition(col), r"\p{Mn}+", "")


def strip_tags(col: Column, closing_tags: bool = False) -> Column:
    """Remove markup that starts with '<' and a word character, up to the next '>' on the line.

    Closing tags such as '</i>' stay by default, so their letters leak into the key; pass
    ``closing_tags=True`` to remove them too.
    """
    return F.regexp_replace(col, _ANY_TAG_PATTERN if closing_tags else _OPEN_TAG_PATTERN, "")


def drop_stopwords(col: Column) -> Column:
    """Remove the whole words in ``STOPWORDS``; a word is a maximal run of word characters."""
    return F.regexp_replace(col, _STOPWORD_PATTERN, "")


def letters_only(col: Column) -> Column:
    """Keep Unicode letters only: digits, spaces, punctuation and marks go."""
    return F.regexp_replace(col, r"\P{L}+", "")


def title_key(col: Column, closing_tags: bool = False) -> Column:
    """The title match key. Never NULL: a NULL or empty title gives ''.

    Steps, in order: first 500 characters, lower-case, strip accents, strip tags, drop stop
    words, keep letters.
    """
    text = F.substring(F.coalesce(col, F.lit("")), 1, TITLE_KEY_MAX_CHARS)
    text = F.lower(text)
    text = strip_accents(text)
    text = strip_tags(text, closing_tags=closing_tags)
    text = drop_stopwords(text)
    return letters_only(text)


def is_linkable_title_key(key: Column) -> Column:
    """True for keys long enough to be trusted by the title pass."""
    return F.length(key) > TITLE_MATCH_MIN_EXCLUSIVE


def title_words(col: Column) -> Column:
    """The words of a whole title: the title key's cleaning, split on whatever is not a letter.

    For titles of up to 500 characters, concatenating the words gives ``title_key``; longer
    titles keep all their words (the key itself is defined on the first 500 characters).
    """
    text = drop_stopwords(strip_tags(strip_accents(F.lower(F.coalesce(col, F.lit(""))))))
    spaced = F.trim(F.regexp_replace(text, r"\P{L}+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != F.lit(""))
