"""Normalize firm names by decoding HTML entities and removing accents, conjunctions and legal suffixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from awardlens.functions.binding import let
from awardlens.functions.keys import lower_case

# HTML entities that occur in names, and their replacements.
_ESCAPE_REPLACEMENTS = {
    "&(amp;|#0*38;)+": "&",
    "&(quot|#0*34);": '"',
    "&(apos|#0*39);": "'",
    "&(nbsp|#160);": " ",
    "&([a-z])(acute|grave|circ|tilde|uml|cedil);": "$1",
}
# Accented letters and their base letters, matched by position.
_ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñç"
_UNACCENTED = "aaaaaaeeeeiiiiooooouuuunc"
# English and Spanish legal entity suffixes, without periods.
_LEGAL_SUFFIXES = (
    "co",
    "company",
    "corp",
    "corporacion",
    "corporation",
    "csp",
    "inc",
    "incorporada",
    "incorporado",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "ltd",
    "psc",
    "sa",
    "srl",
)
# Keys of the placeholder values entered when a name is missing.
_PLACEHOLDERS = ("", "na", "nd", "none", "null")


def split_firm_names(label: Column) -> Column:
    """Split a label into firm names. HTML entities are decoded first, since ``&amp;`` contains a semicolon."""
    for pattern, replacement in _ESCAPE_REPLACEMENTS.items():
        label = F.regexp_replace(label, f"(?i){pattern}", replacement)
    return F.split(label, r"\s*;\s*")


def firm_key(name: Column) -> Column:
    """Build a normalized key that identifies a firm, keeping letters and digits from any script."""
    return _words_to_key(_normalize_words(name))


def key_without_misspelled_suffix(name: Column) -> Column:
    """Build the firm key, dropping a last word within edit distance 1 of a legal suffix (2 for long suffixes)."""

    def build_key(words: Column) -> Column:
        def is_fuzzy_match(suffix: Column) -> Column:
            return F.levenshtein(F.substring_index(words, " ", -1), suffix) <= F.when(
                F.length(suffix) > 6, 2
            ).otherwise(1)

        has_suffix = F.exists(
            F.lit([suffix for suffix in _LEGAL_SUFFIXES if len(suffix) > 2]),
            is_fuzzy_match,
        )
        return _words_to_key(
            F.when(has_suffix, F.regexp_replace(words, r" \S+$", "")).otherwise(words)
        )

    return let(_normalize_words(name), build_key)


def _normalize_words(name: Column) -> Column:
    unaccented = F.regexp_replace(
        F.translate(lower_case(name), _ACCENTED, _UNACCENTED), r"[\p{M}.]+", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def _words_to_key(words: Column) -> Column:
    return F.regexp_replace(
        words, f"( ({'|'.join(_legal_suffix_variants())}))+$| (y|and)(?= )| ", ""
    )


def is_valid_firm_key(key: Column) -> Column:
    """Check that a firm key is not a placeholder for a missing name."""
    return ~key.isin(*_PLACEHOLDERS)


def _legal_suffix_variants() -> list[str]:
    """Return the legal suffixes, plus every single-character deletion of those longer than three letters."""
    deletions = {
        suffix[:i] + suffix[i + 1 :]
        for suffix in _LEGAL_SUFFIXES
        if len(suffix) > 3
        for i in range(len(suffix))
    }
    return sorted({*_LEGAL_SUFFIXES, *deletions})
