"""Resolve department spelling variants to a canonical name without a manually maintained alias list.

Spellings that differ only in case, accents or punctuation share a normalized *form*. Forms are linked in two ways:

* Borrower co-occurrence. Each loan records its borrower's department, so if many students who appear under
  ``Legal Studies`` usually appear under ``Law``, the two are treated as the same department.
* Fuzzy matching, as a fallback: a form that is an abbreviation or typo of exactly one other form, whether stored
  or only in the feeds, is linked to it. Two stored departments are merged only if both methods agree.

All evidence is measured as ratios, so more data with the same distribution produces the same groups.
"""

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import rules
from carrel.functions.members import is_valid_student_id, clean_department_name
from carrel.operators.components import connected_components
from carrel.operators.frames import union_all
from carrel.operators.joins import broadcast_if_small, lookup, materialize_if_large
from carrel.sources.scratch import materialize
from carrel.sources.splits import small_splits

# Minimum share of a student's loans for a form to qualify as their primary form. Filters out shared accounts.
MIN_BORROWER_LOAN_SHARE = 0.2
# A form is linked to a primary form if more than this share of its repeat borrowers vote for that primary form,
MIN_VOTE_SHARE = 0.5
# those voters make up at least this share of that primary form's students and use the form on this share of loans,
MIN_USAGE_SHARE = 0.08
# and the two forms differ in length by at most this much, which avoids linking free text to a name.
MAX_LENGTH_DIFFERENCE = 30

MIN_ABBREVIATION_LENGTH = 3
# Prefix lengths (first word, second word) used to contract a two-word name: MBio, MarBio, CompSci.
CONTRACTION_LENGTHS = ((1, 3), (3, 3), (4, 3), (3, 4), (4, 4))
# In shorter words, a one-letter edit is more likely a different word than a typo.
MIN_TYPO_WORD_LENGTH = 5
# Minimum usage, relative to its abbreviation, for a form found only in the feeds to count as a full name.
MIN_FULL_NAME_SHARE = 0.02
# Complete subject names that are also prefixes of other subjects, so must not be treated as abbreviations.
UNABBREVIATED_SUBJECTS = (
    "art",
    "crop",
    "dance",
    "drama",
    "farm",
    "film",
    "food",
    "law",
    "media",
    "music",
    "sport",
    "urban",
)

_NORMALIZED_UNKNOWN = rules.UNKNOWN_DEPARTMENT.lower()
_LATIN_LETTERS = "".join(map(chr, range(0xC0, 0x250)))
_BASE_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def normalize_spelling(spelling: Column | str) -> Column:
    """Normalize a spelling to lowercase words without accents, treating missing values as ``Unknown``."""
    unaccented = F.translate(
        F.lower(clean_department_name(spelling)), _LATIN_LETTERS, _BASE_LETTERS
    )
    words = F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{Mn}", ""), r"[^\p{L}\p{N}]+", " "
        )
    )
    return F.coalesce(F.nullif(words, F.lit("")), F.lit(_NORMALIZED_UNKNOWN))


def _count_spellings(
    loans: DataFrame, sessions: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return each distinct raw spelling in the feeds and the dimension, with its usage counts and stored id."""
    occurrences = [
        loans.select(
            F.col("department").alias("spelling"), F.lit(True).alias("on_loan")
        ),
        sessions.select(
            F.col("faculty").alias("spelling"), F.lit(True).alias("on_session")
        ),
        departments.select(F.col("department_name").alias("spelling"), "department_id"),
    ]
    spelling_counts = (
        union_all(occurrences)
        .groupBy("spelling")
        .agg(
            F.count("on_loan").alias("loans"),
            F.count("on_session").alias("sessions"),
            F.min("department_id").alias("stored_id"),
        )
    )
    return spelling_counts.withColumn("form", normalize_spelling("spelling"))


def _infer_links_from_borrowers(loans: DataFrame) -> DataFrame:
    """Link forms to a ``parent`` form by majority vote of their borrowers with more than one loan.

    Each student votes for their primary form (``home``): among the forms on at least ``MIN_BORROWER_LOAN_SHARE``
    of their loans, the one used by the most students.
    """
    student_forms = materialize(
        loans.where(is_valid_student_id(F.col("student_id")))
        .groupBy("student_id", "department")
        .count()
        .groupBy("student_id", normalize_spelling("department").alias("form"))
        .agg(F.sum("count").alias("loans"))
    ).where(F.col("form") != _NORMALIZED_UNKNOWN)
    totals = (
        student_forms.groupBy("student_id")
        .agg(F.sum("loans").alias("all_loans"))
        .where(F.col("all_loans") > 1)
    )
    popularity = student_forms.groupBy("form").agg(
        F.struct(F.count("*").alias("students"), F.sum("loans")).alias("reach")
    )
    candidates = lookup(
        lookup(student_forms, materialize_if_large(totals), "student_id", "inner"),
        materialize_if_large(popularity),
        "form",
    )
    primary_forms = materialize(
        candidates.where(F.col("loans") / F.col("all_loans") >= MIN_BORROWER_LOAN_SHARE)
        .groupBy("student_id", "all_loans")
        .agg(F.max(F.struct("reach", "form"))["form"].alias("home"))
    )
    votes = materialize(
        lookup(student_forms, primary_forms, "student_id", "inner")
        .groupBy("form", "home")
        .agg(
            F.count("*").alias("votes"),
            (F.sum("loans") / F.sum("all_loans")).alias("loan_share"),
        )
    )
    vote_totals = materialize_if_large(
        votes.groupBy("form").agg(F.sum("votes").alias("witnesses"))
    )
    primary_form_counts = materialize_if_large(
        primary_forms.groupBy("home").agg(F.count("*").alias("residents"))
    )
    candidate_links = lookup(
        lookup(votes.where("form <> home"), vote_totals, "form"),
        primary_form_counts,
        "home",
    )
    return candidate_links.where(
        (F.col("votes") / F.col("witnesses") > MIN_VOTE_SHARE)
        & (
            F.least(F.col("votes") / F.col("residents"), "loan_share")
            >= MIN_USAGE_SHARE
        )
        & (F.abs(F.length("form") - F.length("home")) <= MAX_LENGTH_DIFFERENCE)
    ).select("form", F.col("home").alias("parent"))


def _generate_abbreviations(name: Column, at: Column) -> Column:
    """Return an array of candidate abbreviations of ``name``, with nulls for those that do not apply.

    Candidates are truncations to ``at`` characters or, when ``at`` is 1, the initials and contractions.
    """

    def truncate_mid_word(text: Column) -> Column:
        two_letters_each_side = F.substring(text, at - 1, 4).rlike(r"^\p{L}{4}$")
        return F.when(
            (at >= MIN_ABBREVIATION_LENGTH) & two_letters_each_side, F.left(text, at)
        )

    initials = F.regexp_replace(name, r"(\S)\S* ?", "$1")
    contractions = (
        F.regexp_replace(
            name, rf"^(\S{{1,{first_len}}})\S* (\S{{1,{second_len}}})\S*$", "$1$2"
        )
        for first_len, second_len in CONTRACTION_LENGTHS
    )
    multiword_abbrevs = (
        F.when((at == 1) & name.contains(" "), abbrev)
        for abbrev in (initials, *contractions)
    )
    plural = F.concat(truncate_mid_word(name), F.lit("s"))
    last_word = F.substring_index(name, " ", -1)
    return F.array(
        truncate_mid_word(name),
        plural,
        truncate_mid_word(last_word),
        *multiword_abbrevs,
    )


def _generate_typos(name: Column, at: Column) -> Column:
    """Return an array of the deletion and transposition typos of ``name`` at ``at``, or null in a short word."""
    before = F.left(name, at - 1)
    letter = F.substring(name, at, 1)
    after = F.substr(name, at + 1)
    word = F.concat(
        F.substring_index(before, " ", -1), letter, F.substring_index(after, " ", 1)
    )
    transposed = F.concat(
        before, F.left(after, F.lit(1)), letter, F.substr(after, F.lit(2))
    )
    return F.when(
        word.rlike(rf"^\p{{L}}{{{MIN_TYPO_WORD_LENGTH},}}$"),
        F.array(F.concat(before, after), transposed),
    )


def _match_variants(
    forms: DataFrame, generate_variants: Callable[[Column, Column], Column]
) -> DataFrame:
    """Pair each ``source`` form with every ``variant`` form that ``generate_variants`` yields, ignoring spaces."""

    def hash_key(text: Column) -> Column:
        return F.md5(F.replace(text, F.lit(" "))).alias("digest")

    row = F.struct("is_stored", "uses", "form")
    form = F.col("form")
    positions = forms.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(form))))
    candidates = positions.select(
        row.alias("source"),
        F.explode(generate_variants(form, F.col("at"))).alias("text"),
    ).dropna()
    known_forms = broadcast_if_small(forms.select(row.alias("variant"), hash_key(form)))
    return (
        candidates.select("source", hash_key(F.col("text")))
        .join(known_forms, "digest")
        .where("source <> variant")
    )


def _find_fuzzy_matches(forms: DataFrame) -> DataFrame:
    """Map each abbreviated or misspelled ``form`` to its ``full_form``, or to null if the match is ambiguous."""
    source = F.col("source")
    variant = F.col("variant")
    is_full_name = source["is_stored"] | (
        F.try_divide(source["uses"], variant["uses"]) >= MIN_FULL_NAME_SHARE
    )
    abbrev_matches = _match_variants(forms, _generate_abbreviations).where(
        is_full_name & ~variant["form"].isin(*UNABBREVIATED_SUBJECTS)
    )
    # When two spellings differ by a typo, prefer the stored one, then the more frequent one.
    typo_matches = _match_variants(forms, _generate_typos).select(
        F.least(source, variant)["form"], F.greatest(source, variant)["form"]
    )
    typos = materialize(typo_matches.toDF("form", "full_form"))
    abbreviations = abbrev_matches.select(variant["form"], source["form"]).subtract(
        typos.select("full_form", "form")
    )
    variants = materialize(typos.union(abbreviations))
    # Exclude targets that are themselves variants, so they do not compete with their own full name.
    full_name_matches = variants.join(
        variants.select(F.col("form").alias("full_form")), "full_form", "left_anti"
    )
    unique_match = F.when(F.min("full_form") == F.max("full_form"), F.min("full_form"))
    return full_name_matches.groupBy("form").agg(unique_match.alias("full_form"))


def _cluster_spellings(forms: DataFrame, loans: DataFrame) -> DataFrame:
    """Assign each ``form`` to a ``group`` with at most one stored department, plus stored variants of its name."""
    fuzzy_matches = _find_fuzzy_matches(
        forms.where(F.col("form") != _NORMALIZED_UNKNOWN)
    )
    links = materialize(
        forms.join(_infer_links_from_borrowers(loans), "form", "left").join(
            fuzzy_matches, "form", "left"
        )
    )
    link_target = F.coalesce(
        "parent", F.when(~F.col("is_stored"), F.col("full_form")), "form"
    )
    members = links.join(
        connected_components(links.select("form", link_target)).toDF("form", "circle"),
        "form",
    )
    # Split off stored forms that resolve to a different name than the component's most frequent stored form.
    resolved_form = F.coalesce("full_form", "form")
    canonical_form = F.max_by(resolved_form, F.struct("uses", "form")).alias("chief")
    canonical_forms = members.where("is_stored").groupBy("circle").agg(canonical_form)
    split_key = F.when(
        F.col("is_stored") & (resolved_form != F.col("chief")), resolved_form
    ).alias("dissent")
    return lookup(members, materialize_if_large(canonical_forms), "circle").select(
        "form", F.struct("circle", split_key).alias("group")
    )


def conform_departments(
    loans: DataFrame, sessions: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return one row per raw ``spelling`` in the feeds or the dimension, mapped to its canonical department.

    The canonical name is the group's most frequent stored spelling. If none is stored, it is the most frequent
    spelling and ``department_id`` is null. ``loans`` and ``sessions`` count the rows with that exact spelling.
    """
    usage_count = F.sum(F.col("loans") + F.col("sessions")).alias("uses")
    # Use small splits because these steps buffer or sort every (student, spelling) pair in a task's split.
    with small_splits(loans.sparkSession):
        spellings = materialize(_count_spellings(loans, sessions, departments))
        forms = materialize(
            spellings.groupBy("form").agg(
                (F.count("stored_id") > 0).alias("is_stored"), usage_count
            )
        )
        groups = materialize(_cluster_spellings(forms, loans))
    grouped = lookup(spellings, groups, "form", "inner")
    sort_key = F.struct(
        F.col("stored_id").isNull(),
        -(F.col("loans") + F.col("sessions")),
        "stored_id",
        "spelling",
    )
    name = F.when(
        F.col("form") == _NORMALIZED_UNKNOWN, rules.UNKNOWN_DEPARTMENT
    ).otherwise(clean_department_name("spelling"))
    canonical_names = grouped.groupBy("group").agg(
        F.min_by(name, sort_key).alias("department_name"),
        F.min_by("stored_id", sort_key).alias("department_id"),
    )
    conformed = lookup(grouped, materialize_if_large(canonical_names), "group", "inner")
    return conformed.select(
        "spelling", "department_name", "department_id", "loans", "sessions"
    )
