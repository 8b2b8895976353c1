"""PII entity types, with their candidate patterns and labeler rules.

Patterns use Java regex syntax. They are possessive or bounded and start only at the boundary of a character run, so
matching takes linear time and little stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: frequent given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie Mary Michael Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
SURNAMES = """
    Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González Hoffmann Johnson Jones Leroy
    López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith Taylor Wagner
    Weber Williams Wilson
"""
# Gazetteer: words that mark a capitalised phrase as a non-person entity, plus placeholder values.
IMPERSONAL_WORDS = """
    Avenue Bank City College Commons Company Foundation General Inc Institute Library License Ltd Museum New Public
    Road Saint School Software States Street The United University changeme placeholder
"""
MAIL_PROVIDERS = "gmail gmx hotmail icloud outlook proton yahoo"
# Context cues: preceding words that mark a value as a non-personal identifier.
IMPERSONAL_CUES = "build checksum commit digest doi hash invoice isbn model order part release serial sha under version"

_NAME_CUES = "Call Contact Dear Dr Frau Hello Herr Hi Mme Mr Mrs Ms Name Named Prof Regards Señor Señora Signed"
_STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Way"
_DIGIT = "[0-9]"
_NUMBER_START = r"(?<![0-9A-Za-z.+-])"
_NUMBER_END = r"(?![0-9A-Za-z]|[.-][0-9])"


def any_of(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_card_checksum(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _digits(value)
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _has_iban_checksum(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class SpanKind:
    """A PII entity type. ``pattern`` extracts candidates from texts that match the ``trigger`` prefilter.

    The other fields configure the labelers: ``form`` is a regex that fully matches a well-formed value, ``check``
    validates its digits, ``known`` is a regex for gazetteer entries within it, and ``cues`` lists context words that
    tend to appear shortly before it.
    """

    name: str
    pattern: str
    trigger: str = ""
    form: str | None = None
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    cues: str = ""


# Rule-based kinds: every match that passes its check is PII, regardless of the classifier score.
CERTAIN_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        form=r".+\.[A-Za-z]{2,}",
        known=any_of(MAIL_PROVIDERS),
        cues="contact email mail write",
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=_DIGIT,
        form=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        check=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
        ),
        cues="address client host ip login server",
    ),
    SpanKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=_DIGIT,
        form=r"[0-9]{4}(?:[ -]?[0-9]{4}){3}",
        check=_has_card_checksum,
        known="^(?:3[47]|4|5[1-5]|6011)",
        cues="amex card credit mastercard visa",
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=_DIGIT,
        form=r"\+[1-9][0-9]{0,2}[ .-].+",
        check=lambda value: F.length(_digits(value)).between(9, 15),
        known=r"^\+(?:1|33|34|44|49)",
        cues="call fax mobile phone tel",
    ),
)

# Learned kinds: a candidate is PII only if the classifier accepts it.
LEARNED_KINDS = (
    SpanKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(_NAME_CUES)})"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}(?!\p{L})",
        form=r"\S+ \p{Lu}\. \S+",
        known=any_of(GIVEN_NAMES + SURNAMES),
        cues=_NAME_CUES,
    ),
    SpanKind(
        "address",
        rf"{_NUMBER_START}[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {any_of(_STREET_TYPES)}",
        trigger=_DIGIT,
        form=r"[1-9][0-9]{0,3} \S+(?: \S+){1,2}",
        known=any_of(_STREET_TYPES),
        cues="address deliver lives living resides ship",
    ),
    SpanKind(
        "telephone",
        rf"{_NUMBER_START}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_NUMBER_END}",
        trigger=_DIGIT,
        form=r"\([0-9]{3}\).+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
        cues="call fax mobile phone tel",
    ),
    SpanKind(
        "ssn",
        rf"{_NUMBER_START}[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}{_NUMBER_END}",
        trigger=_DIGIT,
        form="[0-9-]+",
        check=lambda value: ~value.rlike("^(?:000|666|9)|[ -]00[ -]|0000$"),
        cues="security social ssn",
    ),
    SpanKind(
        "iban",
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
        trigger=_DIGIT,
        check=_has_iban_checksum,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="account iban transfer",
    ),
    SpanKind(
        "account",
        rf"{_NUMBER_START}[0-9]{{8,19}}+{_NUMBER_END}",
        trigger=_DIGIT,
        cues="account acct card customer member passport patient",
    ),
    SpanKind(
        "birthdate",
        rf"{_NUMBER_START}(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|(?:[0-9]{{1,2}}[./]){{2}}[0-9]{{4}}){_NUMBER_END}",
        trigger=_DIGIT,
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    SpanKind(
        "mailbox",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        trigger=r"[\[(]at",
        form=r".+\W[A-Za-z]{2,}",
        known=any_of(MAIL_PROVIDERS),
        cues="contact email mail write",
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        trigger=_DIGIT,
        known="^(?:AIza|AKIA|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
        cues="bearer key password secret token",
    ),
)
