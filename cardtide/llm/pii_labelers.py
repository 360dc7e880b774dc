"""Patterns that generate candidate PII spans, and the labeling functions that vote on them.

The expressions read a span's ``kind``, its ``value``, and the text ``before`` and ``after`` it. Patterns use
possessive or bounded quantifiers and match only from the start of a character run, so they take linear time and
cannot overflow the stack on any input.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.llm.documents import bind

# Gazetteers, each a whitespace-separated list of regex alternatives.
_FIRST_NAMES = """
    Adam Ahmed Alejandro Alex Alice Ali Amanda Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Ben Bob Brian
    Camille Carlos Carmen Carol Catherine Charles Chen Chris Christian Christopher Claire Claudia Daniel David Diego
    Elena Elizabeth Emily Emma Eric Fatima Francisco François Frank George Hannah Hans Helen Hiroshi Isabel Isabelle
    Ivan Jacques James Jan Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Julie Jürgen Karen
    Kevin Klaus Laura Linda Lisa Lucas Lucía Luis Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael
    Michel Miguel Mohammed Monika Nancy Nathalie Nicolas Olga Olivia Omar Pablo Patricia Paul Pedro Peter Petra
    Philippe Pierre Priya Rahul Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula Wei
    William Wolfgang Yuki
"""
_NON_PERSON_WORDS = "Airport Bank City College Company Corp Foundation GmbH Hospital Inc Institute License Ltd University"
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Sr Sra Dear Hello Hi Contact Call Ask"
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"
_TOP_LEVEL_DOMAINS = (
    "au br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
_CARD_ISSUER_PREFIXES = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 64[4-9] 65"
_SECRET_PREFIXES = "AIza AKIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
_RESERVED_IP_PREFIXES = r"0\. 127\. 255\."

# Context keywords that precede each kind of PII, and keywords that indicate a non-PII number or code.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail mailto contact write courriel correo",
    "ip": "ip host client address login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "ssn": r"ssn social\ssecurity taxpayer",
    "iban": "iban account transfer konto compte cuenta",
    "birthdate": "born birth birthday dob geboren née? nacid[oa]",
    "address": "address lives? resides? deliver ship adresse dirección",
    "secret": "token secret password passwd bearer key apikey",
    "name": f"{_TITLES} name signed regards patient nom nombre",
}
_NON_PII_KEYWORDS = "build checksum commit hash invoice isbn md5 order part release section serial sha1 sha256 sku version"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Base rules. Each pattern is matched independently, and matches that pass ``is_valid`` are always reported.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"

# Loose patterns, whose matches must be accepted by the classifier. If several match, the first takes precedence.
LOOSE_PATTERNS = {
    "email": rf"[\w.+-]{{1,64}}+{_AT}(?:[\w-]{{1,63}}+(?:{_DOT}|\.)){{1,4}}[a-z]{{2,12}}",
    "ip": r"(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}",
    "card": r"\d{4}(?:[ .-]?\d{4}){3}",
    "phone": r"(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){2,4}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    "birthdate": r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}",
    "address": rf"\d{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    "secret": r"[\w-]{20,256}+(?<=\d[\w-]{0,19})",
    "name": rf"(?=\p{{Lu}})(?={_CAPITALISED} \p{{Lu}})(?!{_any_of(_TITLES)} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
}
ANY_LOOSE_PATTERN = (
    rf"(?<![\p{{L}}\d_])(?:{'|'.join(LOOSE_PATTERNS.values())})(?![\p{{L}}\d_])"
)
KINDS = list(LOOSE_PATTERNS)

# The typical format of each kind of PII.
_TYPICAL_FORMAT_PATTERNS = {
    "email": r"@|[\[(]at[\])]| dot ",
    "ip": r"^(?:\d{1,3}(?:\.\d{1,3}){3}|(?:\w+:){7}\w+|.*::.*)$",
    "card": r"^(?:\d{14,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})$",
    "phone": r"^(?:\+|\(\d{3}\)|\d{3}([.-])\d{3}\1\d{4}$|0\d(?:[ .]\d\d){4}$)",
    "ssn": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "iban": r"^(?:\w ?){15,34}$",
    "secret": r"^(?=.*[a-z])(?=.*[A-Z])\w{32,}$",
}


def _matches_kind_pattern(patterns: Mapping[str, str], column: str = "value") -> Column:
    """Check whether the column matches the pattern for the span's kind; false if that kind has no pattern."""
    conditions = [
        F.when(F.col("kind") == kind, F.col(column).rlike(pattern))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*conditions, F.lit(False))


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return bind(
            digit.cast("int") * (1 + index % 2),
            lambda value: F.when(value > 9, value - 9).otherwise(value),
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse("value"), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97() -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace("value", "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def is_valid() -> Column:
    """Check whether a base pattern match passes the validation for its kind."""
    kind = F.col("kind")
    num_digits = F.length(_extract_digits())
    has_valid_octets = F.forall(
        F.split("value", r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            F.when(num_digits.between(14, 19), _passes_luhn()).otherwise(False),
        )
        .when(kind == "phone", num_digits.between(10, 15))
        .otherwise(True)
    )


def classify_loose_match() -> Column:
    """Return the PII kind of an ``ANY_LOOSE_PATTERN`` match."""
    value = F.col("value")
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in LOOSE_PATTERNS.items()
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a span: 1 for PII, -1 for non-PII, 0 to abstain."""
    kind = F.col("kind")
    value = F.col("value")
    before = F.col("before")
    passes_checksum = F.when(kind == "card", _passes_luhn()).when(
        kind == "iban", _passes_mod_97()
    )
    in_gazetteer = _matches_kind_pattern(
        {
            "email": rf"(?i)\b{_any_of(_TOP_LEVEL_DOMAINS)}$",
            "card": f"^{_any_of(_CARD_ISSUER_PREFIXES)}",
            "iban": f"^{_any_of(_IBAN_COUNTRIES)}",
            "address": f" {_any_of(_STREET_TYPES)}$",
            "secret": f"^{_any_of(_SECRET_PREFIXES)}",
            "name": f"(?:^| ){_any_of(_FIRST_NAMES)} ",
        }
    )
    is_excluded = _matches_kind_pattern(
        {
            "ip": f"^{_any_of(_RESERVED_IP_PREFIXES)}",
            "name": rf"\b{_any_of(_NON_PERSON_WORDS)}\b",
        }
    )
    context_patterns = {
        name: rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})[^\n]{{0,20}}\z"
        for name, words in _CONTEXT_KEYWORDS.items()
    }
    context_patterns["name"] = (
        rf"(?iu)(?<!\p{{L}}){_any_of(_CONTEXT_KEYWORDS['name'])}(?: is)?\W{{1,3}}\z"
    )
    is_partial_token = before.rlike(r"\w[./-]?\z") | F.col("after").rlike(r"^[./-]?\w")
    return {
        "regex_form": _vote(
            _matches_kind_pattern(_TYPICAL_FORMAT_PATTERNS),
            value.rlike(r"^\W*+(\w)(?:\1|\W)*+$"),
        ),
        "regex_checksum": _vote(passes_checksum, ~passes_checksum),
        "gazetteer": _vote(
            in_gazetteer,
            is_excluded | (kind.isin("card", "iban", "address") & ~in_gazetteer),
        ),
        "context_cue": _vote(
            _matches_kind_pattern(context_patterns, "before"),
            before.rlike(rf"(?i)\b{_any_of(_NON_PII_KEYWORDS)}\b[^\n]{{0,9}}\z"),
        ),
        "context_edge": _vote(F.lit(False), is_partial_token),
    }


def features() -> dict[str, Column]:
    """Return the binary (0 or 1) features the classifier uses in addition to the labeler votes."""
    indicators = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "has_separators": F.col("value").rlike(r"[ .()-]"),
        "is_assigned": F.col("before").rlike(r"""[:=] ?["']?\z"""),
        "is_long": F.length("value") > 24,
    }
    return {name: indicator.cast("int") for name, indicator in indicators.items()}
