"""Patterns for candidate PII spans, and the weak labelers that vote on them.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). Patterns use possessive quantifiers and match only
from the start of a character run, so they take linear time and long runs cannot overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from routehealth.llm.words import extract_words

LABELERS = ("regex", "gazetteer", "context")

# Gazetteers: common top-level domains, card issuer prefixes with their lengths, calling codes,
# private and loopback networks, access key prefixes, given names, and words that end the names
# of places or other non-person entities.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|at|ch|fr|es|it|nl|br|cn|in|jp"
)
CARD_ISSUERS = (
    r"4\d{15}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|35\d{14}|6(?:011|[25]\d\d)\d{12}"
)
CALLING_CODES = "1|7|20|27|3[0-469]|35|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168"
KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Alice|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emma|Fatima|Hans|James|"
    "Jane|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Lukas|Maria|María|Marie|Mary|"
    "Michael|Mohammed|Olga|Paul|Peter|Pierre|Priya|Robert|Sarah|Sophie|Susan|Thomas|William"
)
NON_SURNAMES = "Avenue|Bridge|City|College|Company|Hotel|Island|License|Park|Road|Street|University"

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build|checksum|commit|hash|invoice|isbn|md5|order|release|serial|sha\\d*|version"
)

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_AT, _DOT = (rf" ?[\[(](?i:{word})[\])] ?" for word in ("at", "dot"))


@dataclass(frozen=True)
class SpanFinder:
    """Proposes the leftmost non-overlapping matches of ``pattern`` as spans of one ``kind``.

    The ``regex`` and ``gazetteer`` labelers vote on the matched text. The context labeler votes
    positive if one of the ``cues`` appears shortly before the match. For a ``base`` finder, any
    match that the regex labeler accepts is always treated as PII.
    """

    kind: str
    pattern: str
    regex: Callable[[Column], Column]
    gazetteer: Callable[[Column], Column]
    cues: str
    base: bool = False

    def votes(self, value: Column, left_context: Column) -> Column:
        has_pii_cue = left_context.rlike(
            rf"(?iuU)(?<!\p{{L}})(?:{self.cues})\b(?:\W+\w+){{0,1}}\W*\z"
        )
        has_non_pii_cue = left_context.rlike(
            rf"(?i)\b(?:{NON_PII_CUES})\b(?:\W+(?:id|no|number))?\W*\z"
        )
        votes = (
            self.regex(value),
            self.gazetteer(value),
            _vote(has_pii_cue, has_non_pii_cue),
        )
        return F.struct(*[vote.alias(name) for name, vote in zip(LABELERS, votes)])


def passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.reverse(extract_words(digits, "[0-9]")), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _vote(is_positive: Column | bool, is_negative: Column | bool = True) -> Column:
    return F.when(F.lit(is_positive), 1).when(F.lit(is_negative), -1).otherwise(0)


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _vote_known_tld(value: Column) -> Column:
    return _vote(value.rlike(rf"(?i)[^a-z0-9-](?:{TOP_LEVEL_DOMAINS})\z"))


_EMAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|write"
_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|téléphone"

FINDERS = (
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=lambda value: _vote(True),
        gazetteer=_vote_known_tld,
        cues=_EMAIL_CUES,
        base=True,
    ),
    SpanFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=lambda value: _vote(
            _full_match(value, rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}")
        ),
        gazetteer=lambda value: _vote(
            False, value.rlike(rf"\A(?:{PRIVATE_NETWORKS})\.")
        ),
        cues="address|client|host|ip|login",
        base=True,
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        regex=lambda value: _vote(
            F.length(_extract_digits(value)).between(14, 19)
            & passes_luhn(_extract_digits(value))
        ),
        gazetteer=lambda value: _vote(
            _full_match(_extract_digits(value), CARD_ISSUERS)
        ),
        cues="amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
        base=True,
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=lambda value: _vote(F.length(_extract_digits(value)).between(10, 15)),
        gazetteer=lambda value: _vote(value.rlike(rf"\A\+(?:{CALLING_CODES})"), False),
        cues=_PHONE_CUES,
        base=True,
    ),
    SpanFinder(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
        regex=lambda value: _vote(value.rlike(_DOT), False),
        gazetteer=_vote_known_tld,
        cues=_EMAIL_CUES,
    ),
    SpanFinder(
        "phone",
        r"[(0-9](?<![\w.+-].)\d{2,4}+(?:\) ?|[ ./-])\d{3,4}+[ .-]\d{3,4}+(?![ .-]?\d)",
        regex=lambda value: _vote(
            _full_match(value, r"(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}"), False
        ),
        gazetteer=lambda value: _vote(
            False, value.rlike(r"\A\(?(?:0?800|888|877|866)\b")
        ),
        cues=_PHONE_CUES,
    ),
    SpanFinder(
        "national_id",
        r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        regex=lambda value: _vote(~value.rlike(r"\A(?:000|666|9)|-00-|0000\z")),
        gazetteer=lambda value: _vote(False, False),
        cues="security|ssn|taxpayer",
    ),
    SpanFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        regex=lambda value: _vote(False, F.regexp_count(value, F.lit("[_-]")) > 3),
        gazetteer=lambda value: _vote(value.rlike(rf"\A(?:{KEY_PREFIXES})"), False),
        cues="apikey|bearer|key|passwd|password|secret|token",
    ),
    SpanFinder(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        regex=lambda value: _vote(False, _full_match(value, r"(\S+) \1")),
        gazetteer=lambda value: _vote(
            _full_match(value, rf"(?:{GIVEN_NAMES}) (?!(?:{NON_SURNAMES})\z).+"),
            value.rlike(rf" (?:{NON_SURNAMES})\z"),
        ),
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|prof|señor|señora|signed",
    ),
)

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.base)
