"""Candidate spans of personal data, and the labelers that vote on them. All are column expressions.

Patterns use possessive repeats and look-behinds where these cannot change a match, so that a run
of a million digits or letters takes linear time and no stack.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    element_at,
    flatten,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rlike,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tierwise.functions.names import evaluate_once

CONTEXT_CHARS = 32
_PREFIX_SUM_BLOCK_SIZE = 128
_DIGITS = tuple("0123456789")

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, IBAN country
# codes, API key prefixes, given names and street suffixes.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|[a-z]{2}"
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|35|6011|62|64[4-9]|65"
_CALLING_CODES = "1|2[07]|3[0-9]|4[0-9]|5[0-9]|6[0-6]|7|8[1246]|9[0-8]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_API_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|sk_live_|xox[abp]-"
_GIVEN_NAMES = (
    "Ana|Anna|Carlos|David|Elena|Emma|Hans|James|Jane|Jean|John|José|Juan|Julia|Laura|Luis|Maria"
    "|Marie|Mary|Michael|Paul|Peter|Pierre|Robert|Sarah|Sophie|Thomas|William"
)
_STREET_SUFFIXES = "Avenue|Boulevard|Drive|Lane|Road|Street"
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"
_HONORIFICS = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
# Keywords indicating that the number after them is not PII.
_NON_PII_KEYWORDS = (
    "version|release|build|section|chapter|isbn|order|invoice|serial|sku|tracking"
)


@dataclass(frozen=True)
class PiiType:
    """A kind of personal data, with what its labelers know. Their patterns are searched for.

    Attributes:
        pattern: Finds the candidates, leftmost and without overlap.
        hints: Every candidate holds one of these strings, so other texts are passed over.
        usual_form: Matches a value in its customary layout.
        gazetteer: Matches a value with a listed part.
        cues: Lower-case words that announce such a value.
        is_certain: A test that puts a value beyond doubt, whatever the labelers say.
    """

    name: str
    pattern: str
    hints: tuple[str, ...]
    usual_form: str
    gazetteer: str
    cues: str
    is_certain: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_sum(reversed_digits: Column) -> Column:
        weighted = transform(
            reversed_digits, lambda digit, i: digit.cast("int") * (i % 2 + 1)
        )
        return aggregate(
            weighted, lit(0), lambda acc, x: acc + x - (x > 9).cast("int") * 9
        )

    passes_luhn = luhn_sum(split(reverse(_extract_digits(value)), "")) % 10 == 0
    return when(length(_extract_digits(value)).between(16, 19), passes_luhn).otherwise(
        False
    )


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=("@",),
        usual_form=r"^.{1,64}@.{1,240}\.[A-Za-z]{2,24}$",
        gazetteer=rf"(?i)\.(?:{_TOP_LEVEL_DOMAINS})$",
        cues="e-?mail|mailto|contact|write|correo|courriel",
        is_certain=lambda value: lit(True),
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hints=_DIGITS,
        usual_form=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        gazetteer=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="ip|host|server|client|login",
        is_certain=_is_valid_ipv4,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        hints=_DIGITS,
        usual_form=r"^(?:[0-9]{4}[ -]?){4}$|^[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}$",
        gazetteer=f"^(?:{_CARD_ISSUER_PREFIXES}|3[47])",
        cues="card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        is_certain=_is_valid_card_number,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hints=_DIGITS,
        usual_form=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){3,5}$",
        gazetteer=rf"^\+(?:{_CALLING_CODES})[ (]",
        cues="call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
        is_certain=lambda value: length(_extract_digits(value)).between(8, 15),
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"(?![0-9])",
        hints=_DIGITS,
        usual_form=r"^\(?[2-9][0-9]{2}\)?[ .-]?[2-9]",
        gazetteer=r"^\(?(?:202|212|213|305|312|415|416|617|646|718)",
        cues="call|phone|tel|mobile|fax",
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![0-9+-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hints=_DIGITS,
        usual_form="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        gazetteer="^(?!000|666)(?:[0-6]|7[0-6]|77[0-2])",
        cues="ssn|social security|taxpayer",
    ),
    PiiType(
        "bank_account",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        hints=_DIGITS,
        usual_form="(?:[0-9] ?){8}",
        gazetteer=f"^(?:{_IBAN_COUNTRIES})",
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiType(
        "secret",
        rf"(?:{_API_KEY_PREFIXES})[\w-]{{16,}}+"
        rf"""|(?<=[=:"' ])(?<=[=:][ "']{{0,2}})(?<=(?i:{_SECRET_NAMES})["' ]?[=:][ "']{{0,2}})"""
        r"[\w/+-]{8,}+",
        hints=("=", ":", "_", "AKIA", "ASIA", "AIza", "xox"),
        usual_form=r"^(?=\D*+\d)(?=[^A-Za-z]*+[A-Za-z])|^[A-Z]{20}$",
        gazetteer=f"^(?:{_API_KEY_PREFIXES})",
        cues=_SECRET_NAMES,
    ),
    PiiType(
        "person",
        r"[A-Z][a-zé]{1,6}+(?=\.? \p{Lu}\p{Ll})"
        rf"(?:(?<=\b(?:{_HONORIFICS}))\.?|(?<=\b(?:{_GIVEN_NAMES})))(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        hints=(" ",),
        usual_form=r"^\p{L}+ \p{L}{3}",
        gazetteer=rf"(?:^| )(?:{_GIVEN_NAMES}) |^(?:Mr|Mrs|Ms|Dr|Prof)\. ",
        cues="name|named|dear|signed|patient|customer|contact",
    ),
    PiiType(
        "street_address",
        rf"[0-9](?<!\w[0-9])[0-9]{{0,4}}(?: [A-Z][a-z]++){{1,3}}? (?:{_STREET_SUFFIXES}|Ave|Rd|St)\b",
        hints=_DIGITS,
        usual_form=r"^[1-9][0-9]* [A-Z][a-z]{2}",
        gazetteer=f" (?:{_STREET_SUFFIXES})$",
        cues="address|lives at|living at|resides at|deliver to",
    ),
)
LABELERS = (
    "check_digits",
    "usual_form",
    "gazetteer",
    "cue_words",
    "impersonal_context",
)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate PII spans in a text, ordered by type and then by position.

    Each span has ``kind`` (an index into ``PII_TYPES``), ``start`` and ``end`` offsets in code
    points, the matched ``value``, and the context ``before`` and ``after`` it. Offsets are computed
    by splitting on the pattern and taking a running total of the gap and match lengths.
    """
    hint_groups = list(dict.fromkeys(pii_type.hints for pii_type in PII_TYPES))
    has_hints = array(
        *(reduce(or_, map(text.contains, hints)) for hints in hint_groups)
    )

    def extract_matches(hint_flags: Column) -> Column:
        matches = (
            regexp_extract_all(text, lit(pii_type.pattern), 0) for pii_type in PII_TYPES
        )
        return array(
            *(
                when(hint_flags[hint_groups.index(t.hints)], m)
                for t, m in zip(PII_TYPES, matches)
            )
        )

    def locate_matches(values: Column, type_index: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(
                evaluate_once(lengths, running_totals),
                lambda end, i: struct(
                    type_index.alias("kind"),
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        return when(
            size(values) > 0,
            evaluate_once(
                split(text, get_pii_type_attribute(type_index, "pattern")), build_spans
            ),
        )

    return flatten(
        array_compact(
            transform(evaluate_once(has_hints, extract_matches), locate_matches)
        )
    )


def apply_labelers(span: Column) -> Column:
    """Return the votes of the ``LABELERS`` on a span: 1 for PII, -1 for not PII, 0 to abstain."""
    type_index = span["kind"]
    value = span["value"]
    left_context = lower(span["before"])

    def to_vote(is_pii: Column) -> Column:
        return when(is_pii, 1).otherwise(-1)

    validator_votes = (
        when(type_index == i, to_vote(pii_type.is_certain(value)))
        for i, pii_type in enumerate(PII_TYPES)
        if pii_type.is_certain
    )
    cue_pattern = concat(
        lit(r"(?<!\p{L})(?:"),
        get_pii_type_attribute(type_index, "cues"),
        lit(r")(?!\p{L})"),
    )
    has_non_pii_context = left_context.rlike(
        rf"\b(?:{_NON_PII_KEYWORDS})\b(?: no| number| id)?\W*$"
    )
    return array(
        coalesce(*validator_votes, lit(0)),
        to_vote(rlike(value, get_pii_type_attribute(type_index, "usual_form"))),
        rlike(value, get_pii_type_attribute(type_index, "gazetteer")).cast("int"),
        rlike(left_context, cue_pattern).cast("int"),
        -has_non_pii_context.cast("int"),
    )


def get_pii_type_attribute(type_index: Column, attribute: str) -> Column:
    """Look up an attribute of the PII type at the given index in ``PII_TYPES``."""
    return lit([getattr(pii_type, attribute) for pii_type in PII_TYPES])[type_index]


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array, computed in blocks to avoid quadratic copying."""

    def accumulate(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) + value))

        return aggregate(values, array(initial).cast("array<int>"), append_sum)

    def accumulate_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        block_offsets = F.slice(accumulate(block_totals, lit(0)), 1, size(blocks))
        prefix_sums = zip_with(blocks, block_offsets, accumulate)
        return flatten(
            transform(
                prefix_sums, lambda block: F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE)
            )
        )

    block_starts = sequence(lit(1), size(numbers), lit(_PREFIX_SUM_BLOCK_SIZE))
    return evaluate_once(
        transform(
            block_starts, lambda start: F.slice(numbers, start, _PREFIX_SUM_BLOCK_SIZE)
        ),
        accumulate_blocks,
    )
