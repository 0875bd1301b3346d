"""Candidate span generation and weak labelers for PII detection.

Permissive regexes generate the candidates. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain).
Labelers may be noisy: ``label_model`` estimates the accuracy of each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from ordermill.llm.identifiers import (
    DIGITS,
    Span,
    extract_digits,
    contains_any_char,
    passes_luhn,
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3
_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}+"

# Gazetteers: common given names, street suffixes, and words that indicate the name of a place or
# organisation.
_GIVEN_NAMES = """
    ahmed alice ana anna antonio barbara carlos carmen chen daniel david elena elizabeth emma fatima
    françois hans isabel james jane jean jennifer john josé juan julia jürgen klaus laura linda luis
    maria marie maría mary michael mohammed olga patricia paul peter pierre priya robert sarah
    sophie susan thomas ursula william"""
_STREET_WORDS = (
    "avenue ave boulevard court drive lane place rd road square st street way"
)
_INSTITUTION_WORDS = """
    airport bank bridge church city college company corp foundation gmbh hospital hotel inc
    institute island lake ltd museum park river school university"""


class Candidate(NamedTuple):
    """A span with its ``value``, lowercase context words, and a flag for validated identifiers."""

    span: Span
    value: str
    before: list[str]
    after: list[str]
    is_identifier: bool


class _KindSpec(NamedTuple):
    """Patterns, format validator and context cues for one kind of PII."""

    needs_one_of: str
    loose: str
    well_formed: Callable[[str], bool | None]
    known: str
    known_otherwise: str
    cues: str


def _make_positive_matcher(pattern: str) -> Callable[[str], bool | None]:
    """Build a matcher that returns True on a full match and None (abstain) otherwise."""
    return lambda value: True if re.fullmatch(pattern, value) else None


def _any_word_pattern(words: str) -> str:
    return rf"(?i:\b(?:{'|'.join(words.split())})\b)"


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_KIND_SPECS = {
    "email": _KindSpec(
        needs_one_of="[(",
        loose=rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        well_formed=_make_positive_matcher(r".*[^A-Za-z][A-Za-z]{2,6}"),
        known=_any_word_pattern("aol gmail gmx hotmail icloud outlook proton yahoo"),
        known_otherwise="^"
        + _any_word_pattern("info noreply no-reply postmaster sales support"),
        cues="contact correo courriel email mail write",
    ),
    "ip": _KindSpec(
        needs_one_of=":",
        loose=r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        well_formed=lambda value: value.count("::") == 1 or value.count(":") == 7,
        known=r"^(?:200[1-3]|2[46ac]0.):",
        known_otherwise=r"^(?:0|10|127|192\.168)\.|^fe80:",
        cues="address client host ip login",
    ),
    "card": _KindSpec(
        needs_one_of=DIGITS,
        loose=r"(?<![\w.-])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?!\w)",
        well_formed=lambda value: passes_luhn(extract_digits(value)),
        known="^(?:4|5[1-5]|3[47]|6011)",
        known_otherwise="^97[89]",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    "phone": _KindSpec(
        needs_one_of=DIGITS,
        loose=r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,4}(?:[ .-]?[0-9]){4,7}\b",
        well_formed=_make_positive_matcher(
            r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"
        ),
        known=r"^\(?0(?:1[5-7]|20|30|40|6|7|89)",
        known_otherwise=r"^\(?(?:0?800|888|877|866)\b|^(?:19|20)\d\d-\d\d-|^\d\d\.\d\d\.\d{4}",
        cues="appelez call cell fax handy llame mobile phone tel telefon teléfono téléphone",
    ),
    "national_id": _KindSpec(
        needs_one_of=DIGITS,
        loose=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=lambda value: all(int(part) for part in value.split("-")),
        known="^[0-8]",
        known_otherwise="^(?:666|9)",
        cues="id security social ssn taxpayer",
    ),
    "iban": _KindSpec(
        needs_one_of=DIGITS,
        loose=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        well_formed=_is_iban,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        known_otherwise="^(?:US|XS)",
        cues="account bank compte cuenta iban konto",
    ),
    "credential": _KindSpec(
        needs_one_of=DIGITS,
        loose=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])(?a:[\w-]{20,200}+)(?![\w-])",
        well_formed=_make_positive_matcher(r"AKIA[A-Z0-9]{16}|gh[pousr]_\w{36}"),
        known="^(?:AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
        known_otherwise=r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-",
        cues="apikey bearer key passwd password secret token",
    ),
    "address": _KindSpec(
        needs_one_of=DIGITS,
        loose=rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,3}}\b",
        well_formed=lambda value: None,
        known=_any_word_pattern(_STREET_WORDS),
        known_otherwise=_any_word_pattern(_INSTITUTION_WORDS),
        cues="address deliver live lives living resides ship",
    ),
    "person": _KindSpec(
        needs_one_of=" ",
        # Match the second word in a lookahead so that it can also start the next candidate.
        loose=rf"([A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{{2,20}}+)(?! \1\b)(?=(?P<rest> {_CAPITALISED})\b)",
        well_formed=lambda value: None,
        known="^" + _any_word_pattern(_GIVEN_NAMES),
        known_otherwise=_any_word_pattern(f"{_INSTITUTION_WORDS} {_STREET_WORDS}"),
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora sincerely",
    ),
}
KINDS = tuple(_KIND_SPECS)
_NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn order serial sha sku version".split()
)


def find_candidates(text: str, identifiers: list[Span]) -> Iterator[Candidate]:
    """Yield the validated ``identifiers``, then every permissive match they do not fully cover."""
    identifier_mask = bytearray(len(text))
    for span in identifiers:
        identifier_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        yield _build_candidate(text, span, is_identifier=True)
    for name, kind in _KIND_SPECS.items():
        for match in (
            re.finditer(kind.loose, text)
            if contains_any_char(text, kind.needs_one_of)
            else ()
        ):
            end = match.end("rest") if "rest" in match.re.groupindex else match.end()
            if not all(identifier_mask[match.start() : end]):
                yield _build_candidate(
                    text, Span(name, match.start(), end), is_identifier=False
                )


def _build_candidate(text: str, span: Span, is_identifier: bool) -> Candidate:
    words_before = _LETTERS.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    )
    words_after = _LETTERS.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())
    value = text[span.start : span.end]
    return Candidate(
        span, value, words_before[-_CONTEXT_WORDS:], words_after[:1], is_identifier
    )


def _vote_strict_format(candidate: Candidate, kind: _KindSpec) -> int:
    is_valid = candidate.is_identifier or kind.well_formed(candidate.value)
    return {True: 1, False: -1, None: 0}[is_valid]


def _vote_placeholder(candidate: Candidate, kind: _KindSpec) -> int:
    characters = re.sub(r"\W", "", candidate.value)
    return -bool(re.search(r"(.)\1{7}|^0?12345678", characters))


def _vote_gazetteer(candidate: Candidate, kind: _KindSpec) -> int:
    return int(bool(re.search(kind.known, candidate.value)))


def _vote_negative_gazetteer(candidate: Candidate, kind: _KindSpec) -> int:
    return -bool(re.search(kind.known_otherwise, candidate.value))


def _vote_cue(candidate: Candidate, kind: _KindSpec) -> int:
    return int(any(word in candidate.before for word in kind.cues.split()))


def _vote_negative_cue(candidate: Candidate, kind: _KindSpec) -> int:
    return -any(word in _NEGATIVE_CUES for word in candidate.before)


class Labeler(NamedTuple):
    """A labeling function and its prior accuracy."""

    vote: Callable[[Candidate, _KindSpec], int]
    prior_accuracy: float


LABELERS = {
    "regex_format": Labeler(_vote_strict_format, 0.85),
    "regex_placeholder": Labeler(_vote_placeholder, 0.95),
    "gazetteer": Labeler(_vote_gazetteer, 0.7),
    "gazetteer_against": Labeler(_vote_negative_gazetteer, 0.9),
    "context": Labeler(_vote_cue, 0.8),
    "context_against": Labeler(_vote_negative_cue, 0.9),
}


def votes_on(candidate: Candidate) -> list[int]:
    """Return each labeler's vote on ``candidate``, in ``LABELERS`` order."""
    return [
        labeler.vote(candidate, _KIND_SPECS[candidate.span.kind])
        for labeler in LABELERS.values()
    ]
