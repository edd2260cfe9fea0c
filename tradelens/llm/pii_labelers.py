"""PII candidate extraction and labeling functions for weak supervision.

A labeler returns 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy and need not cover every PII kind,
because their reliability is estimated from the corpus.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

CONTEXT_CHARS = 40

# Gazetteers: common given names and surnames, and words indicating that a capitalised phrase is not a person's name.
GIVEN_NAMES = frozenset(
    """ahmed alice ana andrea anna antonio barbara bob carlos carmen charles claire daniel david elena elizabeth emily
    emma fatima francisco george hans helen isabel james jane javier jean jennifer jessica john jose josé joseph juan
    julia karen klaus laura linda lisa luis manuel margaret maria maría marie mark mary michael michel mohammed nicolas
    olivia patricia paul peter pierre priya richard robert sarah sophie stefan susan thomas ursula wei
    william""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia garcía gonzalez hernandez
    jackson johnson jones khan kim lee lopez lópez martin martinez meyer miller moore moreau müller nguyen patel perez
    rodriguez rossi sanchez schmidt schneider singh smith taylor thompson wagner wang weber williams wilson""".split()
)
NON_PERSON_WORDS = frozenset(
    """airport and association avenue bank center church city college company corporation county das de der die el for
    foundation group hospital hotel inc institute la le les license los ltd museum national of park public river road
    school square state station street the university version""".split()
)
STREET_WORDS = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Blvd",
    "Court",
    "Drive",
    "Lane",
    "Place",
    "Road",
    "Rd",
    "Street",
    "St",
)
EMAIL_DOMAIN_WORDS = frozenset(
    "com de edu es fr gmail gmx gov hotmail icloud mail net org outlook proton uk yahoo".split()
)
# Issuer identification number (IIN) prefixes of the major card networks.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context keywords for each PII kind, and negative keywords that indicate a non-PII number or name.
_PHONE_CUES = "call cell contact fax mobile phone reach tel telefon telephone teléfono téléphone whatsapp"
_CARD_CUES = "account amex card carte credit debit karte konto mastercard pay payment tarjeta visa"
_EMAIL_CUES = "contact correo courriel email mail reach write"
_PERSON_CUES = "contact dear dr frau herr madame miss monsieur mr mrs ms name patient prof señor señora"
CUES = {
    "email": frozenset(_EMAIL_CUES.split()),
    "ip": frozenset("address client from host ip login".split()),
    "card": frozenset(_CARD_CUES.split()),
    "phone": frozenset(_PHONE_CUES.split()),
    "account": frozenset(_CARD_CUES.split()),
    "telephone": frozenset(_PHONE_CUES.split()),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank iban konto transfer virement".split()),
    "birthdate": frozenset("birth birthday born dob geboren nacida nacido née".split()),
    "address": frozenset("address deliver home live lives living resides ship".split()),
    "mailbox": frozenset(_EMAIL_CUES.split()),
    "person": frozenset(_PERSON_CUES.split()),
}
NEGATIVE_CUES = frozenset(
    "article barcode build ean invoice isbn item model order part published release serial sku tracking version".split()
)

# The domain is optional so that a local part without one is consumed once, avoiding quadratic rescanning.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER_REGEXES = {
    "telephone": re.compile(
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
    ),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    "birthdate": re.compile(
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}(?:-[0-9]{2}){2})\b"
    ),
    "address": re.compile(
        rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} (?:{'|'.join(STREET_WORDS)})\b"
    ),
}
_OBFUSCATED_EMAIL_RE = re.compile(
    r"\b[\w.]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
)
_NAME_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
# Match the surname in a lookahead so that "Dear Jane Doe" yields both "Dear Jane" and "Jane Doe".
_PERSON_RE = re.compile(
    rf"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{{1,20}}(?=( (?:[A-Z]\. )?{_NAME_PATTERN})\b)"
)
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate PII span with its lowercased words and context words. Rule-based spans are always reported."""

    kind: str
    start: int
    end: int
    by_rule: bool
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _find_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    if "@" in text:
        yield from (
            ("email", *match.span(), True)
            for match in _EMAIL_RE.finditer(text)
            if match[1]
        )
    if _DIGIT.search(text):
        yield from (
            ("ip", *m.span(), True)
            for m in _IP_RE.finditer(text)
            if all(map(_is_octet, m[0].split(".")))
        )
        for match in _CARD_RE.finditer(text):
            if 12 <= len(digits := _extract_digits(match[0])) <= 19:
                yield (
                    ("card", *match.span(), True)
                    if passes_luhn(digits)
                    else ("account", *match.span(), False)
                )
        yield from (
            ("phone", *m.span(), True)
            for m in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(m[0])) <= 15
        )
        for kind, pattern in _NUMBER_REGEXES.items():
            yield from (
                (kind, *match.span(), False) for match in pattern.finditer(text)
            )
    if "[at]" in text or "(at)" in text:
        yield from (
            ("mailbox", *match.span(), False)
            for match in _OBFUSCATED_EMAIL_RE.finditer(text)
        )
    yield from (
        ("person", match.start(), match.end(1), False)
        for match in _PERSON_RE.finditer(text)
    )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the spans matched by the four fixed rules, plus all other spans that match a PII pattern."""
    for kind, start, end, by_rule in _find_spans(text):
        parts = (
            text[max(start - CONTEXT_CHARS, 0) : start],
            text[start:end],
            text[end : end + CONTEXT_CHARS],
        )
        before, words, after = (_LETTERS.findall(part.lower()) for part in parts)
        yield Candidate(
            kind, start, end, by_rule, text[start:end], words, before[-4:], after[:2]
        )


def well_formed(span: Candidate) -> int:
    """Vote on whether the value matches the standard format for its kind."""
    patterns = {
        "account": r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        "telephone": r"\([2-9].*|[2-9][0-9]{2}([.-])[0-9]{3}\1.*",
        "ssn": r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    }
    if span.kind in patterns:
        return (
            1
            if re.fullmatch(patterns[span.kind], span.value)
            else -(span.kind == "ssn")
        )
    return int(span.by_rule or span.kind == "mailbox")


def check_digits(span: Candidate) -> int:
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return (
            1
            if int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
            else -1
        )
    return int(span.kind == "card")


def repetitive(span: Candidate) -> int:
    """Vote against values made of repeated digits or words, which are usually placeholders or noise."""
    if span.kind == "person":
        return -(span.words[0] == span.words[-1])
    digits = _extract_digits(span.value)
    return -(len(digits) > 6 and len(set(digits)) <= 2)


def listed_start(span: Candidate) -> int:
    if span.kind in ("card", "account"):
        return int(span.value.startswith(CARD_PREFIXES))
    return int(span.kind == "person" and span.words[0] in GIVEN_NAMES)


def listed_end(span: Candidate) -> int:
    gazetteers = {
        "person": SURNAMES,
        "email": EMAIL_DOMAIN_WORDS,
        "mailbox": EMAIL_DOMAIN_WORDS,
    }
    return int(
        span.kind == "address"
        or not gazetteers.get(span.kind, frozenset()).isdisjoint(span.words[-1:])
    )


def listed_as_impersonal(span: Candidate) -> int:
    if span.kind != "person":
        return 0
    return -(
        not NON_PERSON_WORDS.isdisjoint(span.words)
        or not CUES["person"].isdisjoint(span.words)
    )


def announced(span: Candidate) -> int:
    return int(
        not CUES[span.kind].isdisjoint(
            span.before[-2:] if span.kind == "person" else span.before
        )
    )


def announced_as_other(span: Candidate) -> int:
    return -(not NEGATIVE_CUES.isdisjoint(span.before[-2:]))


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    well_formed,
    check_digits,
    repetitive,
    listed_start,
    listed_end,
    listed_as_impersonal,
    announced,
    announced_as_other,
)


def votes(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]
