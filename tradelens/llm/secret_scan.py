"""Finding keys, tokens and passwords. Only built-in functions are used, and nothing is shuffled.

Three fixed rules always apply. Beyond them, every long token with a digit or mixed case is a candidate. A window slides
over it, and its Shannon entropy is kept up to date from the counts of the character that enters and the one that
leaves. The candidate is a secret if some window reaches the threshold of its character class and no allow-list entry
matches it. A window also finds a random part behind a long, dull prefix.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.expressions import bind_once, cumulative_sums, text_or_empty

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
RULES = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}

ENTROPY_WINDOW = 20
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{{ENTROPY_WINDOW}}})(?={_TOKEN_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR_PATTERN}+"


class CharacterClass(NamedTuple):
    """An alphabet, and the bits per character that a window of random characters from it nearly always reaches."""

    kind: str
    alphabet: str
    threshold: float


# From the narrowest to the widest; a candidate belongs to the first that has all its characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 3.5),
    CharacterClass("entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.8),
)

# Random-looking strings that are harmless.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",  # numbers and dates
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests of web resources
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|x{6}",  # stand-ins from documentation
    r"(?i)abcdefgh|01234567|12345678",  # alphabets
    r"^(iVBORw0KGgo|/9j/4|R0lGOD)",  # PNG, JPEG and GIF images in Base64
)
# Identifiers, paths and slugs consist mostly of words. In a random string few characters lie in such runs.
_WORD_LIKE_PATTERN = r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{3,}(?![A-Za-z0-9])|(?<![A-Za-z0-9])[0-9]+(?![A-Za-z0-9])|[/_-]"
_MAX_WORD_SHARE = 0.8


def _find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as `value` and `end`. Adding up gaps and matches gives their positions."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = cumulative_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        found = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def peak_entropy(
    token: Column, alphabet: Column, window: int = ENTROPY_WINDOW
) -> Column:
    """The highest entropy, in bits per character, of any `window` consecutive characters; 0 for a shorter token.

    A window's entropy is log2(window) - sum(n log2 n) / window over its character counts; a step changes two of them.
    """

    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def slide(state: Column, step: Column) -> Column:
        enters = step["enters"]
        leaves = step["leaves"]
        counts = state["counts"]
        rising = F.get(counts, enters)
        falling = F.coalesce(F.get(counts, leaves), F.lit(0))
        change = (
            weight(rising + 1) - weight(rising) + weight(falling - 1) - weight(falling)
        )
        total = state["total"] + F.when(enters != leaves, change).otherwise(0.0)
        moved = F.transform(
            counts,
            lambda n, code: n
            + (code == enters).cast("int")
            - (code == leaves).cast("int"),
        )
        least = F.when(step["full"], F.least(state["least"], total)).otherwise(
            state["least"]
        )
        return F.struct(
            moved.alias("counts"), total.alias("total"), least.alias("least")
        )

    def steps(codes: Column) -> Column:
        def step(code: Column, index: Column) -> Column:
            leaves = F.coalesce(F.get(codes, index - window), F.lit(-1))
            return F.struct(
                code.alias("enters"),
                leaves.alias("leaves"),
                (index >= window - 1).alias("full"),
            )

        return F.transform(codes, step)

    uniform = weight(F.lit(window))
    counts = F.array_repeat(F.lit(0), F.length(alphabet) + 1)
    empty = F.struct(
        counts.alias("counts"), F.lit(0.0).alias("total"), uniform.alias("least")
    )
    codes = F.transform(
        F.split(token, ""), lambda character: F.instr(alphabet, character)
    )
    return F.aggregate(
        bind_once(codes, steps),
        empty,
        slide,
        lambda state: (uniform - state["least"]) / window,
    )


def _make_span(match: Column, order: int, kind: Column) -> Column:
    """A span whose fields are in the order by which spans are sorted."""
    start = match["end"] - F.length(match["value"])
    return F.struct(
        start.alias("start"),
        F.lit(order).alias("order"),
        kind.alias("kind"),
        match["end"].alias("end"),
    )


def _rule_spans(text: Column, kind: str) -> Column:
    found = _find_matches(text, RULES[kind])
    if RULES[kind] == ASSIGNMENT_PATTERN:
        found = F.filter(
            found,
            lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS,
        )
    return F.transform(
        found, lambda match: _make_span(match, list(RULES).index(kind), F.lit(kind))
    )


def _classify_token(token: Column) -> Column:
    def described(chosen: CharacterClass) -> Column:
        return F.struct(
            *(F.lit(value).alias(field) for field, value in chosen._asdict().items())
        )

    def unless_narrower(wider: Column, chosen: CharacterClass) -> Column:
        return F.when(
            token.rlike(f"^[{chosen.alphabet}]+$"), described(chosen)
        ).otherwise(wider)

    return reduce(
        unless_narrower,
        reversed(CHARACTER_CLASSES[:-1]),
        described(CHARACTER_CLASSES[-1]),
    )


def _entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    def suspicious(match: Column) -> Column:
        token = match["value"]
        wordless = F.length(F.regexp_replace(token, _WORD_LIKE_PATTERN, "")) > (
            1 - _MAX_WORD_SHARE
        ) * F.length(token)
        return reduce(
            lambda passing, pattern: passing & ~token.rlike(pattern),
            allow_list,
            wordless,
        )

    def judged(match: Column) -> Column:
        def span_if_random(chosen: Column) -> Column:
            random = (
                peak_entropy(match["value"], chosen["alphabet"]) >= chosen["threshold"]
            )
            return F.when(random, _make_span(match, len(RULES), chosen["kind"]))

        return bind_once(_classify_token(match["value"]), span_if_random)

    return F.array_compact(
        F.transform(
            F.filter(_find_matches(text, CANDIDATE_PATTERN), suspicious), judged
        )
    )


def with_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add `secrets`, the spans of each text by start and then by rule, with the entropy findings last.

    A rule's span is its whole match. Spans of different kinds may overlap. `allow_list` holds Java regular expressions;
    one that matches anywhere in a candidate suppresses it, but never a rule's span. A null text has no spans.
    """
    text = text_or_empty()
    found = F.concat(
        *(_rule_spans(text, kind) for kind in RULES), _entropy_spans(text, allow_list)
    )

    def reported(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*fields, (span["order"] < len(RULES)).alias("by_rule"))

    return docs.withColumn("secrets", F.transform(F.sort_array(found), reported))
