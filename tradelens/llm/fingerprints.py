"""Document fingerprints by consistent weighted sampling (Ioffe, 2010). Only built-in functions are used.

A text is a set of terms weighted by 1 + ln(count). For each sample, every term draws r and c from Gamma(2, 1) and b
from U(0, 1), the same in every text, and scores c / exp(r (t + 1 - b)) with t = floor(ln(weight) / r + b). The lowest
score wins. Two texts share a sample with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.

A score is determined by its term and t, so the lowest score itself stands for the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName
from tradelens.llm.expressions import bind_once, text_or_empty
from tradelens.sources.scratch import unique_name

SAMPLES = 64
HEX_DIGITS = 4

# The lowest score is exponential with the text's total weight as its rate. It exceeds this multiple of its mean with
# probability 1e-13, so a term that is sure to score higher is passed over before any logarithm is taken.
_OUT_OF_REACH = 30.0


def _term_hash_runs(text: Column) -> Column:
    """The sorted term hashes of a text, and the index at which each run of equal ones starts."""
    terms = F.regexp_extract_all(F.lower(text), F.lit(r"[^\s\p{Punct}]+"), 0)

    def with_starts(hashes: Column) -> Column:
        starts = F.transform(
            hashes,
            lambda term, index: F.when(
                ~term.eqNullSafe(F.get(hashes, index - 1)), index
            ),
        )
        return F.struct(hashes.alias("terms"), F.array_compact(starts).alias("starts"))

    return bind_once(
        F.sort_array(F.transform(terms, lambda term: F.xxhash64(term))), with_starts
    )


def _uniform_pair(term: str, seed: int) -> tuple[str, str]:
    """SQL for two independent numbers in (0, 1), from the halves of one hash."""
    bits = f"xxhash64({seed}, {term})"
    high = f"shiftrightunsigned({bits}, 32)"
    low = f"({bits} & {2**32 - 1})"
    return f"(({high} + 0.5D) * {2.0**-32}D)", f"(({low} + 0.5D) * {2.0**-32}D)"


def _sample_score(term: str, weight: str, reach: str, sample: int) -> Column:
    """A term's score in one sample, or null if it lies beyond `reach`.

    With r = -ln(u1 u2), the ratio b = -ln(u1) / r is uniform and independent of r. Then the score is c u2 (u1 u2)^t,
    t is 0 whenever weight * u2 < 1, and c = -ln(u3 u4) is at least 1 - u3 u4.
    """
    (u2, u3), (u1, u4) = _uniform_pair(term, 2 * sample), _uniform_pair(
        term, 2 * sample + 1
    )
    r = f"(-ln({u1} * {u2}))"
    c = f"(-ln({u3} * {u4}))"
    return F.expr(f"""CASE
        WHEN {weight} * {u2} >= 1 THEN
            CASE WHEN (1 - {u3} * {u4}) * {u1} * {u2} < {reach} * {weight}
            THEN {c} * {u2} * pow({u1} * {u2}, floor(ln({weight} / {u1}) / {r})) END
        WHEN (1 - {u3} * {u4}) * {u2} < {reach} THEN {c} * {u2}
    END""")


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the `keys` and a `fingerprint` for each distinct combination of keys and text.

    Terms are the lower-cased runs between ASCII white space and punctuation. The fingerprint has four hexadecimal
    digits per sample. All texts without a term, null ones too, share one fingerprint.
    """
    runs, content, term, weight, reach = map(
        unique_name, ("runs", "content", "term", "weight", "reach")
    )
    place = unique_name("place")
    start = unique_name("start")
    counted = docs.select(
        *keys,
        F.xxhash64(text_or_empty()).alias(content),
        _term_hash_runs(text_or_empty()).alias(runs),
    )
    terms = F.col(runs)["terms"]
    starts = F.col(runs)["starts"]
    count = F.coalesce(F.get(starts, F.col(place) + 1), F.size(terms)) - F.col(start)
    weighted = counted.select(
        "*", F.posexplode_outer(starts).alias(place, start)
    ).withColumns(
        {
            term: F.coalesce(F.get(terms, start), F.lit(0)),
            weight: F.coalesce(1 + F.log(count), F.lit(1.0)),
            reach: _OUT_OF_REACH / F.greatest(F.size(starts), F.lit(1)),
        }
    )
    # A text's terms are adjacent, so they are reduced to one row before the shuffle.
    lowest = F.array(
        *(
            F.min(_sample_score(term, weight, reach, sample).cast("float"))
            for sample in range(samples)
        )
    )
    digits = F.transform(
        lowest,
        lambda score: F.substring(
            F.lower(F.hex(F.xxhash64(score))), -HEX_DIGITS, HEX_DIGITS
        ),
    )
    return (
        weighted.groupBy(*keys, content)
        .agg(F.array_join(digits, "").alias("fingerprint"))
        .drop(content)
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """The share of samples on which two fingerprints agree, which estimates the generalised Jaccard similarity."""
    one, other = (
        F.regexp_extract_all(side, F.lit(f".{{{HEX_DIGITS}}}"), 0)
        for side in (left, right)
    )
    agreeing = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(agreeing) * HEX_DIGITS / F.length(left)
