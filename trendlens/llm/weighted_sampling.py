"""Document fingerprints by consistent weighted sampling.

Each fingerprint position draws one word pair of the text, the same one for all
texts in which that pair's weight dominates alike, so two fingerprints agree at
a position with a probability equal to the texts' generalised Jaccard similarity.
The random variables of a draw come from hashes of the pair.  Built-in Spark
functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
ORDER_BITS = 47
BELOW_HASH = 1 << 20


def uniform(draw: Column, shift: int, bits: int) -> Column:
    """A number between 0 and 1 from ``bits`` bits of a hash."""
    return (F.shiftrightunsigned(draw, shift).bitwiseAND(F.lit((1 << bits) - 1)) + 0.5) / float(1 << bits)


def term_runs(text: Column) -> tuple[Column, Column]:
    """Sorted hashes of the word pairs of ``text``, and where each distinct one begins.

    The last word also stands alone, so a text of one word has a term.
    """
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.sort_array(F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)))
    return pairs, F.filter(
        F.sequence(F.lit(0), F.size("terms")), lambda i: (i == 0) | ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1))
    )


def sample(number: int) -> Column:
    """One draw for the row's ``term`` of the given ``weight``; the smallest of a text wins.

    Weights are rounded down to levels a gamma-distributed ratio r apart, with a
    random start b * r.  Then exp(-b * r) and exp(-(1 - b) * r) are independent
    uniform numbers, ``below`` and ``above``.  A weight of 1 has level 0, and its
    draw, a gamma variable times ``above``, is exponential: a uniform number u gives
    it as -ln(1 - u).  So draws are compared by u, which for a weight of 1 is the hash
    itself, and only a repeated term needs the gamma variable and ``above`` apart.
    The upper bits of the result order draws, the lower 16 name the term and its level.
    """
    draw = F.xxhash64("term", F.lit(number))
    other = F.xxhash64("term", F.lit(number + BELOW_HASH))
    first = -F.log1p(-uniform(draw, 64 - ORDER_BITS, ORDER_BITS))
    above = first / (first - F.ln(uniform(other, 0, 32)))
    below = uniform(other, 32, 32)
    level = F.floor((F.ln("weight") - F.ln(below)) / -F.ln(above * below))
    order = (-F.expm1(-first * F.pow(above * below, level)) * float(1 << ORDER_BITS)).cast("long")
    return F.when(
        F.col("weight") == 1, F.shiftrightunsigned(draw, 1).bitwiseAND(F.lit(-0x10000)).bitwiseOR(F.col("name"))
    ).otherwise(F.shiftleft(order, 16).bitwiseOR((F.col("name") + level).bitwiseAND(F.lit(0xFFFF))))


def weighted_fingerprints(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, four hexadecimal digits for each sample.

    All other columns are the key of a row, and equal rows give one.  Words are
    separated by white space and lower-cased; a pair weighs as often as it occurs.
    A null text and a text without words get the same fingerprint, all ``ffff``.
    Terms never leave the task that reads their text: only the draws combine.
    """
    keys = [c for c in texts.columns if c != "text"]
    terms, begins = term_runs(F.coalesce("text", F.lit("")))
    runs = texts.select(*keys, terms.alias("terms")).select(*keys, "terms", begins.alias("begins"))
    weighted = F.transform(
        F.slice("begins", 1, F.size("begins") - 1),
        lambda at, i: F.struct(F.get("terms", at).alias("term"), (F.get("begins", i + 1) - at).alias("weight")),
    )
    rows = runs.select(*keys, F.explode_outer(weighted).alias("one")).select(*keys, "one.term", "one.weight")
    rows = rows.withColumn("name", F.xxhash64("term", F.lit("name")).bitwiseAND(F.lit(0xFFFF)))
    drawn = [F.min(F.when(F.col("term").isNotNull(), sample(k))).alias(f"s{k}") for k in range(samples)]
    digits = [F.substring(F.hex(F.coalesce(F.col(f"s{k}"), F.lit(0xFFFF)).bitwiseAND(F.lit(0xFFFF)) + 0x10000), 2, 4) for k in range(samples)]
    return rows.groupBy(*keys).agg(*drawn).select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of positions at which two fingerprints agree: the estimated similarity."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4))
    )
    return F.size(same) / float(samples)
