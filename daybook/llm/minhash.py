"""Document fingerprints by one-permutation MinHash with optimal densification and packed low-order bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BINS = 256
#: Low-order bits kept of each bin: one hexadecimal digit.
BITS = 4
#: A bin's code is its number above VALUE_BITS bits of hash; all ones mean that no shingle fell into it.
VALUE_BITS = 55
EMPTY = (1 << VALUE_BITS) - 1
#: Bins that an empty bin asks in turn before it looks at all occupied ones.
ASKED = 8


def with_shingle_hashes(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """``docs`` with _shingles, the hashes of the word shingles of a text, repeats included.

    Letters count as lower case. A text with fewer words is one shingle; one without words has none.
    """
    words = docs.withColumn("_words", F.transform(
        F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""), lambda w: F.xxhash64(w)))
    n = F.size("_words")
    return words.withColumn("_shingles", F.when(n == 0, F.expr("CAST(array() AS array<bigint>)")).when(
        n < shingle_words, F.array(F.xxhash64("_words"))).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(n - shingle_words, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(shingle_words)])))).drop("_words")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` added or replaced under ``name``.

    Each shingle hash is used once: its low bits choose a bin, the rest compete to be the
    bin's smallest. An empty bin takes the value of an occupied one, chosen by hashes of the
    bin numbers alone, so that two documents choose alike. The fingerprint has a hexadecimal
    digit for each bin; it is empty for null and empty texts. Equal texts have equal fingerprints.
    """
    vacant = f"transform(sequence(0, {BINS - 1}), j -> shiftleft(bigint(j), {VALUE_BITS}) | {EMPTY}L)"
    sorted_codes = with_shingle_hashes(docs, text, shingle_words).withColumn("_codes", F.expr(
        f"sort_array(concat(transform(_shingles, h -> shiftleft(h & {BINS - 1}, {VALUE_BITS})"
        f" | shiftrightunsigned(h, {64 - VALUE_BITS})), {vacant}))"))
    # The first code of each bin; the codes of vacant bins make sure that there is one.
    bins = sorted_codes.withColumn("_bins", F.expr(
        f"filter(_codes, (c, i) -> i = 0 OR shiftright(c, {VALUE_BITS}) != shiftright(_codes[i - 1], {VALUE_BITS}))"))
    occupied = bins.withColumn("_occupied", F.expr(f"filter(_bins, c -> c & {EMPTY}L != {EMPTY}L)"))

    def held(value: Column) -> Column:
        return F.when(value.bitwiseAND(F.lit(EMPTY)) != EMPTY, value)

    def filled(value: Column, at: Column) -> Column:
        asked = [held(F.get("_bins", F.pmod(F.xxhash64(at, F.lit(k)), F.lit(BINS)).cast("int"))) for k in range(ASKED)]
        nearest = F.array_min(F.transform("_occupied", lambda c: F.struct(
            F.xxhash64(at, F.shiftright(c, VALUE_BITS)).alias("order"), c.alias("code"))))["code"]
        return F.lower(F.hex(F.coalesce(held(value), *asked, nearest).bitwiseAND(F.lit((1 << BITS) - 1))))

    digits = F.when(F.size("_occupied") > 0, F.array_join(F.transform("_bins", filled), "")).otherwise("")
    return occupied.withColumn(name, digits).drop("_shingles", "_codes", "_bins", "_occupied")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of the texts behind two fingerprints.

    Different values agree in their kept bits once in 2**BITS times, which is taken off.
    Two fingerprints without shingles are alike, one of them and another are not.
    """
    same = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, 1).otherwise(0)),
                       F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << BITS)
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(estimate)
