"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

For each sample and each term of weight S, r and c are drawn from Gamma(2, 1) and b from Uniform(0, 1),
seeded by the term's hash. These give the quantised log weight t = floor(ln S / r + b) and the rank
ln c - r (t - b + 1). The sample is the pair (term, t) with the minimum rank. The probability that two
documents produce the same sample equals their generalised Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    ln,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    substring,
    unhex,
    when,
    xxhash64,
)

from creditloom.frames import with_columns_evaluated_once

SAMPLE_BYTES = 2
# Compute samples in bands to keep the generated code small enough to compile efficiently.
_BAND_SAMPLES = 16
_TABLE_BITS = 12
_TABLE_SIZE = 1 << _TABLE_BITS
_UNIFORM_BITS = 20
# Below this value, the logarithm is too steep for the lookup table to approximate accurately.
_MIN_TABULATED_VALUE = 1 / 64


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(f"{value:.7f}" for value in values)), ",").cast(
        "array<double>"
    )


def _build_lookup_tables() -> dict[str, Column]:
    """Build quantile lookup tables for -ln(Uniform(0, 1)) and ln(Gamma(2, 1)).

    Spark's logarithm is several times as expensive as computing an entire sample.
    """
    probabilities = (np.arange(_TABLE_SIZE) + 0.5) / _TABLE_SIZE
    grid = np.geomspace(1e-3, 20, 100_000)
    gamma_quantiles = np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid)
    return {
        "minus_log": _array_literal(-np.log(probabilities)),
        "log_gamma": _array_literal(np.log(gamma_quantiles)),
    }


def _extract_weighted_terms(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys` and `terms`, the hash and log count of each distinct word, counted per row to avoid a shuffle."""
    words_sql = "regexp_extract_all(lower(coalesce(text, '')), r'\\S+', 0)"
    hashed_df = with_columns_evaluated_once(
        docs,
        {"hashes": expr(f"sort_array(transform({words_sql}, word -> xxhash64(word)))")},
    )
    # Give texts with no words a sentinel term that is unlikely to collide with a real word's hash.
    filled_df = hashed_df.selectExpr(
        *keys, "if(size(hashes) = 0, array(0L), hashes) AS hashes"
    )
    run_boundaries_sql = "filter(sequence(0, size(hashes)), i -> NOT get(hashes, i) <=> get(hashes, i - 1))"
    term_sql = "named_struct('term', hashes[runs[i]], 'log_weight', ln(stop - runs[i]))"
    return with_columns_evaluated_once(
        filled_df, {"runs": expr(run_boundaries_sql)}
    ).selectExpr(
        *keys,
        f"transform(slice(runs, 2, size(runs) - 1), (stop, i) -> {term_sql}) AS terms",
    )


def _ranked_sample(random_bits: Column) -> Column:
    """Derive a term's sample from 64 random bits, packing its rank in the high bits and a hash of (term, t) in the low bits."""

    def extract_bits(start: int, num_bits: int) -> Column:
        return shiftrightunsigned(random_bits, start).bitwiseAND((1 << num_bits) - 1)

    def draw_uniform(start: int, num_bits: int) -> Column:
        return (extract_bits(start, num_bits) + 0.5) * 2.0**-num_bits

    log_c = col("log_gamma")[extract_bits(0, _TABLE_BITS)]
    b = draw_uniform(_TABLE_BITS, _TABLE_BITS)
    product = draw_uniform(2 * _TABLE_BITS, _UNIFORM_BITS) * draw_uniform(
        2 * _TABLE_BITS + _UNIFORM_BITS, _UNIFORM_BITS
    )
    approx_r = col("minus_log")[floor(product * _TABLE_SIZE)]
    r = when(product < _MIN_TABULATED_VALUE, -ln(product)).otherwise(approx_r)
    t = floor(col("log_weight") / r + b)
    rank = log_c - r * (t - b + 1)
    sample_hash = xxhash64(random_bits, t).bitwiseAND(256**SAMPLE_BYTES - 1)
    return shiftleft(floor(rank * 2.0**16), 8 * SAMPLE_BYTES).bitwiseOR(sample_hash)


def compute_weighted_minhash(
    docs: DataFrame, id_columns: tuple[str, ...] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return one row per distinct ID, with `id_columns` and a binary `fingerprint` of `samples` two-byte samples.

    Terms are the lowercased words of the full `text`, split on ASCII whitespace and weighted by term
    frequency. Identical texts get identical fingerprints, as do all texts that are null or have no words.
    Rows with the same ID, including null, are merged into one document using each word's maximum count,
    so duplicate rows have no effect. Other columns are ignored. Only samples are shuffled, never words.
    """
    if samples < 1 or samples % _BAND_SAMPLES:
        raise ValueError(f"the number of samples must be a multiple of {_BAND_SAMPLES}")
    keys = [f"key_{index}" for index in range(len(id_columns))]
    texts_df = docs.select(*id_columns, col("text").cast("string")).toDF(*keys, "text")
    terms_df = (
        with_columns_evaluated_once(
            _extract_weighted_terms(texts_df, keys), _build_lookup_tables()
        )
        .withColumn("band", explode(lit(list(range(samples // _BAND_SAMPLES)))))
        .select(*keys, "band", "minus_log", "log_gamma", inline("terms"))
        .withColumn("seed", xxhash64("term", "band"))
    )
    min_samples = [
        F.min(_ranked_sample(xxhash64(col("seed").bitwiseXOR(index))))
        for index in range(_BAND_SAMPLES)
    ]
    hex_samples = [
        F.right(lpad(F.hex(sample), 16, "0"), lit(2 * SAMPLE_BYTES))
        for sample in min_samples
    ]
    bands_df = terms_df.groupBy(*keys, "band").agg(
        unhex(concat(*hex_samples)).alias("samples")
    )
    ordered_bands = [
        F.max(when(col("band") == band, col("samples")))
        for band in range(samples // _BAND_SAMPLES)
    ]
    return (
        bands_df.groupBy(*keys)
        .agg(concat(*ordered_bands))
        .toDF(*id_columns, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of generalised Jaccard similarity."""
    positions = sequence(lit(1), length(left), lit(SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, SAMPLE_BYTES)
        == substring(right, pos, SAMPLE_BYTES),
    )
    return size(matches) / size(positions)
