"""Statistical randomness tests for tokens, implemented as column expressions.

The encoding is inferred as the smallest alphabet containing all of the token's symbols. Two chi-squared tests check
the uniformity of symbols and symbol classes; a runs test and a serial correlation test check for dependence between
adjacent symbols. Fisher's method combines the four into one p-value, which is small for words, names and patterns.
"""

import math
import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each encoding's symbols in value order. Alphabets are listed from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# In a short token, the absence of digits is weak evidence of a word, whereas using a single case is strong evidence.
_SHORT_ALPHA_PATTERN = r"\A[A-Za-z]{2,31}\z"


def with_randomness_p_value(tokens_df: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and the ``p_value`` for the null hypothesis that it is uniformly random.

    Both are null if the token is null, has fewer than two symbols or matches no alphabet. Letter-only tokens shorter
    than 32 characters are tested against the mixed-case ``letters`` alphabet.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    values = F.col("values")
    matches = [
        F.when(token.rlike(rf"\A[{re.escape(symbols)}]{{2,}}+\z"), name)
        for name, symbols in ALPHABETS.items()
    ]
    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    midpoint = (F.length(alphabet) + 1) / 2
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - midpoint
    )
    two_sided_scores = F.abs(_runs_test_score(values)), F.abs(
        _serial_correlation_score(values)
    )
    z_scores = F.array(
        _symbol_uniformity_score(), _class_uniformity_score(), *two_sided_scores
    )
    tails = F.zip_with(
        z_scores,
        F.lit([1, 1, 2, 2]),
        lambda score, sides: F.struct(score.alias("z"), sides.alias("n")),
    )
    neg_log_p_sum = F.aggregate(
        tails,
        F.lit(0.0),
        lambda acc, tail: acc - _normal_log_sf(tail["z"]) - F.log(tail["n"]),
    )
    return (
        tokens_df.withColumn(
            "encoding",
            F.coalesce(F.when(token.rlike(_SHORT_ALPHA_PATTERN), "letters"), *matches),
        )
        .withColumn("alphabet", F.try_element_at(alphabets, F.col("encoding")))
        .withColumn("values", centred)
        .withColumn(
            "surprise",
            F.when(alphabet.isNotNull(), F.greatest(neg_log_p_sum, F.lit(0.0))),
        )
        .select(
            *tokens_df.columns,
            "encoding",
            _fisher_combined_p_value(F.col("surprise"), tests=4).alias("p_value"),
        )
    )


def _symbol_uniformity_score() -> Column:
    token_length = F.length("token").cast("double")
    alphabet_size = F.length("alphabet")
    sum_of_squares = F.aggregate(
        F.split("alphabet", ""),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(token_length - F.length(F.replace(F.col("token"), symbol)), 2),
    )
    return _chi_squared_score(
        sum_of_squares * alphabet_size / token_length - token_length, alphabet_size - 1
    )


def _class_uniformity_score() -> Column:
    """Return the chi-squared z-score of symbol counts pooled by class.

    In a short token, per-symbol counts are too sparse to reveal a missing class, such as uppercase letters.
    """
    terms, class_indicators = [], []
    for pattern in map(F.lit, _SYMBOL_CLASSES):
        expected = (
            F.regexp_count("alphabet", pattern)
            / F.length("alphabet")
            * F.length("token")
        )
        terms.append(
            F.nvl(
                F.try_divide(
                    F.pow(F.regexp_count("token", pattern) - expected, 2), expected
                ),
                F.lit(0.0),
            )
        )
        class_indicators.append(F.regexp_like("alphabet", pattern).cast("int"))
    return _chi_squared_score(reduce(add, terms), reduce(add, class_indicators) - 1)


def _runs_test_score(values: Column) -> Column:
    """Return the runs test z-score. In a random token, each step starts a new low or high run with probability 0.5."""
    num_pairs = F.size(values) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(values), lambda product: product < 0)
    )
    return (sign_changes - num_pairs / 2) / F.sqrt(num_pairs / 4)


def _serial_correlation_score(values: Column) -> Column:
    variance = (F.pow(F.length("alphabet"), 2) - 1) / 12
    product_sum = F.aggregate(
        _adjacent_products(values), F.lit(0.0), lambda acc, product: acc + product
    )
    return product_sum / (variance * F.sqrt(F.size(values) - 1))


def _adjacent_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda left, right: left * right,
    )


def _chi_squared_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with about the same upper tail (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _normal_log_sf(z: Column) -> Column:
    """Return the log of the normal survival function, approximated to within 0.3% (Börjesson and Sundberg, 1979)."""
    z_squared = z * z
    log_tail = -z_squared / 2 - F.log(
        (0.661 * F.abs(z) + 0.339 * F.sqrt(z_squared + 5.51)) * math.sqrt(2 * math.pi)
    )
    return F.when(z >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))


def _fisher_combined_p_value(neg_log_p_sum: Column, tests: int) -> Column:
    """Combine ``tests`` p-values with Fisher's method, given the sum of their negative logarithms."""
    return F.exp(-neg_log_p_sum) * reduce(
        add, (F.pow(neg_log_p_sum, k) / math.factorial(k) for k in range(tests))
    )
